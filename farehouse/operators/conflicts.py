"""Detect rows that share a business key but have different IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import (
    with_lookup_match,
    join_null_safe,
    filter_to_duplicate_keys,
)
from farehouse.operators.ranking import repeat_rows
from farehouse.storage.scratch import materialize

IDS_PER_TILE = 1_000


def find_conflicting_pairs(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return one row per ordered pair of rows with equal keys (null-safe) and different IDs.

    Non-key columns appear twice, suffixed with ``_a`` and ``_b``. The cost is proportional to the
    input size plus the output size. Unique keys are dropped first, and duplicate rows are collapsed
    to counts and only expanded at the end. IDs are paired before rows, so rows with the same ID are
    never compared with each other.
    """
    candidates = filter_to_duplicate_keys(df.filter(F.isnotnull(id_col)), keys)
    row_counts = materialize(candidates.groupBy(*df.columns).count())
    non_key_cols = [name for name in row_counts.columns if name not in keys]

    pairs = _build_id_pairs(row_counts.select(*keys, id_col).distinct(), keys, id_col)
    for suffix in "ab":
        renamed = row_counts.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in non_key_cols}
        )
        pairs = join_null_safe(pairs, renamed, [*keys, f"{id_col}_{suffix}"])
    pair_counts = pairs.withColumn("copies", F.expr("count_a * count_b")).drop(
        "count_a", "count_b"
    )
    return repeat_rows(materialize(pair_counts), "copies").drop("copy_number")


def _build_id_pairs(key_ids: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Pair the IDs within each key, splitting the self-join into tiles for keys with many IDs."""
    id_counts = materialize(key_ids.groupBy(*keys).count().filter("count > 1"))
    num_bands = f"ceil(match.count / {IDS_PER_TILE})"
    # Set the partition count explicitly: Spark would base it on the small input, which the explode
    # and the join then multiply.
    num_partitions = key_ids.sparkSession.sparkContext.defaultParallelism
    repartitioned = (
        with_lookup_match(key_ids, id_counts, keys)
        .filter("match IS NOT NULL")
        .repartition(num_partitions, id_col)
    )
    banded = repartitioned.selectExpr(
        *keys,
        id_col,
        f"pmod(xxhash64({id_col}), {num_bands}) AS own_band",
        f"explode(sequence(0, {num_bands} - 1)) AS other_band",
    )

    def build_join_side(suffix: str, band_a: str, band_b: str) -> DataFrame:
        tile_expr = (
            f"struct({', '.join(keys)}, array({band_a}, {band_b}) AS bands) AS tile"
        )
        return banded.selectExpr(
            tile_expr, f"{id_col} AS {id_col}_{suffix}"
        ).repartition(num_partitions, "tile")

    return (
        build_join_side("a", "own_band", "other_band")
        .join(build_join_side("b", "other_band", "own_band").hint("merge"), "tile")
        .filter(f"{id_col}_a != {id_col}_b")
        .select(*(f"tile.{key}" for key in keys), f"{id_col}_a", f"{id_col}_b")
    )
