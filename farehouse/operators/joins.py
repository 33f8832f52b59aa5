"""Null-safe joins and skew-resistant lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.sizing import broadcast_if_small, fits_broadcast
from farehouse.storage.scratch import materialize

HOT_KEY_ROWS = 1_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, except that null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def with_lookup_match(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``match`` struct with the matching ``lookup`` row's non-key columns, or null if none.

    ``lookup`` must be a materialized table with one row per key. If it is small enough to broadcast,
    ``df`` is not shuffled. Otherwise only the matches for hot keys are broadcast, and rows with
    those keys are salted for the shuffle. Adaptive query execution can miss this skew because it
    measures bytes, and duplicate rows compress to almost nothing.
    """
    matches = lookup.select(*keys, F.struct(*lookup.drop(*keys).columns).alias("match"))
    if fits_broadcast(lookup):
        return join_null_safe(df, F.broadcast(matches), keys, "left")

    hot_matches = join_null_safe(_estimate_hot_keys(df, keys), matches, keys, "left")
    hot_matches = materialize(
        hot_matches.selectExpr(*keys, "true AS _is_hot", "match AS _hot_match")
    )
    salted = join_null_safe(
        df, broadcast_if_small(hot_matches), keys, "left"
    ).withColumn("_salt", F.expr("IF(_is_hot, spark_partition_id(), -1)"))
    unsalted = matches.withColumn("_salt", F.lit(-1))
    joined = join_null_safe(salted, unsalted, [*keys, "_salt"], "left")
    return joined.selectExpr(*df.columns, "IF(_is_hot, _hot_match, match) AS match")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that match ``keys_df`` on all of its columns. ``keys_df`` must be distinct."""
    lookup = materialize(keys_df.withColumn("is_wanted", F.lit(True)))
    return (
        with_lookup_match(df, lookup, keys_df.columns)
        .filter("match.is_wanted")
        .drop("match")
    )


def filter_to_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs more than once. Only the key columns are shuffled to find them."""
    return semi_join(df, df.groupBy(*keys).count().filter("count > 1").drop("count"))


def _estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate hot keys from a sample. Estimation errors affect performance, not correctness."""
    fraction = min(1.0, 100 / HOT_KEY_ROWS)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return sample_counts.filter(F.col("count") > fraction * HOT_KEY_ROWS).drop("count")
