"""The insert and update steps of an upsert, for Parquet tables that do not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.packing import pack_strings, get_string_columns, unpack_strings
from farehouse.operators.joins import with_lookup_match
from farehouse.storage.scratch import materialize

# Sentinel batch number for stored rows. Real batch numbers are non-negative, so it sorts first.
_STORED = -1


def mark_inserts(
    batches: DataFrame,
    stored: DataFrame | None,
    key: str,
    batch: str,
    mostly_stored: bool = False,
) -> DataFrame:
    """Add an ``inserted`` flag for rows that an insert-only merge would insert, in batch order.

    A row is inserted unless its key is already stored or occurs in a lower-numbered batch, so
    duplicates within a batch get the same flag. A single aggregation over the keys covers all
    batches. It retains only keys seen in more than one batch, counting ``stored`` as a batch. These
    are usually few, in which case the full rows are never shuffled. With ``mostly_stored``, new keys
    are assumed to be the smaller set and are retained instead. The result is the same either way.
    """
    batch_keys = batches.select(key, batch)
    if stored is not None:
        batch_keys = batch_keys.unionByName(
            stored.select(key, F.lit(_STORED).alias(batch))
        )
    string_cols = get_string_columns(batch_keys, [key])
    first_seen = (
        pack_strings(batch_keys.filter(F.col(key).isNotNull()), string_cols)
        .groupBy(key)
        .agg(F.min(batch).alias("first"), F.max(batch).alias("last"))
        .filter(f"first != {_STORED}" if mostly_stored else "first < last")
        .drop("last")
    )
    default_expr = f"{key} IS NULL" if mostly_stored else "true"
    return with_lookup_match(
        batches, materialize(unpack_strings(first_seen, string_cols)), [key]
    ).selectExpr(
        *batches.columns, f"ifnull(match.first = {batch}, {default_expr}) AS inserted"
    )


def find_corrections(
    batches: DataFrame, stored: DataFrame, key: str, batch: str, values: Sequence[str]
) -> DataFrame:
    """Return the latest ``values`` for each incoming key that has conflicting versions.

    The latest batch takes precedence. Ties within a batch are broken by the greatest ``values``,
    compared in the order given, with nulls lowest.
    """
    versions = batches.select(key, batch, *values).unionByName(
        stored.select(key, F.lit(_STORED).alias(batch), *values)
    )
    value_struct = F.struct(*values)
    string_cols = get_string_columns(versions, [key])
    corrections = (
        pack_strings(versions.filter(F.col(key).isNotNull()), string_cols)
        .groupBy(key)
        .agg(
            F.max(F.struct(batch, *values)).alias("winner"),
            (F.min(value_struct) != F.max(value_struct)).alias("disputed"),
        )
        .filter(f"disputed AND winner.{batch} != {_STORED}")
        .select(key, *(f"winner.{name}" for name in values))
    )
    return materialize(unpack_strings(corrections, string_cols))


def apply_corrections(rows: DataFrame, corrections: DataFrame, key: str) -> DataFrame:
    """Overwrite the values of every row whose key has a correction, even with null.

    Adds a ``corrected`` flag indicating whether the row changed.
    """
    value_cols = corrections.drop(key).columns
    select_exprs = (
        (
            f"IF(match IS NULL, {name}, match.{name}) AS {name}"
            if name in value_cols
            else name
        )
        for name in rows.columns
    )
    is_unchanged = " AND ".join(f"{name} <=> match.{name}" for name in value_cols)
    corrected_expr = f"match IS NOT NULL AND NOT ({is_unchanged}) AS corrected"
    return with_lookup_match(rows, corrections, [key]).selectExpr(
        *select_exprs, corrected_expr
    )
