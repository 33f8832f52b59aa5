"""Salted joins between rows and per-group data, for heavily skewed keys.

Each row is assigned one of 64 salts. A group's aggregate records the salts in use in a bitmask and
is replicated once per salt. A single-row group therefore needs no extra copies, while a hot key is
joined across 64 tasks. No sampling or extra pass is needed to detect hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64


def with_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    """Add a ``salt`` column by hashing ``salt_by``, which should vary within each group."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)).cast("int")
    )


def collect_salts() -> Column:
    """Aggregate a group's ``salt`` values into a bitmask named ``salts``."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def join_salted(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with a ``salt`` to ``groups``, which has one row per key and a ``salts`` bitmask."""
    exploded_salts = F.expr(
        f"explode(filter(sequence(0, {NUM_SALTS - 1}), bit -> bit_get(salts, bit) = 1))"
    )
    replicated = groups.withColumn("salt", exploded_salts).drop("salts")
    return df.join(replicated, [*keys, "salt"], how).drop("salt")


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform ``df.join(lookup, key, how)`` with salting. ``lookup`` must have one row per key."""
    df = with_salt(df, salt_by)
    return join_salted(
        df, df.groupBy(key).agg(collect_salts()).join(lookup, key), [key], how
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: Column | str,
    *aggregates: Column,
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy ``having``."""
    df = with_salt(df, salt_by)
    return join_salted(
        df, df.groupBy(key).agg(*aggregates, collect_salts()).filter(having), [key]
    )
