"""Parquet writer shared by published and scratch tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Hex digests make up most of a trip record's bytes, and Snappy does not compress them.
_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_WRITERS = 24


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet to a new directory, using concurrent partition writers to avoid a sort.

    The writer limit is a session config, set here unless the user has already configured it. It is
    not restored, since that would break a write that another thread has planned without a sort.
    A task with more partitions than the limit falls back to sorting its remaining rows.
    """
    conf = df.sparkSession.conf
    if partition_by and conf.get(_MAX_WRITERS_SETTING, None) is None:
        conf.set(_MAX_WRITERS_SETTING, _MAX_WRITERS)
    df.write.options(**_OPTIONS).partitionBy(*partition_by).parquet(path)
