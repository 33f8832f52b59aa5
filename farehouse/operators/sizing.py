"""Query plan tuning helpers that affect performance but never results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.storage.location import Location

BROADCAST_BYTES = 16 << 20

# Spark's minimum input split size is 4 MB, which can be 400,000 lines of text to parse.
LEAST_SPLIT_BYTES = 4 << 20
PARSING_BYTES_PER_TASK = 256 << 10

_MAX_PARTITIONS = 2**31 - 1


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the input files of ``lookup`` are small enough to broadcast it.

    ``lookup`` must have no more rows than those files.
    """
    return _input_size_within_limit(lookup, BROADCAST_BYTES) is not None


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its input files are small.

    ``lookup`` must have no more rows than those files. Larger tables use a shuffle join, where
    adaptive query execution splits skewed partitions.
    """
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def repartition_if_small(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a scan that is too small to use all cores, before expensive per-row work.

    A larger scan already has enough tasks and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = _input_size_within_limit(df, cores * LEAST_SPLIT_BYTES // 2)
    num_partitions = (
        1 if input_bytes is None else min(cores, input_bytes // PARSING_BYTES_PER_TASK)
    )
    return df.repartition(num_partitions, *by) if num_partitions > 1 else df


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Break whole-stage codegen here so downstream operators get a separate generated method.

    The JVM does not JIT-compile methods over 8,000 bytes, and cleaning a feed nearly reaches that
    limit. A no-op coalesce is the only barrier that avoids a shuffle and still allows predicate
    pushdown and column pruning.
    """
    return df.coalesce(_MAX_PARTITIONS)


def codegen_barrier_sql(query: str) -> str:
    """Wrap a query in the SQL equivalent of :func:`add_codegen_barrier`."""
    return f"SELECT /*+ COALESCE({_MAX_PARTITIONS}) */ * FROM ({query})"


def _input_size_within_limit(df: DataFrame, max_bytes: int) -> int | None:
    """Return the total input file size, or None if there is no input or it exceeds the limit."""
    total_bytes = 0
    for file in Location.files_of(df):
        total_bytes += file.size()
        if total_bytes > max_bytes:
            return None
    return total_bytes or None
