"""Running totals and row numbers within groups that are too large for one task.

A window partitioned by the group would sort the whole group in one task. Instead, each group is
split into buckets of consecutive rows. Each bucket is ranked independently and then offset by the
total of the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.joins import join_null_safe
from farehouse.storage.scratch import materialize

COPIES_PER_TASK = 100_000


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight_col: str,
    bucket: Column,
) -> DataFrame:
    """Add each group's exclusive running total (``weight_before``) and total (``group_weight``).

    ``order`` must have no ties within a group, and ``bucket`` must be non-decreasing in that order.
    """
    df = df.withColumn("_bucket", bucket)
    group_window = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(*keys, "_bucket")
        .agg(F.sum(weight_col).alias(weight_col))
        .select(
            *keys,
            "_bucket",
            _exclusive_cumsum(weight_col, group_window.orderBy("_bucket")).alias(
                "_offset"
            ),
            F.sum(weight_col).over(group_window).alias("group_weight"),
        )
    )
    bucket_cumsum = _exclusive_cumsum(
        weight_col, Window.partitionBy(*keys, "_bucket").orderBy(*order)
    )
    return (
        join_null_safe(
            df.withColumn("_in_bucket", bucket_cumsum), offsets, [*keys, "_bucket"]
        )
        .withColumn("weight_before", F.expr("_offset + _in_bucket"))
        .drop("_bucket", "_offset", "_in_bucket")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be at least 1), adding a zero-based ``copy_number``.

    Rows with very large counts are first split into chunks and repartitioned across the cluster.
    """
    chunk_size = COPIES_PER_TASK
    single_chunk = df.filter(f"{count_col} <= {chunk_size}").selectExpr(
        "*", "0L AS _start"
    )
    multi_chunk = (
        df.filter(f"{count_col} > {chunk_size}")
        .selectExpr(
            "*", f"explode(sequence(0L, {count_col} - 1, {chunk_size})) AS _start"
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_start")
    )
    copy_number_expr = f"explode(sequence(_start, least(_start + {chunk_size}, {count_col}) - 1)) AS copy_number"
    return (
        single_chunk.unionByName(multi_chunk)
        .selectExpr("*", copy_number_expr)
        .drop("_start", count_col)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``place``, a zero-based row number per group. Only identical rows may tie in ``order``.

    Duplicate rows are counted rather than sorted. Range partitions serve as buckets, so they adapt
    to any distribution; they are materialized because Spark picks their bounds by sampling.
    """
    row_counts = df.groupBy(*df.columns).count().repartitionByRange(*keys, *order)
    row_counts = materialize(row_counts.withColumn("_range", F.spark_partition_id()))
    ranked = with_running_total(row_counts, keys, order, "count", F.col("_range"))
    return repeat_rows(ranked, "count").selectExpr(
        *df.columns, "weight_before + copy_number AS place"
    )


def _exclusive_cumsum(column: str, window) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(cumulative_window) - F.col(column)
