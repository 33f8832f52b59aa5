"""Sweep-line operators for interval overlap, as-of joins and sessionization.

Times are in microseconds. Each operator splits time into buckets (slots) that can be processed
independently and aggregates equal timestamps before sorting, so the work per task depends on the
bucket width rather than on the number of rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import time_bucket
from farehouse.functions.measures import row_count


def count_open_intervals(
    intervals: DataFrame, keys: Sequence[str], slot_length: int
) -> DataFrame:
    """Count each key's [``start``, ``end``) intervals that are ``open`` as of each ``instant``.

    Returns a row for every instant at which an interval starts or ends within a bucket, and for
    the start of every bucket that an interval extends into. Intervals are reopened in each bucket
    they overlap, which makes the buckets independent.
    """
    buckets = F.sequence(
        time_bucket("start", slot_length), time_bucket("(end - 1)", slot_length)
    )
    deltas = (
        intervals.withColumn("slot", F.explode(buckets))
        .selectExpr(
            *keys,
            "slot",
            f"stack(2, greatest(start, slot * {slot_length}), 1, end, -1) AS (instant, change)",
        )
        .filter(f"instant < (slot + 1) * {slot_length}")
        .groupBy(*keys, "slot", "instant")
        .agg(F.sum("change").alias("change"))
    )
    running_window = Window.partitionBy("slot", *keys).orderBy("instant")
    return deltas.select(
        *keys, "instant", F.sum("change").over(running_window).alias("open")
    )


def asof_join_forward(
    events: DataFrame, keys: Sequence[str], longest: int
) -> DataFrame:
    """Forward as-of join each key's waiting events to its events flagged ``is_awaited``.

    Returns one row per key and ``instant`` with waiting events: their count (``waiting``) and the
    time to the first strictly later awaited event (``wait``), or null if that exceeds ``longest``.

    Buckets are ``longest`` wide, so a match is either in the same bucket or the first awaited event
    of the next. Each awaited event is therefore replicated to the very end of the previous bucket.
    """
    event_bucket = time_bucket("instant", longest)
    buckets = F.sequence(event_bucket - F.col("is_awaited").cast("int"), event_bucket)
    events_by_time = (
        events.withColumn("slot", F.explode(buckets))
        .groupBy(
            *keys, "slot", F.expr(f"least(instant, (slot + 1) * {longest}) AS moment")
        )
        .agg(
            F.expr("count_if(NOT is_awaited) AS waiting"),
            F.expr("min(instant) FILTER (WHERE is_awaited) AS awaited_at"),
        )
    )
    lookahead_window = (
        Window.partitionBy("slot", *keys)
        .orderBy(F.desc("moment"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events_by_time.withColumn(
            "wait", F.min("awaited_at").over(lookahead_window) - F.col("moment")
        )
        .filter("waiting > 0")
        .selectExpr(
            *keys,
            "moment AS instant",
            "waiting",
            f"IF(wait <= {longest}, wait, NULL) AS wait",
        )
    )


def aggregate_bursts(events: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Aggregate ``instant`` values to a ``start``, ``end`` and ``events`` count per key and bucket.

    Buckets are ``gap`` wide, so all events in a bucket (a burst) belong to the same session.
    """
    return (
        events.groupBy(*keys, time_bucket("instant", gap).alias("slot"))
        .agg(
            F.min("instant").alias("start"),
            F.max("instant").alias("end"),
            row_count().alias("events"),
        )
        .drop("slot")
    )


def assign_sessions(intervals: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add ``session_start``, assigning intervals at most ``gap`` apart to the same session.

    The intervals are bursts or existing sessions and may overlap. A key has at most one of each
    kind per bucket, regardless of its event count.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = max_prev_end.isNull() | (F.col("start") - max_prev_end > gap)
    return (
        intervals.withColumn("_opening", F.when(is_new_session, F.col("start")))
        .withColumn("session_start", F.max("_opening").over(window))
        .drop("_opening")
    )
