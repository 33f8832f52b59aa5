"""Incremental sessionization of pickups for each for-hire dispatch base.

Without a watermark, ``session_window`` has to rewrite all sessions in every micro-batch. This module
uses the stored sessions as state instead: each batch reads only the sessions for its bases near its
time ranges, and writes only those that change.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.feeds import FHV
from farehouse.functions.cells import parse_base_number
from farehouse.functions.clock import MICROS_PER_MINUTE, from_micros, to_micros
from farehouse.operators.timelines import assign_sessions, aggregate_bursts
from farehouse.plans.ingest.extract import clean_trips
from farehouse.schemas import STRING, TIMESTAMP
from farehouse.sources.deliveries import stream_delivered_lines
from farehouse.storage.tables import Namespace
from farehouse.streaming.sinks import (
    FILES_PER_BATCH,
    TOMBSTONE_COLUMN,
    UpsertTable,
    collect_time_ranges,
)

SESSIONS_SCHEMA = {
    "base": STRING,
    "first_pickup": TIMESTAMP,
    "last_pickup": TIMESTAMP,
    "trips": "bigint",
}


def compute_session_changes(
    stored_sessions: DataFrame, pickups: DataFrame, gap_micros: int
) -> DataFrame:
    """Return the sessions that new pickups create or extend, plus tombstones for those merged away."""
    stored_spans = stored_sessions.select(
        "base",
        to_micros("first_pickup").alias("start"),
        to_micros("last_pickup").alias("end"),
        F.col("trips").alias("events"),
        F.lit(False).alias("is_new"),
    )
    spans = stored_spans.unionByName(
        aggregate_bursts(pickups, ["base"], gap_micros).withColumn(
            "is_new", F.lit(True)
        )
    )
    session_window = Window.partitionBy("base", "session_start")
    changes_expr = """stack(2,
        session_start, false,
        IF(is_new OR start = session_start, NULL, start), true
    ) AS (first, removed)"""
    return (
        assign_sessions(spans, ["base"], gap_micros)
        .withColumn("is_touched", F.max("is_new").over(session_window))
        .filter("is_touched")
        .selectExpr("base", "end", "events", changes_expr)
        .filter("first IS NOT NULL")
        .groupBy("base", "first", "removed")
        .agg(F.max("end").alias("last"), F.sum("events").alias("trips"))
        .select(
            "base",
            from_micros("first").alias("first_pickup"),
            from_micros("last").alias("last_pickup"),
            "trips",
            F.col("removed").alias(TOMBSTONE_COLUMN),
        )
    )


def stream_base_sessions(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    gap_minutes: int = 30,
) -> DataFrame:
    """Maintain ``base_sessions``, splitting each base's pickups at gaps longer than ``gap_minutes``."""
    namespace = namespace or Namespace.scratch(spark)
    keys = ("base", "first_pickup")
    time_columns = ("first_pickup", "last_pickup")
    table = UpsertTable(
        namespace, "base_sessions", SESSIONS_SCHEMA, keys, by_month_of=time_columns
    )

    def compute_batch_changes(batch: DataFrame) -> DataFrame:
        overlapping = table.rows(_session_overlap_predicate(batch, gap_minutes))
        stored_sessions = overlapping.join(
            batch.select("base").distinct(), "base", "left_semi"
        )
        pickups = batch.withColumn("instant", to_micros("pickup_datetime"))
        return compute_session_changes(
            stored_sessions, pickups, gap_minutes * MICROS_PER_MINUTE
        )

    trips = clean_trips(
        stream_delivered_lines(spark, data_dir, FHV, files_per_batch), FHV
    )
    pickups = trips.select(
        parse_base_number("vendorid").alias("base"), "pickup_datetime"
    ).dropna()
    table.follow(pickups, compute_batch_changes)
    return table.rows()


def _session_overlap_predicate(batch: DataFrame, gap_minutes: int) -> str:
    """Build a SQL predicate for sessions within ``gap_minutes`` of the batch's time ranges.

    Sessions only grow and tombstones retain their full span, so once a version of a session
    matches, all later versions match too, as ``UpsertTable.rows`` requires.
    """
    predicates = (
        f"first_pickup_month <= {time_range.last_month} AND first_pickup <= {time_range.last}"
        f" AND last_pickup_month >= {time_range.first_month} AND last_pickup >= {time_range.first}"
        for time_range in collect_time_ranges(batch, "pickup_datetime", gap_minutes)
    )
    return " OR ".join(predicates) or "false"


JOBS = (stream_base_sessions,)
