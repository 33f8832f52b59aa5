"""Streaming jobs that load each trip exactly once."""

from collections.abc import Iterator
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import GREEN, YELLOW, feed_named
from farehouse.functions.keys import trip_id_sql
from farehouse.operators.joins import join_null_safe
from farehouse.plans.ingest.extract import clean_trips
from farehouse.plans.ingest.history import HistoryTable
from farehouse.plans.ingest.load import backfill
from farehouse.schemas import STRING, TRIP_SCHEMA
from farehouse.sources.deliveries import (
    RAW_ENCODING,
    stream_delivered_files,
    stream_delivered_lines,
)
from farehouse.storage.scratch import Materializer, scratch_tables
from farehouse.storage.tables import Namespace
from farehouse.streaming.sinks import (
    FILES_PER_BATCH,
    BatchTable,
    process_available_batches,
    collect_time_ranges,
)

# Metadata key for the history table's last load ID before the stream first ran.
_STREAM_START_KEY = "stream_began_after"

_TRIP_KEY = ("vendorid", "pickup_datetime")
_TRIP_DETAILS = (
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
    "total_amount",
)


def stream_load_history(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    namespace: Namespace | None = None,
    feed: str = YELLOW.name,
    encoding: str = RAW_ENCODING,
) -> DataFrame:
    """Merge new raw files from ``inbox`` and return all rows added since the stream first ran.

    A missing history table is initialized from the one in ``data_dir``. Each micro-batch runs as a
    regular backfill, so the result does not depend on how files are batched, and reprocessing a
    batch or file is idempotent.
    """
    feed = feed_named(feed)
    history = HistoryTable.open(namespace or Namespace.scratch(spark), feed, data_dir)
    if history.note(_STREAM_START_KEY) is None:
        history.keep_note(_STREAM_START_KEY, history.last_load())

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_tables() as materialize_scoped:
            for raw_df in _split_resent_files(batch_df, materialize_scoped):
                backfill(history, raw_df, feed.calendar())

    process_available_batches(
        stream_delivered_files(spark, inbox, feed, encoding), history, merge_batch
    )
    return history.trips_after(history.note(_STREAM_START_KEY))


def stream_dedup_green_trips(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append green trips to ``green_trips_once``, deduplicated by vendor and pickup time.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would need unbounded state. Each
    batch is instead anti-joined against the target table, filtered to the batch's time ranges.
    """
    schema = {
        name: TRIP_SCHEMA.get(name, STRING)
        for name in (*_TRIP_KEY, "tripid", *_TRIP_DETAILS)
    }
    namespace = namespace or Namespace.scratch(spark)
    table = BatchTable(
        namespace, "green_trips_once", schema, by_month_of=["pickup_datetime"]
    )

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        trips_df = batch_df.groupBy(*_TRIP_KEY).agg(
            F.min(F.struct(*_TRIP_DETAILS)).alias("trip")
        )
        existing_keys_df = table.rows(_time_range_predicate(batch_df)).select(
            *_TRIP_KEY
        )
        new_trips_df = join_null_safe(
            trips_df, existing_keys_df, _TRIP_KEY, "left_anti"
        )
        return new_trips_df.selectExpr(
            *_TRIP_KEY, f"{trip_id_sql()} AS tripid", "trip.*"
        )

    raw_df = stream_delivered_lines(spark, data_dir, GREEN, files_per_batch)
    table.follow(
        clean_trips(raw_df, GREEN).filter("vendorid IS NOT NULL"), deduplicate_batch
    )
    return table.rows()


def _time_range_predicate(batch_df: DataFrame) -> str:
    predicates = (
        (
            "pickup_datetime_month IS NULL"
            if month is None
            else f"pickup_datetime_month = {month} AND pickup_datetime BETWEEN {start} AND {end}"
        )
        for start, month, end, _ in collect_time_ranges(batch_df, "pickup_datetime")
    )
    return " OR ".join(predicates) or "false"


def _split_resent_files(
    batch_df: DataFrame, materialize_scoped: Materializer
) -> Iterator[DataFrame]:
    """Split a batch into sub-batches (usually one) with at most one file per month.

    Several subdirectories may deliver the same month. If read as one file, the resent rows would
    look like within-file duplicates, which are retained.
    """
    file_col = F.expr("concat(substring_index(file_path, source_file, 1), source_file)")
    raw_df = materialize_scoped(batch_df.withColumn("file", file_col).drop("file_path"))
    files_by_month = (
        raw_df.groupBy("source_file").agg(F.sort_array(F.collect_set("file"))).collect()
    )
    for file_group in zip_longest(*(files for _, files in files_by_month)):
        yield raw_df.filter(
            F.col("file").isin([path for path in file_group if path is not None])
        )


JOBS = (stream_load_history, stream_dedup_green_trips)
