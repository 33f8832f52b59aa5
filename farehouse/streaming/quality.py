"""Streaming data quality checks for the yellow taxi feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import YELLOW
from farehouse.functions.cells import parse_floored_number
from farehouse.functions.measures import row_count
from farehouse.plans.ingest.extract import clean_trips
from farehouse.plans.warehouse.checks import ACCEPTED_PAYMENT_TYPES
from farehouse.plans.warehouse.zones import flag_listed_location, read_zones
from farehouse.session import run_concurrently
from farehouse.sources.deliveries import stream_delivered_lines
from farehouse.storage.tables import Namespace
from farehouse.streaming.sinks import FILES_PER_BATCH, BatchTable, keep_current

QUALITY_FLAGS = ("no_vendor", "no_pickup_time", "unlisted_location", "bad_payment")


def flag_quality_issues(
    cleaned: DataFrame, zones: DataFrame, payment_types: Sequence[int]
) -> DataFrame:
    """Add a non-null boolean flag for each issue that downstream warehouse checks would report."""
    trips = cleaned
    for endpoint in ("pickup", "dropoff"):
        trips = trips.withColumn("location", _try_cast_code(f"{endpoint}_location_id"))
        trips = flag_listed_location(trips, "location", zones, f"{endpoint}_listed")
    is_accepted = _try_cast_code("payment_type").isin(list(payment_types))
    return trips.withColumn("is_accepted", is_accepted).selectExpr(
        *cleaned.columns,
        "vendorid IS NULL AS no_vendor",
        "pickup_datetime IS NULL AS no_pickup_time",
        "NOT (pickup_listed AND dropoff_listed) AS unlisted_location",
        "is_accepted IS NOT TRUE AS bad_payment",
    )


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    payment_types: Sequence[int] = ACCEPTED_PAYMENT_TYPES,
) -> DataFrame:
    """Upsert failure counts for each yellow source file into ``yellow_feed_quality``.

    Rows that fail a check are appended to ``yellow_flagged_rows`` for investigation.
    """
    namespace = namespace or Namespace.scratch(spark)
    lines = stream_delivered_lines(spark, data_dir, YELLOW, files_per_batch)
    checked = flag_quality_issues(
        clean_trips(lines, YELLOW), read_zones(spark, data_dir), payment_types
    )
    is_flagged = " OR ".join(QUALITY_FLAGS)
    counts = checked.groupBy("source_file").agg(
        row_count().alias("row_count"),
        *(F.expr(f"count_if({flag}) AS {flag}") for flag in QUALITY_FLAGS),
        F.expr(f"count_if({is_flagged}) AS flagged_rows"),
    )
    flagged_table = BatchTable(namespace, "yellow_flagged_rows", dict(checked.dtypes))
    stored_counts, _ = run_concurrently(
        spark,
        [
            partial(
                keep_current, counts, namespace, "yellow_feed_quality", ["source_file"]
            ),
            partial(flagged_table.follow, checked.filter(is_flagged)),
        ],
    )
    return stored_counts


def _try_cast_code(column: str) -> Column:
    """Parse a code column as staging does, but return null for values that would fail there."""
    return F.when(F.isnull(column), 0).otherwise(parse_floored_number(column))


JOBS = (stream_feed_quality,)
