"""Pre-load checks that compare pending files with the history tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import FEEDS, Feed
from farehouse.functions.cells import parse_double_sql
from farehouse.functions.clock import trip_duration_seconds
from farehouse.functions.keys import format_number_sql
from farehouse.functions.measures import safe_divide, row_count
from farehouse.operators.joins import join_null_safe
from farehouse.operators.merge import mark_inserts
from farehouse.plans.ingest.extract import read_cleaned
from farehouse.plans.ingest.history import CORRECTABLE_COLUMNS, KEY_COLUMN, PERIOD
from farehouse.plans.ingest.load import accepted, inspect_deliveries, build_landing
from farehouse.schemas import DOUBLE, TRIP_SCHEMA
from farehouse.session import run_concurrently
from farehouse.sources.deliveries import file_period, source_file_in, read_deliveries
from farehouse.sources.tables import find_table, history_name, read_history
from farehouse.storage.scratch import materialize


def preview_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load for every feed and report the outcome for each pending file.

    A file's ``status`` is accepted, rejected, or ignored if its month is not configured. Each row
    of an accepted file is inserted, skipped as a duplicate, or skipped despite correcting a trip's
    tip or total. If ``ignored_corrections`` is high, use an upsert instead.
    """
    amounts_sql = ", ".join(
        f"ifnull({format_number_sql(name)}, '')" for name in CORRECTABLE_COLUMNS
    )
    version_sql = f"concat_ws(' ', {KEY_COLUMN}, {amounts_sql}) AS version"

    def preview_feed(feed: Feed) -> DataFrame:
        raw = read_deliveries(spark, data_dir, feed)
        history = _read_history_if_exists(spark, data_dir, feed)
        history = (
            None if history is None else history.selectExpr(KEY_COLUMN, version_sql)
        )
        configured_files = inspect_deliveries(raw, feed, feed.calendar())
        landing = materialize(
            build_landing(raw, feed, accepted(configured_files)).selectExpr(
                KEY_COLUMN, version_sql, PERIOD
            )
        )
        marked_versions = mark_inserts(landing, history, "version", PERIOD)
        marked_rows = mark_inserts(
            marked_versions.withColumnRenamed("inserted", "is_new"),
            history,
            KEY_COLUMN,
            PERIOD,
        )
        counts = marked_rows.groupBy(PERIOD).agg(
            F.expr("count_if(inserted) AS inserts"),
            F.expr("count_if(NOT is_new) AS repeats"),
            F.expr("count_if(is_new AND NOT inserted) AS ignored_corrections"),
        )
        status = (
            F.when(
                source_file_in(
                    file.name for file in configured_files if file.rejection
                ),
                "rejected",
            )
            .when(source_file_in(file.name for file in configured_files), "accepted")
            .otherwise("ignored")
        )
        files = raw.groupBy(F.lit(feed.name).alias("feed"), "source_file").agg(
            status.alias("status"),
            row_count().alias("row_count"),
            file_period(feed).alias(PERIOD),
        )
        return files.join(counts, PERIOD, "left").drop(PERIOD).fillna(0)

    previews = run_concurrently(
        spark, [partial(preview_feed, feed) for feed in FEEDS.values()]
    )
    return reduce(DataFrame.unionByName, previews)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between each pending file and its feed's history.

    ``drift`` is the total variation distance, from 0 to 1: the share of the file's rows that would
    have to change buckets for the distributions to match. It detects unit changes, new codes and
    all-null columns, which pass row-level validation. Each code, ID and passenger count has its own
    bucket, as does null. Amounts are bucketed by order of magnitude, pickups by hour and dropoffs
    by trip duration. Feeds without a history table are skipped; an empty table gives a drift of 1.
    """
    bucket_key = ("column_name", "bucket")
    histogram_key = ("feed", "source_file", "column_name")
    histograms = []
    for feed in FEEDS.values():
        if (history := _read_history_if_exists(spark, data_dir, feed)) is not None:
            # After the union, history rows are identified by a null source_file.
            trips = read_cleaned(spark, data_dir, feed).unionByName(
                history, allowMissingColumns=True
            )
            histograms.append(_bucket_counts(trips, feed))
    if not histograms:
        raise FileNotFoundError(f"{data_dir} holds no history to compare with")

    counts = materialize(reduce(DataFrame.unionByName, histograms))
    totals = counts.groupBy(*histogram_key).agg(F.sum("count").alias("row_count"))
    share = safe_divide(F.col("count"), F.col("row_count"))
    shares = join_null_safe(counts, totals, histogram_key).withColumn("share", share)
    baseline = shares.filter("source_file IS NULL").selectExpr(
        "feed", *bucket_key, "share AS usual_share"
    )
    return (
        join_null_safe(
            shares.filter("source_file IS NOT NULL"),
            baseline,
            ("feed", *bucket_key),
            "left",
        )
        .groupBy(*histogram_key, "row_count")
        .agg(F.expr("sum(greatest(share - ifnull(usual_share, 0), 0)) AS drift"))
    )


def _read_history_if_exists(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame | None:
    exists = find_table(spark, data_dir, history_name(feed)) is not None
    return read_history(spark, data_dir, feed) if exists else None


def _bucket_counts(trips: DataFrame, feed: Feed) -> DataFrame:
    """Return the trip ``count`` per file, declared column and ``bucket``."""
    columns = list(feed.trip_names.values())
    bucket_exprs = {
        **{
            c: f"floor(asinh(nanvl({c}, NULL)) * 2)"
            for c in columns
            if TRIP_SCHEMA[c] == DOUBLE
        },
        "passenger_count": "floor(nanvl(passenger_count, NULL))",
        "pickup_datetime": "hour(pickup_datetime)",
        "dropoff_datetime": "floor(asinh(minutes) * 2)",
    }
    # Normalize numeric strings such as 1 and 1.0 after aggregating, when few rows remain.
    bucket = F.expr(
        f"coalesce(STRING({parse_double_sql('spelling')}), spelling) AS bucket"
    )
    return (
        trips.withColumn("minutes", trip_duration_seconds() / 60)
        .selectExpr(
            "source_file",
            *(f"STRING({bucket_exprs.get(c, c)}) AS {c}" for c in columns),
        )
        .unpivot("source_file", columns, "column_name", "spelling")
        .groupBy("source_file", "column_name", "spelling")
        .count()
        .groupBy(F.lit(feed.name).alias("feed"), "source_file", "column_name", bucket)
        .agg(F.sum("count").alias("count"))
    )


JOBS = (preview_merge, feed_drift)
