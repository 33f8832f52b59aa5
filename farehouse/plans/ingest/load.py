"""Load raw monthly files into the history tables: a single month, a backfill, or all feeds."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.feeds import (
    ALL_MONTHS,
    FEEDS,
    FHV,
    GREEN,
    YELLOW,
    Feed,
    Month,
    feed_named,
)
from farehouse.functions.cells import parse_double_sql, parse_string_sql
from farehouse.functions.measures import row_count
from farehouse.operators.merge import mark_inserts
from farehouse.operators.sizing import add_codegen_barrier, repartition_if_small
from farehouse.plans.ingest.extract import clean_trips
from farehouse.plans.ingest.history import (
    KEY_COLUMN,
    PERIOD,
    HistoryTable,
    to_history,
    to_landing,
)
from farehouse.schemas import (
    HISTORY_SCHEMA,
    FINGERPRINT_COLUMNS,
    LANDING_SCHEMA,
    NUMERIC_CODES,
)
from farehouse.session import run_concurrently
from farehouse.sources.deliveries import source_file_in, read_deliveries
from farehouse.sources.tables import create_small_df
from farehouse.storage.scratch import scratch_tables
from farehouse.storage.tables import LOAD_ID, Namespace, Table

log = logging.getLogger(__name__)

FILES_PER_PASS = 12


class RejectedFile(ValueError):
    """Raised when a file has a non-numeric value in a numeric code column."""


@dataclass(frozen=True)
class Delivery:
    """Metadata for a monthly file, including its load ID if any trips were inserted.

    The checksum covers the fingerprint columns and is independent of row order.
    """

    name: str
    month: Month
    rows: int
    bad_rows: int
    checksum: str
    load_id: int | None = None

    @property
    def rejection(self) -> str | None:
        """The reason the whole file is rejected, or None if it is valid."""
        if not self.bad_rows:
            return None
        codes = " or ".join(NUMERIC_CODES)
        return f"{self.name} is rejected: {codes} is no number in {self.bad_rows} of its rows"


def inspect_deliveries(
    raw: DataFrame, feed: Feed, months: Iterable[Month]
) -> list[Delivery]:
    """Summarize the files delivered for ``months``, oldest first, parsing only numeric codes."""
    month_by_file = {feed.raw_name(month): month for month in months}
    has_invalid_code = " OR ".join(
        f"({parse_string_sql(code)} IS NOT NULL AND {parse_double_sql(code)} IS NULL)"
        for code in feed.raw_names_of(NUMERIC_CODES)
    )
    hash_inputs_sql = ", ".join(
        f"ifnull({name}, '')" for name in feed.raw_names_of(FINGERPRINT_COLUMNS)
    )
    selected_df = raw.filter(source_file_in(month_by_file))
    file_stats_df = selected_df.groupBy("source_file").agg(
        row_count(),
        F.expr(f"count_if({has_invalid_code})"),
        F.expr(f"STRING(sum(CAST(xxhash64({hash_inputs_sql}) AS DECIMAL(28, 0))))"),
    )
    return [
        Delivery(name, month_by_file[name], *stats)
        for name, *stats in sorted(file_stats_df.collect())
    ]


def accepted(deliveries: Sequence[Delivery]) -> list[Delivery]:
    """Return the valid deliveries and log the rejection reason for the others."""
    for delivery in deliveries:
        if delivery.rejection:
            log.warning(delivery.rejection)
    return [delivery for delivery in deliveries if not delivery.rejection]


def checksums_by_file(deliveries: Iterable[Delivery]) -> dict[str, str]:
    return {delivery.name: delivery.checksum for delivery in deliveries}


def build_landing(
    raw: DataFrame, feed: Feed, deliveries: Iterable[Delivery]
) -> DataFrame:
    """Clean the rows of the given deliveries and prepare them for merging."""
    period_by_file = {delivery.name: delivery.month.period for delivery in deliveries}
    period_map = F.create_map(*map(F.lit, chain(*period_by_file.items()))).cast(
        "map<string, int>"
    )
    cleaned_df = clean_trips(
        repartition_if_small(raw.filter(source_file_in(period_by_file))), feed
    )
    with_period_df = cleaned_df.withColumn(
        PERIOD, period_map[F.col("source_file")]
    ).drop("source_file")
    return to_landing(add_codegen_barrier(with_period_df), feed)


def build_accepted_landing(raw: DataFrame, feed: Feed) -> DataFrame:
    """Build landing rows from all valid files in the feed's configured months."""
    return build_landing(
        raw, feed, accepted(inspect_deliveries(raw, feed, feed.calendar()))
    )


def backfill(
    history: HistoryTable,
    raw: DataFrame,
    months: Iterable[Month],
    files_per_pass: int = FILES_PER_PASS,
) -> list[Delivery]:
    """Merge the given months with the same result as loading them one by one, oldest first.

    Each batch of ``files_per_pass`` files is cleaned and hashed once, with one scan of the stored
    fingerprints and one write. An interrupted run loses at most the current batch and resumes when
    rerun. Previously merged files with unchanged checksums are skipped, purely as a performance
    optimization.
    """
    deliveries = inspect_deliveries(raw, history.feed, months)
    return _merge_deliveries(history, raw, deliveries, files_per_pass)


def _merge_deliveries(
    history: HistoryTable,
    raw: DataFrame,
    deliveries: Sequence[Delivery],
    files_per_pass: int,
) -> list[Delivery]:
    load_id_by_period = {}
    with history.sole_writer():
        merged_checksums = history.merged_files()
        pending_files = [
            file
            for file in accepted(deliveries)
            if merged_checksums.get(file.name) != file.checksum
        ]
        for batch in batched(pending_files, files_per_pass):
            with scratch_tables() as write_scratch:
                load_id_by_period |= history.merge(
                    write_scratch(build_landing(raw, history.feed, batch))
                ).loads
            history.record_files(checksums_by_file(batch))
    return [
        replace(file, load_id=load_id_by_period.get(file.month.period))
        for file in deliveries
    ]


def backfill_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    namespace: Namespace | None = None,
    years: Iterable[int] | None = None,
    months: Iterable[int] = ALL_MONTHS,
) -> HistoryTable:
    """Backfill one feed from ``data_dir``. Defaults to all months of its configured years."""
    calendar = feed.calendar(years, months)
    raw = read_deliveries(spark, data_dir, feed, calendar)
    history, deliveries = run_concurrently(
        spark,
        [
            partial(
                HistoryTable.open, namespace or Namespace.scratch(spark), feed, data_dir
            ),
            partial(inspect_deliveries, raw, feed, calendar),
        ],
    )
    _merge_deliveries(history, raw, deliveries, FILES_PER_PASS)
    return history


def backfill_green_history(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    years: Iterable[int] = GREEN.years,
    months: Iterable[int] = ALL_MONTHS,
) -> DataFrame:
    """Merge the pending green months, insert-only, and return the full green history."""
    return backfill_feed(spark, data_dir, GREEN, namespace, years, months).trips()


def backfill_yellow_history(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    years: Iterable[int] = YELLOW.years,
    months: Iterable[int] = ALL_MONTHS,
) -> DataFrame:
    """Merge the pending yellow months, insert-only, and return the full yellow history."""
    return backfill_feed(spark, data_dir, YELLOW, namespace, years, months).trips()


def backfill_fhv_history(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    years: Iterable[int] = FHV.years,
    months: Iterable[int] = ALL_MONTHS,
) -> DataFrame:
    """Merge the pending for-hire months, insert-only, and return the full for-hire history."""
    return backfill_feed(spark, data_dir, FHV, namespace, years, months).trips()


def simulate_backfill(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows a backfill of the configured months would insert into an empty history."""
    inserts_df = mark_inserts(
        build_accepted_landing(raw, feed), None, KEY_COLUMN, PERIOD
    ).filter("inserted")
    return to_history(inserts_df).selectExpr(*HISTORY_SCHEMA)


def load_month(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    year: int,
    month: int,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Load one monthly file through the landing table, as the recurring job does.

    Overwrites ``<feed>_landing`` with this batch and returns it with an ``inserted`` flag marking
    the rows added to the history. An invalid file raises ``RejectedFile`` before any write.
    """
    feed = feed_named(feed)
    (target_month,) = feed.calendar([year], [month])
    raw = read_deliveries(spark, data_dir, feed, [target_month])
    deliveries = inspect_deliveries(raw, feed, [target_month])
    for delivery in deliveries:
        if delivery.rejection:
            raise RejectedFile(delivery.rejection)

    namespace = namespace or Namespace.scratch(spark)
    landing_table = _landing_table(namespace, feed)
    history, staged_version = run_concurrently(
        spark,
        [
            partial(HistoryTable.open, namespace, feed, data_dir),
            lambda: landing_table.stage(
                build_landing(raw, feed, deliveries).selectExpr(*LANDING_SCHEMA)
            ),
        ],
    )
    with history.sole_writer():
        landing_table.publish_version(staged_version, LANDING_SCHEMA)
        batch_df = landing_table.read().withColumn(PERIOD, F.lit(target_month.period))
        merge_result = history.merge(batch_df)
        history.record_files(checksums_by_file(deliveries))
    return merge_result.rows.drop(PERIOD)


def load_yellow_month(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    year: int = 2020,
    month: int = 8,
) -> DataFrame:
    """Load one yellow file through the landing table. Defaults to August 2020."""
    return load_month(spark, data_dir, YELLOW.name, year, month, namespace)


def load_all_feeds(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    feeds: Iterable[str] = tuple(FEEDS),
    years: Sequence[int] | Mapping[str, Sequence[int]] | None = None,
    months: Sequence[int] = ALL_MONTHS,
) -> DataFrame:
    """Load the selected feeds, years and months, and return reconciled row counts per file.

    ``years`` is either one list for all feeds or a mapping from feed name to list; a feed without
    one uses its configured years. The feeds are independent and are loaded concurrently.
    """
    calendars = {
        feed: feed.calendar(
            years.get(feed.name) if isinstance(years, Mapping) else years, months
        )
        for feed in map(feed_named, feeds)
    }
    if not calendars:
        raise ValueError("choose at least one feed")
    namespace = namespace or Namespace.scratch(spark)

    def load_feed(feed: Feed) -> DataFrame:
        history = HistoryTable.open(namespace, feed, data_dir)
        raw = read_deliveries(spark, data_dir, feed, calendars[feed])
        with history.sole_writer():
            if not (landing_table := _landing_table(namespace, feed)).exists():
                landing_table.create(LANDING_SCHEMA)
            previous_load_id = history.last_load()
            return _reconcile_row_counts(
                history, backfill(history, raw, calendars[feed]), previous_load_id
            )

    report_dfs = run_concurrently(
        spark, [partial(load_feed, feed) for feed in calendars]
    )
    return reduce(DataFrame.unionByName, report_dfs)


def _landing_table(namespace: Namespace, feed: Feed) -> Table:
    return Table(namespace, f"{feed.name}_landing")


def _reconcile_row_counts(
    history: HistoryTable, deliveries: Sequence[Delivery], previous_load_id: int
) -> DataFrame:
    """Reconcile each file's row count with the stored row count from Parquet metadata."""
    files_df = create_small_df(
        history.spark,
        [(*file.month, file.rows, file.load_id) for file in deliveries],
        {
            "file_year": "int",
            "file_month": "int",
            "rows_read": "bigint",
            LOAD_ID: "bigint",
        },
    )
    load_group = F.greatest(LOAD_ID, F.lit(previous_load_id)).alias(LOAD_ID)
    stored_counts_df = (
        history.read().groupBy(load_group).agg(row_count().alias("rows_inserted"))
    )
    # One row per file, preceded by a null-month row that counts all previously stored rows.
    cumulative_window = Window.orderBy(F.asc_nulls_first("file_year"), "file_month")
    return (
        files_df.join(stored_counts_df, LOAD_ID, "full")
        .fillna({"rows_inserted": 0})
        .select(
            F.lit(history.feed.name).alias("feed"),
            "file_year",
            "file_month",
            "rows_read",
            "rows_inserted",
            F.expr("rows_read - rows_inserted AS rows_skipped"),
            F.sum("rows_inserted").over(cumulative_window).alias("history_rows"),
        )
        .filter("file_year IS NOT NULL")
    )


JOBS = (
    backfill_green_history,
    backfill_yellow_history,
    backfill_fhv_history,
    load_month,
    load_yellow_month,
    load_all_feeds,
)
