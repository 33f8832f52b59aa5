"""Load cleaned CSV files with strict validation: one invalid line rejects the whole file.

Unlike extraction, nothing is repaired. Only empty fields are treated as null; every other field
must parse as its column's type.
"""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import FEEDS, GREEN, Feed, feed_named
from farehouse.functions.cells import array_literal_sql, parse_value_sql
from farehouse.functions.csv_lines import (
    get_fields_at,
    has_unclosed_quote,
    find_column_indices,
    split_csv_line,
)
from farehouse.functions.measures import row_count
from farehouse.operators.sizing import broadcast_if_small, repartition_if_small
from farehouse.plans.ingest.extract import clean_trips, write_cleaned_files
from farehouse.plans.ingest.history import PERIOD, HistoryTable, to_history, to_landing
from farehouse.schemas import (
    CLEANED_LINES_SCHEMA,
    HISTORY_SCHEMA,
    LANDING_SCHEMA,
    DOUBLE,
    STRING,
    TIMESTAMP,
    TRIP_SCHEMA,
)
from farehouse.session import run_concurrently
from farehouse.sources.cleaned_files import (
    CLEANED_STEM_PATTERN,
    CleanedFiles,
    read_cleaned_files,
)
from farehouse.sources.deliveries import read_deliveries
from farehouse.storage.location import Location
from farehouse.storage.scratch import materialize, create_scratch_folder
from farehouse.storage.tables import Namespace, publish


def parse_lines(files: CleanedFiles) -> DataFrame:
    """Parse, cast and validate each line using the header of its part file.

    Each line gets the trip columns, its file's ``feed`` and ``period``, and the first failed check
    as ``reason``: bad_header, bad_width, bad_time or bad_number. For the last two, ``bad_column``
    names the leftmost invalid field.
    """
    non_string_types = {
        name: LANDING_SCHEMA[name]
        for name in TRIP_SCHEMA
        if LANDING_SCHEMA[name] != STRING
    }

    def first_invalid_column_sql(data_type: str) -> str:
        position_exprs = (
            f"IF({name} IS NOT NULL AND {name}_value IS NULL, places[{index}], NULL)"
            for index, name in enumerate(TRIP_SCHEMA)
            if non_string_types.get(name) == data_type
        )
        return (
            f"get(names, array_min(array_compact(array({', '.join(position_exprs)}))))"
        )

    reason_sql = """CASE
        WHEN names IS NULL THEN 'bad_header'
        WHEN is_unclosed OR size(cells) != size(names) THEN 'bad_width'
        WHEN bad_time IS NOT NULL THEN 'bad_time'
        WHEN bad_number IS NOT NULL THEN 'bad_number'
    END"""
    return (
        repartition_if_small(files.lines)
        .join(broadcast_if_small(_valid_layouts(files.headers)), "part", "left")
        .withColumn("cells", split_csv_line("line_text"))
        .withColumn("is_unclosed", has_unclosed_quote("line_text"))
        .withColumn("trip", get_fields_at("cells", "places"))
        .selectExpr(
            "*",
            *(
                f"get(trip, {index}) AS {name}"
                for index, name in enumerate(TRIP_SCHEMA)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{parse_value_sql(name, non_string_types[name])} AS {name}_value"
                for name in non_string_types
            ),
        )
        .selectExpr(
            "*",
            f"{first_invalid_column_sql(TIMESTAMP)} AS bad_time",
            f"{first_invalid_column_sql(DOUBLE)} AS bad_number",
        )
        .selectExpr("*", f"{reason_sql} AS reason")
        .selectExpr(
            *CLEANED_LINES_SCHEMA,
            "reason",
            "CASE reason WHEN 'bad_time' THEN bad_time WHEN 'bad_number' THEN bad_number END"
            " AS bad_column",
            "feed",
            PERIOD,
            *(
                name if TRIP_SCHEMA[name] == STRING else f"{name}_value AS {name}"
                for name in TRIP_SCHEMA
            ),
        )
    )


def quarantine_cleaned_lines(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Quarantine every line that fails strict validation, so that it can be repaired.

    Each run rebuilds ``quarantined_lines``, so a line appears once, and only until it is fixed.
    """
    # Use explode to drop lines with a null reason. A filter would be pushed down below the parsing,
    # and would then split each line again for every column that it tests.
    reason = F.explode(F.array_compact(F.array("reason"))).alias("reason")
    parsed_df = parse_lines(read_cleaned_files(spark, data_dir))
    invalid_df = parsed_df.select(*CLEANED_LINES_SCHEMA, reason, "bad_column")
    return publish(invalid_df, "quarantined_lines", namespace)


def load_cleaned_files(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    feeds: Iterable[str] = tuple(FEEDS),
) -> DataFrame:
    """Merge every valid cleaned file into its feed's history and return the inserted rows.

    All lines are validated before any are loaded. Invalid files are listed in ``rejected_files``
    with their first invalid line and its reason; they do not block later files.
    """
    namespace = namespace or Namespace.scratch(spark)
    parsed_df = materialize(
        parse_lines(read_cleaned_files(spark, data_dir)).drop("line_text")
    )
    rejected_files_df = publish(
        _summarize_rejections(parsed_df), "rejected_files", namespace
    )
    valid_df = parsed_df.join(
        broadcast_if_small(rejected_files_df), "file_name", "left_anti"
    )

    def load_feed(feed: Feed) -> DataFrame:
        landing_df = to_landing(valid_df.filter(F.col("feed") == feed.name), feed)
        merge_result = HistoryTable.open(namespace, feed, data_dir).merge(landing_df)
        inserts_df = to_history(merge_result.rows.filter("inserted"))
        return inserts_df.selectExpr("line_id", "file_name", *HISTORY_SCHEMA)

    inserted_dfs = run_concurrently(
        spark, [partial(load_feed, feed) for feed in map(feed_named, feeds)]
    )
    return reduce(DataFrame.unionByName, inserted_dfs)


def raw_files_to_history(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    feed: str = GREEN.name,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Load a feed's configured months via cleaned CSV files, and return its history.

    The result is the same as a backfill. The files are kept in ``cleaned_dir`` for downstream
    consumers and as an audit trail.
    """
    feed = feed_named(feed)
    history = HistoryTable.open(namespace or Namespace.scratch(spark), feed, data_dir)
    cleaned_location = (
        create_scratch_folder(spark)
        if cleaned_dir is None
        else Location(spark, cleaned_dir)
    )
    raw_df = read_deliveries(spark, data_dir, feed, feed.calendar())
    write_cleaned_files(
        clean_trips(repartition_if_small(raw_df), feed), feed, cleaned_location
    )
    load_cleaned_files(spark, cleaned_location.path, history.namespace, [feed.name])
    return history.trips()


def _valid_layouts(headers_df: DataFrame) -> DataFrame:
    """Return trip column positions for headers with only history columns and no duplicates."""
    feed_sql, year_sql, month_sql = (
        rf"regexp_extract(file_name, r'\A{CLEANED_STEM_PATTERN}[.]csv\z', {group})"
        for group in (1, 2, 3)
    )
    return (
        headers_df.selectExpr(
            "*", "transform(split(lower(header_text), ','), n -> trim(n)) AS names"
        )
        .filter(
            f"size(array_intersect(names, {array_literal_sql(HISTORY_SCHEMA)})) = size(names)"
        )
        .withColumn(
            "places", find_column_indices("names", array_literal_sql(TRIP_SCHEMA))
        )
        .selectExpr(
            "part",
            "names",
            "places",
            f"{feed_sql} AS feed",
            f"try_cast({year_sql} AS INT) * 100 + try_cast({month_sql} AS INT) AS {PERIOD}",
        )
    )


def _summarize_rejections(parsed_df: DataFrame) -> DataFrame:
    first_error = F.min(F.struct("line_id", "reason", "bad_column")).alias("first")
    return (
        parsed_df.filter("reason IS NOT NULL")
        .groupBy("file_name")
        .agg(row_count().alias("bad_lines"), first_error)
        .select("file_name", "bad_lines", "first.*")
    )


JOBS = (quarantine_cleaned_lines, load_cleaned_files, raw_files_to_history)
