"""Extract raw files: standardize column names, cast types and normalize nulls."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import FEEDS, FHV, GREEN, YELLOW, Feed
from farehouse.functions.cells import MISSING_TOKENS, parse_value_sql
from farehouse.operators.sizing import repartition_if_small
from farehouse.schemas import TRIP_SCHEMA
from farehouse.sources.csv_files import CSV_OPTIONS
from farehouse.sources.deliveries import file_period, read_deliveries
from farehouse.storage.location import Location
from farehouse.storage.scratch import create_scratch_folder
from farehouse.storage.tables import new_pending_folder, swap_in

# For-hire columns that cleaning maps to taxi columns with a different meaning.
FOR_HIRE_COLUMNS = ("dispatching_base_num", "sr_flag", "affiliated_base_number")


def clean_trips(
    raw_df: DataFrame, feed: Feed, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Clean a batch or streaming DataFrame in a single projection, without dropping rows.

    Returns ``source_file`` and the feed's declared columns, renamed to match the trip schema.
    Absent columns, ``missing_tokens`` and unparseable timestamps or numbers all become null.
    """
    input_columns = {name.lower() for name in raw_df.columns}

    def clean_column_sql(raw_name: str, name: str) -> str:
        if raw_name not in input_columns:
            return f"CAST(NULL AS {TRIP_SCHEMA[name]}) AS {name}"
        return (
            f"{parse_value_sql(raw_name, TRIP_SCHEMA[name], missing_tokens)} AS {name}"
        )

    return raw_df.selectExpr(
        "source_file", *(clean_column_sql(*names) for names in feed.trip_names.items())
    )


def read_cleaned(
    spark: SparkSession, data_dir: str, feed: Feed, strict: bool = False
) -> DataFrame:
    """Read and clean all of a feed's raw files."""
    return clean_trips(
        repartition_if_small(read_deliveries(spark, data_dir, feed, strict=strict)),
        feed,
    )


def write_cleaned_files(cleaned_df: DataFrame, feed: Feed, output: Location) -> None:
    """Write each month to a ``<feed>_<year>_<month>`` folder as UTF-8 CSV part files with headers.

    All months are written in one pass, without a shuffle, and each then replaces its previous
    output. Rows from files with no month in their name go to ``<feed>_undated``.
    """
    folder_name = F.expr(
        f"concat('{feed.name}_', coalesce(concat(period DIV 100, '_', period % 100), 'undated'))"
    )
    output_df = cleaned_df.withColumn("period", file_period(feed)).withColumn(
        "folder", folder_name
    )
    pending_dir = new_pending_folder(output)
    output_df.drop("source_file", "period").write.partitionBy("folder").options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss", **CSV_OPTIONS
    ).csv(pending_dir.path)
    for partition_dir in pending_dir.children():
        swap_in(
            partition_dir, output / partition_dir.name.removeprefix("folder="), output
        )


def extract_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean a feed's raw files, write them as CSV and return the cleaned rows.

    With ``strict``, a file that lacks a required column is rejected instead of filled with nulls.
    """
    cleaned_df = read_cleaned(spark, data_dir, feed, strict)
    output = (
        create_scratch_folder(spark)
        if output_dir is None
        else Location(spark, output_dir)
    )
    write_cleaned_files(cleaned_df, feed, output)
    return cleaned_df


def extract_green_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert raw green taxi files to one cleaned CSV output per month."""
    return extract_feed(spark, data_dir, GREEN, output_dir, strict)


def extract_yellow_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert raw yellow taxi files to one cleaned CSV output per month."""
    return extract_feed(spark, data_dir, YELLOW, output_dir, strict)


def extract_fhv_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert raw for-hire files to one cleaned CSV output per month, with taxi column names."""
    return extract_feed(spark, data_dir, FHV, output_dir, strict)


def unify_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned trips of all feeds by column name, filling missing columns with nulls.

    The yellow feed's congestion surcharge is dropped. The for-hire base and shared-ride columns
    keep their raw names, so that they are not mixed with vendor IDs and meter flags.
    """
    trips_by_feed = {
        name: read_cleaned(spark, data_dir, feed) for name, feed in FEEDS.items()
    }
    trips_by_feed[YELLOW.name] = trips_by_feed[YELLOW.name].drop("congestion_surcharge")
    trips_by_feed[FHV.name] = trips_by_feed[FHV.name].withColumnsRenamed(
        {FHV.trip_names[raw_name]: raw_name for raw_name in FOR_HIRE_COLUMNS}
    )
    tagged_dfs = (
        df.drop("source_file").selectExpr(f"'{name}' AS feed", "*")
        for name, df in trips_by_feed.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


JOBS = (extract_green_feed, extract_yellow_feed, extract_fhv_feed, unify_feed_columns)
