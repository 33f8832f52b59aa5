"""Readers for raw monthly deliveries: ``source_file`` plus a feed's columns, all as strings."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import Feed, Month
from farehouse.schemas import STRING, to_ddl
from farehouse.sources.csv_files import (
    CSV_OPTIONS,
    list_matching_files,
    extract_file_name,
    read_by_header,
)
from farehouse.sources.tables import find_table, read_table, stream_table
from farehouse.storage.scratch import materialize

RAW_ENCODING = "ISO-8859-1"


def read_deliveries(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    months: Iterable[Month] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read a feed's raw records, optionally filtered to the given months.

    The directory may contain gzipped Latin-1 CSV files (``<feed>_tripdata_<year>-<MM>.csv.gz``), a
    ``<feed>_feed`` table of already extracted records, or both. If a month is in both, the file
    takes precedence. Files are materialized once because a load scans its input several times.
    With ``strict``, a file missing a required column raises an error instead of producing nulls.
    """
    requested_names = (
        None if months is None else [feed.raw_name(month) for month in months]
    )
    files = list_matching_files(spark, data_dir, feed.raw_pattern)
    files = [
        file
        for file in files
        if requested_names is None or file.name in requested_names
    ]

    def read_files() -> DataFrame:
        required = feed.required_columns if strict else ()
        raw_df = read_by_header(spark, files, feed.raw_columns, RAW_ENCODING, required)
        return materialize(_with_source_file(raw_df, feed).drop("file_path"))

    if find_table(spark, data_dir, _table_name(feed)) is None:
        return read_files()
    df = read_table(spark, data_dir, _table_name(feed), _table_columns(feed))
    if requested_names is not None:
        df = df.filter(source_file_in(requested_names))
    if files:
        df = df.filter(~source_file_in(file.name for file in files)).unionByName(
            read_files()
        )
    return df


def stream_delivered_files(
    spark: SparkSession, input_dir: str, feed: Feed, encoding: str = RAW_ENCODING
) -> DataFrame:
    """Stream raw files moved into a directory or its subdirectories, including ``file_path``.

    Each micro-batch reads all available files, so a directory of part files is never split across
    batches. A file that does not match the feed's schema fails the stream instead of being misread.
    """
    raw_df = spark.readStream.option("recursiveFileLookup", True).csv(
        str(input_dir),
        to_ddl(dict.fromkeys(feed.raw_columns, STRING)),
        encoding=encoding,
        multiLine=True,
        enforceSchema=False,
        **CSV_OPTIONS,
    )
    with_source_df = _with_source_file(raw_df.select("*", "_metadata.file_path"), feed)
    return with_source_df.filter("source_file != ''")


def stream_delivered_lines(
    spark: SparkSession, data_dir: str, feed: Feed, files_per_batch: int
) -> DataFrame:
    """Stream a feed's table of extracted raw records."""
    return stream_table(
        spark, data_dir, _table_name(feed), _table_columns(feed), files_per_batch
    )


def source_file_in(file_names: Iterable[str]) -> Column:
    """Return a predicate matching rows from any of the given files."""
    return F.col("source_file").isin(list(file_names))


def file_period(feed: Feed) -> Column:
    """Parse the period (e.g. 202008) from ``source_file``; null if the name does not match."""
    pattern = rf"\A{feed.raw_pattern}\z"
    year_month = F.regexp_replace("source_file", pattern, "$1$2")
    return F.when(F.col("source_file").rlike(pattern), year_month.cast("int"))


def _with_source_file(df: DataFrame, feed: Feed) -> DataFrame:
    return df.select(
        extract_file_name("file_path", feed.raw_pattern).alias("source_file"), "*"
    )


def _table_name(feed: Feed) -> str:
    return f"{feed.name}_feed"


def _table_columns(feed: Feed) -> dict[str, str]:
    return dict.fromkeys(("source_file", *feed.raw_columns), STRING)
