"""Pre-load data quality audits for raw deliveries."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.feeds import FEEDS, Feed
from farehouse.functions.cells import (
    array_literal_sql,
    parse_string_sql,
    parse_value_sql,
)
from farehouse.functions.clock import month_number
from farehouse.functions.csv_lines import split_csv_line
from farehouse.functions.measures import safe_divide, row_count
from farehouse.plans.ingest.extract import clean_trips
from farehouse.schemas import TRIP_SCHEMA
from farehouse.sources.archives import read_archives, unpack_archives
from farehouse.sources.deliveries import file_period, read_deliveries
from farehouse.sources.tables import create_small_df


def feed_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each monthly file is selected for loading, missing or not configured."""

    def build_calendar(raw: DataFrame, feed: Feed) -> DataFrame:
        configured = create_small_df(
            spark,
            [(month.period, True) for month in feed.calendar()],
            {"period": "int", "is_configured": "boolean"},
        )
        delivered = (
            raw.groupBy("source_file")
            .agg(file_period(feed).alias("period"), row_count().alias("row_count"))
            .drop("source_file")
        )
        status = "IF(row_count IS NULL, 'missing', IF(is_configured, 'selected', 'not_configured'))"
        return (
            configured.join(delivered, "period", "full")
            .filter("period IS NOT NULL")
            .selectExpr(
                "*", "INT(period DIV 100) AS file_year", "period % 100 AS file_month"
            )
            .selectExpr(
                "file_year",
                "file_month",
                f"printf('{feed.name}_tripdata_%04d-%02d.csv.gz', file_year, file_month)"
                " AS raw_name",
                f"printf('{feed.name}_%04d_%d.csv', file_year, file_month) AS cleaned_name",
                "coalesce(row_count, 0) AS row_count",
                f"{status} AS status",
            )
        )

    return _audit_each_feed(spark, data_dir, build_calendar)


def cleaning_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning converts to null, by file, column and cause.

    A single aggregation per feed counts the values remaining after each cleaning step. The losses
    are the differences between consecutive counts.
    """

    def count_losses(raw: DataFrame, feed: Feed) -> DataFrame:
        count_exprs = (f"""struct(
                '{raw_name}' AS column_name,
                count_if({raw_name} != '') AS filled,
                count({parse_string_sql(raw_name)}) AS present,
                count({parse_value_sql(raw_name, TRIP_SCHEMA[name])}) AS kept
            )""" for raw_name, name in feed.trip_names.items())
        return (
            raw.groupBy("source_file")
            .agg(
                row_count().alias("cells"),
                F.expr(f"array({', '.join(count_exprs)}) AS columns"),
            )
            .selectExpr("source_file", "cells", "inline(columns)")
            .selectExpr(
                "source_file",
                "column_name",
                "cells - filled AS blank_cells",
                "filled - present AS token_cells",
                "present - kept AS unreadable_cells",
                "kept AS kept_cells",
            )
        )

    return _audit_each_feed(spark, data_dir, count_losses)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's trips by the lag in months between pickup and the file's period."""

    def count_late_arrivals(raw: DataFrame, feed: Feed) -> DataFrame:
        file_total = F.sum("trips").over(Window.partitionBy("source_file"))
        return (
            clean_trips(raw, feed)
            .groupBy("source_file", month_number("pickup_datetime").alias("picked_up"))
            .agg(row_count().alias("trips"), file_period(feed).alias("period"))
            .withColumn(
                "months_late",
                F.expr("INT(period DIV 100 * 12 + period % 100 - picked_up)"),
            )
            .groupBy("source_file", "months_late")
            .agg(F.sum("trips").alias("trips"))
            .withColumn("file_share", safe_divide(F.col("trips"), file_total))
        )

    return _audit_each_feed(spark, data_dir, count_late_arrivals)


def audit_layouts(unpacked: DataFrame) -> DataFrame:
    """Check headers and field counts against the feed schema, returning one row per delivery."""
    delivery_columns = ("delivery_id", "source_file", "feed", "refusal", "names")
    required = _declared_columns_sql(lambda feed: feed.required_columns)
    optional = _declared_columns_sql(lambda feed: feed.optional_columns)
    schema_diffs = {
        "missing_required": f"array_except({required}, names)",
        "missing_optional": f"array_except({optional}, names)",
        "undeclared": f"array_except(names, concat({required}, {optional}))",
    }
    status = """CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN size(missing_required) > 0 THEN 'incomplete'
        WHEN size(missing_optional) + size(undeclared) > 0 THEN 'drifted'
        ELSE 'ok'
    END"""
    is_ragged = F.isnotnull("line") & (
        F.size(split_csv_line("line")) != F.size("names")
    )
    return (
        unpacked.select(*delivery_columns, F.explode_outer("lines").alias("line"))
        .withColumn("is_ragged", is_ragged)
        .groupBy(*delivery_columns)
        .agg(
            F.count("line").alias("data_lines"),
            F.count_if("is_ragged").alias("ragged_lines"),
        )
        .selectExpr(
            "*", *(f"{expr} AS {column}" for column, expr in schema_diffs.items())
        )
        .selectExpr(
            "delivery_id",
            "source_file",
            f"{status} AS status",
            *(
                f"array_join(sort_array({column}), ',') AS {column}"
                for column in schema_diffs
            ),
            *(
                f"IF(refusal IS NULL, {c}, NULL) AS {c}"
                for c in ("data_lines", "ragged_lines")
            ),
        )
    )


def audit_archive_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect corrupt files and schema drift in the delivered archives."""
    return audit_layouts(unpack_archives(read_archives(spark, data_dir)))


def _audit_each_feed(
    spark: SparkSession, data_dir: str, audit: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    results = (
        audit(read_deliveries(spark, data_dir, feed), feed).selectExpr(
            f"'{name}' AS feed", "*"
        )
        for name, feed in FEEDS.items()
    )
    return reduce(DataFrame.unionByName, results)


def _declared_columns_sql(get_columns: Callable[[Feed], list[str]]) -> str:
    """Build SQL for the array of column names that ``get_columns`` returns for the row's feed."""
    cases = (
        f"WHEN '{name}' THEN {array_literal_sql(get_columns(feed))}"
        for name, feed in FEEDS.items()
    )
    return f"CASE feed {' '.join(cases)} END"


JOBS = (
    feed_delivery_calendar,
    cleaning_loss_profile,
    late_arrival_report,
    audit_archive_layouts,
)
