"""Revenue rollups, trends and rankings."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import (
    month_number,
    picked_up_between,
    pickup_date,
    pickup_month,
)
from farehouse.functions.measures import cast_decimals_to_double, safe_divide, row_count
from farehouse.operators.quantiles import exact_quantiles
from farehouse.operators.series import fill_gaps
from farehouse.plans.warehouse.fact import FIRST_DAY, LAST_DAY, read_fact
from farehouse.plans.warehouse.mart import MART_KEY, MART_REVENUE, read_mart

_DRILL_DOWN_COLUMNS = ("service_type", "pickup_borough", "pickup_zone")

FARE_PERCENTILES = {
    "fare_p50": 0.5,
    "fare_p90": 0.9,
    "fare_p95": 0.95,
    "fare_p99": 0.99,
}


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by service, borough and zone, with subtotals and a grand total."""
    rollup_df = (
        read_fact(spark, data_dir)
        .groupBy(*_DRILL_DOWN_COLUMNS)
        .agg(row_count().alias("trips"), F.sum("total_amount").alias("revenue"))
        .rollup(*_DRILL_DOWN_COLUMNS)
        .agg(
            (len(_DRILL_DOWN_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
        )
    )

    # These windows run over the aggregated report, which has only about two rows per zone.
    def get_ancestor_revenue(depth: int) -> Column:
        ancestor_window = Window.partitionBy(*_DRILL_DOWN_COLUMNS[:depth])
        return F.max(F.expr(f"IF(depth = {depth}, revenue, NULL)")).over(
            ancestor_window
        )

    ancestor_revenues = F.array(
        *map(get_ancestor_revenue, range(len(_DRILL_DOWN_COLUMNS)))
    )
    parent_share = safe_divide(
        F.col("revenue"), F.get(ancestor_revenues, F.col("depth") - 1)
    )
    return cast_decimals_to_double(
        rollup_df.select(
            "depth",
            *_DRILL_DOWN_COLUMNS,
            "trips",
            "revenue",
            parent_share.alias("parent_share"),
        )
    )


def zone_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and year-to-date revenue per zone."""
    # Range frames count calendar months, not rows, so months without trips do not shift the lag.
    zone_window = Window.partitionBy("revenue_zone", "service_type").orderBy(
        "month_number"
    )
    ytd_window = Window.partitionBy("revenue_zone", "service_type", "year").orderBy(
        "month_number"
    )

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(zone_window.rangeBetween(-months, -months))

    def compute_growth(months: int) -> Column:
        return safe_divide(
            F.col("revenue") - lag_revenue(months), F.abs(lag_revenue(months))
        )

    monthly_revenue = _select_monthly_revenue(read_mart(spark, data_dir)).withColumns(
        {"month_number": month_number("revenue_month"), "year": F.year("revenue_month")}
    )
    return cast_decimals_to_double(
        monthly_revenue.select(
            *MART_KEY,
            "revenue",
            lag_revenue(1).alias("previous_month_revenue"),
            lag_revenue(12).alias("previous_year_revenue"),
            compute_growth(1).alias("month_growth"),
            compute_growth(12).alias("year_growth"),
            F.sum("revenue").over(ytd_window).alias("year_to_date"),
        )
    )


def top_zones_per_month(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the top pickup zones by revenue for each month and service, with their revenue share."""
    month_window = Window.partitionBy("revenue_month", "service_type")
    rank_window = month_window.orderBy(
        F.desc("revenue"), F.asc_nulls_last("revenue_zone")
    )
    ranked = (
        _select_monthly_revenue(read_mart(spark, data_dir))
        .filter("revenue IS NOT NULL")
        .select(
            "revenue_month",
            "service_type",
            F.row_number().over(rank_window).alias("zone_rank"),
            "revenue_zone",
            "trips",
            "revenue",
            safe_divide(F.col("revenue"), F.sum("revenue").over(month_window)).alias(
                "revenue_share"
            ),
        )
    )
    return cast_decimals_to_double(ranked.filter(F.col("zone_rank") <= top))


def daily_revenue_trend(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = FIRST_DAY,
    last_day: datetime.date = LAST_DAY,
) -> DataFrame:
    """Build a gap-filled daily series of trips and revenue per borough, with moving averages."""
    daily_totals = (
        read_fact(spark, data_dir)
        .filter(picked_up_between(first_day, last_day))
        .groupBy("pickup_borough", pickup_date())
        .agg(row_count().alias("trips"), F.sum("total_amount").alias("revenue"))
    )

    def moving_average(measure_col: str, window_days: int) -> Column:
        borough_window = Window.partitionBy("pickup_borough").orderBy("pickup_date")
        frame = borough_window.rowsBetween(1 - window_days, 0)
        average = safe_divide(F.sum(measure_col).over(frame), row_count().over(frame))
        return average.alias(f"{measure_col}_avg_{window_days}d")

    series = fill_gaps(
        daily_totals, ["pickup_borough"], "pickup_date", first_day, last_day
    )
    average_specs = (("trips", 7), ("revenue", 7), ("revenue", 28))
    return cast_decimals_to_double(
        series.select("*", *(moving_average(*spec) for spec in average_specs))
    )


def fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of positive fares per service and month."""
    fare_counts = (
        read_fact(spark, data_dir)
        .filter("fare_amount > 0")
        .groupBy("service_type", pickup_month(), "fare_amount")
        .count()
    )
    group_cols = ("service_type", "pickup_month")
    percentiles = exact_quantiles(
        fare_counts, group_cols, "fare_amount", FARE_PERCENTILES
    )
    return percentiles.withColumnRenamed("group_size", "trips")


def _select_monthly_revenue(mart: DataFrame) -> DataFrame:
    return mart.filter("revenue_month IS NOT NULL").selectExpr(
        *MART_KEY, f"{MART_REVENUE} AS revenue", "total_monthly_trips AS trips"
    )


JOBS = (
    revenue_rollup,
    zone_revenue_growth,
    top_zones_per_month,
    daily_revenue_trend,
    fare_percentiles,
)
