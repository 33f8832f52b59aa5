"""Dashboard metrics, computed directly from the fact table or from a stored summary table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import pickup_month
from farehouse.functions.measures import (
    cast_decimals_to_double,
    mean,
    safe_divide,
    row_count,
    total,
    trips_and_revenue,
)
from farehouse.plans.warehouse.fact import fact_signature, read_fact
from farehouse.storage.location import Location
from farehouse.storage.tables import (
    Namespace,
    Table,
    current_version,
    read_metadata,
    read_version,
)

SUMMARY_TABLE = "fact_summary"

# Metadata key for the signature of the fact table that a summary was built from.
_SOURCE_VERSION_KEY = "made_from"

# Grouping columns for each panel, in addition to the service type.
PANELS = {
    "kpi": (),
    "month": ("pickup_month",),
    "zone": ("pickup_borough", "pickup_zone"),
    "payment": ("payment_type_description",),
}


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs: trips, revenue, tips, mean fare and mean distance."""
    return read_fact(spark, data_dir).agg(
        row_count().alias("total_trips"),
        total("total_amount").alias("total_revenue"),
        total("tip_amount").alias("total_tips"),
        mean("fare_amount").alias("avg_fare"),
        mean("trip_distance").alias("avg_trip_distance"),
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by pickup month."""
    return read_fact(spark, data_dir).groupBy(pickup_month()).agg(*trips_and_revenue())


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by pickup borough and zone name, for heatmaps and bar charts."""
    fact = read_fact(spark, data_dir)
    return fact.groupBy("pickup_borough", "pickup_zone").agg(*trips_and_revenue())


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trips, revenue, tips and the share of trips per payment type."""
    # The unpartitioned window covers one row per payment label, seven at most.
    total_trips = F.sum("trips").over(Window.partitionBy())
    return (
        read_fact(spark, data_dir)
        .groupBy("payment_type_description")
        .agg(*trips_and_revenue(), total("tip_amount").alias("tips"))
        .withColumn("trip_share", safe_divide(F.col("trips"), total_trips))
    )


def summarize(fact: DataFrame) -> DataFrame:
    """Compute exact sums and counts at the finest grain the panels need; means are not additive."""
    return fact.groupBy(
        pickup_month(), "service_type", *PANELS["zone"], *PANELS["payment"]
    ).agg(
        row_count().alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
        F.sum("fare_amount").alias("fare_sum"),
        F.count("fare_amount").alias("fare_count"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_count"),
    )


def compute_panels(summary: DataFrame) -> DataFrame:
    """Compute all panels per service in a single scan of the summary."""
    dimensions = ("service_type", *(name for cols in PANELS.values() for name in cols))
    grouping_sets = [["service_type", *cols] for cols in PANELS.values()]
    metrics = summary.groupingSets(grouping_sets, *dimensions).agg(
        _panel_name(PANELS).alias("panel"),
        F.sum("trips").alias("total_trips"),
        total("revenue").alias("total_revenue"),
        total("tips").alias("total_tips"),
        safe_divide(F.sum("fare_sum"), F.sum("fare_count")).alias("avg_fare"),
        safe_divide(F.sum("distance_sum"), F.sum("distance_count")).alias(
            "avg_trip_distance"
        ),
    )
    return metrics.selectExpr("panel", *metrics.drop("panel").columns)


def fact_summary(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Refresh the summary table from which every dashboard metric can be derived."""
    return cast_decimals_to_double(_write_summary(spark, data_dir, namespace))


def dashboard_from_summary(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Compute all four panels per service using only the stored summary.

    An existing summary in the namespace or next to the fact table is reused unless it is stale.
    """
    search_dirs = [
        *([namespace.folder] if namespace else []),
        Location(spark, data_dir),
    ]
    summary = _find_fresh_summary(search_dirs, fact_signature(spark, data_dir))
    return compute_panels(
        _write_summary(spark, data_dir, namespace) if summary is None else summary
    )


def request_dashboard(namespace: Namespace) -> DataFrame:
    """Return the dashboard panels for a namespace, refreshing its summary if needed.

    The first column, ``summary_refreshed``, indicates whether the fact table had to be read.
    """
    spark, folder = namespace.spark, namespace.folder
    cached = _find_fresh_summary([folder], fact_signature(spark, folder.path))
    summary = (
        _write_summary(spark, folder.path, namespace) if cached is None else cached
    )
    return compute_panels(summary).select(
        F.lit(cached is None).alias("summary_refreshed"), "*"
    )


def _find_fresh_summary(
    search_dirs: Sequence[Location], signature: list[str]
) -> DataFrame | None:
    for version in filter(
        None, (current_version(root / SUMMARY_TABLE) for root in search_dirs)
    ):
        if read_metadata(version, _SOURCE_VERSION_KEY) == signature:
            return read_version(version)
    return None


def _write_summary(
    spark: SparkSession, data_dir: str, namespace: Namespace | None
) -> DataFrame:
    # Capture the signature first so a concurrent publish of the fact table makes the summary stale.
    metadata = {_SOURCE_VERSION_KEY: fact_signature(spark, data_dir)}
    table = Table(namespace or Namespace.scratch(spark), SUMMARY_TABLE)
    table.replace(summarize(read_fact(spark, data_dir)), **metadata)
    return table.read()


def _panel_name(panels: dict[str, Sequence[str]]) -> Column:
    """Identify each row's panel with ``grouping()``, since the data itself may contain nulls."""
    cases = (
        f"WHEN grouping({cols[0]}) = 0 THEN '{panel}'"
        for panel, cols in panels.items()
        if cols
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 'kpi' END")


JOBS = (
    dashboard_kpis,
    monthly_trend,
    zone_activity,
    payment_mix,
    fact_summary,
    dashboard_from_summary,
)
