"""For-hire vehicle (FHV) reports.

FHV trips have no fares and are excluded from the fact table, so these jobs read the FHV history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import FHV
from farehouse.functions.cells import parse_base_number, parse_floored_number
from farehouse.functions.clock import pickup_month
from farehouse.functions.measures import safe_divide, row_count
from farehouse.operators.components import connected_components
from farehouse.operators.joins import with_lookup_match
from farehouse.plans.ingest.load import simulate_backfill
from farehouse.plans.warehouse.fact import read_movements
from farehouse.plans.warehouse.zones import filter_known_zones, read_zones
from farehouse.sources.deliveries import read_deliveries
from farehouse.sources.tables import find_table, history_name, read_history
from farehouse.storage.scratch import materialize

# Trip count column for each service, in tie-break order for choosing the leading service.
_SERVICE_COUNT_COLUMNS = {
    "Green": "green_trips",
    "Yellow": "yellow_trips",
    "FHV": "fhv_trips",
}


def read_for_hire_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the FHV history table, or simulate a backfill from deliveries if it does not exist.

    Adds the dispatching ``base`` and the vehicle's ``affiliate`` base; each is null if malformed.
    """
    if find_table(spark, data_dir, history_name(FHV)) is not None:
        trips = read_history(spark, data_dir, FHV)
    else:
        trips = simulate_backfill(
            read_deliveries(spark, data_dir, FHV, FHV.calendar()), FHV
        )
    return trips.withColumns(
        {
            "base": parse_base_number("vendorid"),
            "affiliate": parse_base_number("store_and_fwd_flag"),
        }
    )


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each base's monthly dispatches, shared rides and use of other bases' vehicles."""
    # Track a month's active days in a bitmask to avoid the extra shuffle of a distinct count.
    active_days_sql = "bit_count(bit_or(shiftleft(1L, day(pickup_datetime))))"
    return (
        read_for_hire_trips(spark, data_dir)
        .groupBy("base", pickup_month())
        .agg(
            row_count().alias("trips"),
            F.expr("count_if(trip_type = '1') AS shared_trips"),
            F.expr("count_if(affiliate != base) AS affiliate_trips"),
            F.count_if(
                F.isnull("pickup_location_id") | F.isnull("dropoff_location_id")
            ).alias("unlocated_trips"),
            F.expr(f"BIGINT(coalesce({active_days_sql}, 0)) AS active_days"),
        )
    )


def find_base_networks(trips: DataFrame) -> DataFrame:
    """Return one row per base with its network (connected component) and that network's size."""
    edges = materialize(trips.groupBy("base", "affiliate").count())
    components = connected_components(
        edges.selectExpr("base AS src", "affiliate AS dst")
    )
    bases = materialize(
        edges.selectExpr("stack(2, base, count, affiliate, 0L) AS (node, trips)")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("trips").alias("trips"))
        .join(components, "node", "left")
        .selectExpr("node AS base", "trips", "coalesce(component, node) AS component")
    )
    # One network may contain most bases, so join the totals back to avoid a skewed window.
    networks = bases.groupBy("component").agg(
        F.min("base").alias("network"),
        row_count().alias("network_bases"),
        F.sum("trips").alias("network_trips"),
    )
    return with_lookup_match(bases, materialize(networks), ["component"]).select(
        "base", "match.network", "match.network_bases", "trips", "match.network_trips"
    )


def fhv_base_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group for-hire bases that dispatch each other's vehicles into networks."""
    return find_base_networks(read_for_hire_trips(spark, data_dir))


def zone_service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare green, yellow and for-hire pickups in every known zone."""
    taxi_pickups = read_movements(spark, data_dir).select(
        F.col("pickup_locationid").alias("locationid"), "service_type"
    )
    fhv_pickups = read_for_hire_trips(spark, data_dir).select(
        parse_floored_number("pickup_location_id").alias("locationid"),
        F.lit("FHV").alias("service_type"),
    )
    count_aggs = (
        F.expr(f"count_if(service_type = '{service}') AS {name}")
        for service, name in _SERVICE_COUNT_COLUMNS.items()
    )
    pickup_counts = (
        taxi_pickups.unionByName(fhv_pickups).groupBy("locationid").agg(*count_aggs)
    )

    count_cols = list(_SERVICE_COUNT_COLUMNS.values())
    leader_cases = " ".join(
        f"WHEN {name} THEN '{service}'"
        for service, name in _SERVICE_COUNT_COLUMNS.items()
    )
    return (
        filter_known_zones(read_zones(spark, data_dir))
        .drop("service_zone")
        .join(pickup_counts, "locationid", "left")
        .fillna(0, count_cols)
        .withColumn(
            "fhv_share", safe_divide(F.col("fhv_trips"), F.expr(" + ".join(count_cols)))
        )
        .withColumn(
            "leader",
            F.expr(
                f"CASE nullif(greatest({', '.join(count_cols)}), 0) {leader_cases} END"
            ),
        )
    )


JOBS = (fhv_base_activity, fhv_base_networks, zone_service_share)
