"""Origin-destination flows and graph analytics on the trip network."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import (
    MICROS_PER_SECOND,
    pickup_month,
    trip_duration_micros,
    trip_duration_seconds,
)
from farehouse.functions.measures import (
    safe_divide,
    row_count,
    total,
    trips_and_revenue,
)
from farehouse.operators.communities import find_communities
from farehouse.operators.pagerank import pagerank
from farehouse.operators.paths import all_pairs_shortest_paths
from farehouse.operators.quantiles import exact_quantiles
from farehouse.plans.warehouse.fact import ROUTE_KEY, read_fact, read_movements
from farehouse.plans.warehouse.zones import join_zones, read_zones
from farehouse.storage.scratch import materialize


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix with trips, revenue and the exact median travel time."""
    route_cols = (*ROUTE_KEY, "pickup_zone", "dropoff_zone")
    totals_by_duration = materialize(
        read_fact(spark, data_dir)
        .groupBy(*route_cols, trip_duration_seconds().alias("seconds"))
        .agg(row_count().alias("count"), F.sum("total_amount").alias("revenue"))
    )
    duration_counts = totals_by_duration.filter("seconds > 0").select(
        *ROUTE_KEY, "seconds", "count"
    )
    medians = exact_quantiles(
        duration_counts, ROUTE_KEY, "seconds", {"median_seconds": 0.5}
    )
    origin_trips = F.sum("trips").over(Window.partitionBy("pickup_locationid"))
    return (
        totals_by_duration.groupBy(*route_cols)
        .agg(F.sum("count").alias("trips"), total("revenue").alias("revenue"))
        .withColumn("origin_share", safe_divide(F.col("trips"), origin_trips))
        .join(medians.drop("group_size"), list(ROUTE_KEY), "left")
    )


def service_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trips and revenue between yellow zones, green zones and airports."""
    trips = read_fact(spark, data_dir)
    zones = read_zones(spark, data_dir)
    for prefix in ("pickup", "dropoff"):
        trips = join_zones(
            trips,
            f"{prefix}_locationid",
            zones,
            {"service_zone": f"{prefix}_service_zone"},
        )
    monthly_trips = F.sum("trips").over(
        Window.partitionBy("service_type", "pickup_month")
    )
    return (
        trips.groupBy(
            "service_type",
            pickup_month(),
            "pickup_service_zone",
            "dropoff_service_zone",
        )
        .agg(*trips_and_revenue())
        .withColumn("trip_share", safe_divide(F.col("trips"), monthly_trips))
    )


def build_trip_graph(fact: DataFrame) -> DataFrame:
    """Build directed edges from pickup to dropoff location, weighted by trip count."""
    return fact.groupBy(*ROUTE_KEY).count().toDF("src", "dst", "weight")


def zone_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score zones by weighted PageRank on the trip graph."""
    scores = pagerank(build_trip_graph(read_movements(spark, data_dir)), damping)
    with_zone = join_zones(
        scores, "node", read_zones(spark, data_dir), {"zone": "zone"}, "left"
    )
    return with_zone.selectExpr("INT(node) AS locationid", "zone", "score")


def fastest_zone_paths(
    spark: SparkSession, data_dir: str, longest_seconds: int = 21600
) -> DataFrame:
    """Compute all-pairs shortest paths between zones, using median trip duration as edge cost."""
    duration_counts = (
        read_movements(spark, data_dir)
        .select(*ROUTE_KEY, F.floor(trip_duration_micros() / MICROS_PER_SECOND))
        .toDF("src", "dst", "seconds")
        .filter(f"src != dst AND seconds BETWEEN 1 AND {longest_seconds:d}")
        .groupBy("src", "dst", "seconds")
        .count()
    )
    medians = exact_quantiles(
        duration_counts, ("src", "dst"), "seconds", {"cost": 0.5}, interpolate=False
    )
    edges = materialize(medians.selectExpr("src", "dst", "BIGINT(cost) AS cost"))
    direct_routes = edges.toDF("from_locationid", "to_locationid", "direct_seconds")
    shortest_paths = all_pairs_shortest_paths(edges).toDF(
        "from_locationid", "to_locationid", "seconds", "legs"
    )
    return shortest_paths.join(
        direct_routes, ["from_locationid", "to_locationid"], "left"
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities (market areas) of zones whose trips mostly stay within the group."""
    communities = find_communities(
        build_trip_graph(read_movements(spark, data_dir)).filter("src != dst")
    )
    with_borough = join_zones(
        communities, "node", read_zones(spark, data_dir), {"borough": "borough"}, "left"
    )
    return with_borough.selectExpr(
        "INT(node) AS locationid", "borough", "INT(community) AS community"
    )


JOBS = (
    route_matrix,
    service_zone_flows,
    zone_flow_rank,
    fastest_zone_paths,
    zone_communities,
)
