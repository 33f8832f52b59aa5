"""Approximate analytics using samples and sketches. Sketch size is bounded at any trip count."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.clock import pickup_month, trip_duration_seconds
from farehouse.functions.measures import row_count
from farehouse.operators.sampling import stratified_sample
from farehouse.plans.warehouse.fact import ROUTE_KEY, read_fact, read_movements
from farehouse.plans.warehouse.zones import join_zones, read_zones
from farehouse.storage.tables import Namespace, publish

# Sketches keep 2^15 hashes: exact up to that many values, and within about 0.6% beyond.
SKETCH_BITS = 15

DURATION_QUANTILES = {"seconds_p50": 0.5, "seconds_p90": 0.9, "seconds_p99": 0.99}

# Each task builds one sketch per group. These are first merged into this many buckets so that no
# single task receives all of a group's sketches.
MERGE_BUCKETS = 512

# Pack a route's two location IDs into one BIGINT, and unpack them again.
_PACK_ROUTE_SQL = (
    "shiftleft(BIGINT(pickup_locationid), 32) | (dropoff_locationid & 4294967295)"
)
_UNPACK_ROUTE_SQL = (
    "INT(shiftright(route, 32)) AS pickup_locationid",
    "INT(shiftright(shiftleft(route, 32), 32)) AS dropoff_locationid",
)


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Estimate distinct trip IDs and routes per service and month, and across all months.

    The monthly sketches are stored as ``trip_sketches`` and merged to produce the overall rows.
    Theta sketch estimates depend only on the set of values, so input order and duplicates do not
    affect the result.
    """
    month_keys = ["service_type", "pickup_month"]
    sketch_cols = ("tripids", "routes")
    merge_aggs = (
        F.sum("trips").alias("trips"),
        *(F.theta_union_agg(name, SKETCH_BITS).alias(name) for name in sketch_cols),
    )
    sketches = (
        read_movements(spark, data_dir)
        .withColumn("lot", _merge_bucket())
        .groupBy("service_type", pickup_month(), "lot")
        .agg(
            row_count().alias("trips"),
            F.theta_sketch_agg("tripid", SKETCH_BITS).alias("tripids"),
            F.theta_sketch_agg(F.expr(_PACK_ROUTE_SQL), SKETCH_BITS).alias("routes"),
        )
        .groupBy(*month_keys)
        .agg(*merge_aggs)
    )
    return (
        publish(sketches, "trip_sketches", namespace)
        .groupingSets([month_keys, ["service_type"]], *month_keys)
        .agg(
            F.expr("IF(grouping(pickup_month) = 0, 'month', 'all') AS scope"),
            *merge_aggs,
        )
        .select(
            "scope",
            *month_keys,
            "trips",
            *(
                F.theta_sketch_estimate(name).alias(f"distinct_{name}")
                for name in sketch_cols
            ),
        )
    )


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate trip duration quantiles per borough pair, to within ``rank_error`` in rank."""
    quantiles = F.percentile_approx(
        "seconds", list(DURATION_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    group_cols = ("service_type", "pickup_borough", "dropoff_borough")
    return (
        read_movements(spark, data_dir)
        .filter("dropoff_datetime > pickup_datetime")
        .withColumn("seconds", trip_duration_seconds())
        .groupBy(*group_cols)
        .agg(row_count().alias("trips"), quantiles.alias("quantiles"))
        .selectExpr(
            *group_cols,
            "trips",
            *(
                f"quantiles[{index}] AS {name}"
                for index, name in enumerate(DURATION_QUANTILES)
            ),
        )
    )


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find each service's busiest routes with a frequent-items sketch.

    The result includes every route with more than ``share`` of its service's trips and none with
    less than half of that. The sketch is sized to keep its error below an eighth of ``share``, so
    the threshold is set midway between the two bounds.
    """
    max_items_tracked = math.ceil(24 / share)
    sketch_sql = (
        f"approx_top_k_accumulate({_PACK_ROUTE_SQL}, {max_items_tracked}) AS sketch"
    )
    merge_sql = f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"
    top_k_sql = f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})"
    routes = (
        read_movements(spark, data_dir)
        .withColumn("lot", _merge_bucket())
        .groupBy("service_type", "lot")
        .agg(row_count().alias("trips"), F.expr(sketch_sql))
        .groupBy("service_type")
        .agg(F.sum("trips").alias("trips"), F.expr(merge_sql))
        .selectExpr(
            "service_type", "trips", f"inline({top_k_sql}) AS (route, estimated_trips)"
        )
        .filter(F.col("estimated_trips") >= F.col("trips") * (0.75 * share))
        .selectExpr("service_type", *_UNPACK_ROUTE_SQL, "estimated_trips")
    )
    zones = read_zones(spark, data_dir)
    for prefix in ("pickup", "dropoff"):
        routes = join_zones(
            routes, f"{prefix}_locationid", zones, {"zone": f"{prefix}_zone"}, "left"
        )
    return routes.select(
        "service_type", *ROUTE_KEY, "pickup_zone", "dropoff_zone", "estimated_trips"
    )


def sample_trips_by_stratum(
    spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted, stratified trip sample covering every service and month."""
    trips = read_fact(spark, data_dir).select(
        "service_type",
        pickup_month(),
        "tripid",
        "unique_row_id",
        "pickup_datetime",
        "pickup_borough",
        "total_amount",
    )
    return stratified_sample(trips, ("service_type", "pickup_month"), rate, seed)


def _merge_bucket() -> Column:
    return F.spark_partition_id() % MERGE_BUCKETS


JOBS = (
    approx_distinct_trips,
    approx_duration_quantiles,
    approx_heavy_routes,
    sample_trips_by_stratum,
)
