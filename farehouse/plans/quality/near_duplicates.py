"""Detect near-duplicates: trips recorded multiple times with slightly different timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.clock import MICROS_PER_SECOND, from_micros, to_micros
from farehouse.operators.proximity import cluster_points
from farehouse.plans.warehouse.fact import read_movements

_BLOCKING_KEY = ("service_type", "vendorid", "pickup_locationid", "dropoff_locationid")


def find_near_duplicates(fact: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return one row per cluster of near-duplicate trips with the same service, vendor and route.

    Two trips match if their pickup and dropoff times each differ by at most ``within_seconds``.
    Matches are clustered transitively.
    """
    points = fact.dropna(subset=["pickup_datetime", "dropoff_datetime"]).select(
        *_BLOCKING_KEY,
        to_micros("pickup_datetime").alias("x"),
        to_micros("dropoff_datetime").alias("y"),
    )
    return (
        cluster_points(points, _BLOCKING_KEY, within_seconds * MICROS_PER_SECOND)
        .groupBy(*_BLOCKING_KEY, "cluster")
        .agg(
            F.min(F.struct("x", "y")).alias("earliest"),
            F.max("x").alias("latest"),
            F.sum("copies").alias("row_count"),
        )
        .filter("row_count > 1")
        .select(
            *_BLOCKING_KEY,
            from_micros("earliest.x").alias("first_pickup"),
            from_micros("earliest.y").alias("first_dropoff"),
            from_micros("latest").alias("last_pickup"),
            "row_count",
        )
    )


def near_duplicate_trip_clusters(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find near-duplicate trips missed by both fingerprint and staging deduplication."""
    return find_near_duplicates(read_movements(spark, data_dir), within_seconds)


JOBS = (near_duplicate_trip_clusters,)
