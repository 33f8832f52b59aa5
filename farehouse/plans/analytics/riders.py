"""Reports on customer tipping, payment methods and service preferences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import GREEN
from farehouse.functions.casts import CARD, CASH
from farehouse.functions.measures import mean, safe_divide, row_count, fraction_where
from farehouse.plans.warehouse.fact import read_fact
from farehouse.plans.warehouse.staging import SERVICES

_DISTANCE_BAND = """CASE
    WHEN trip_distance >= 10 THEN 'very_long'
    WHEN trip_distance >= 5 THEN 'long'
    WHEN trip_distance >= 2 THEN 'medium'
    WHEN trip_distance > 0 THEN 'short'
    ELSE 'unknown'
END"""


def filter_known_tips(fact: DataFrame) -> DataFrame:
    """Keep card trips with a positive fare and a valid tip. Meters do not record cash tips."""
    return fact.filter(f"payment_type = {CARD} AND fare_amount > 0 AND tip_amount >= 0")


def tipping_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip frequency and size for card payments, by borough and distance band."""
    return (
        filter_known_tips(read_fact(spark, data_dir))
        .groupBy(
            "service_type",
            "pickup_borough",
            F.expr(_DISTANCE_BAND).alias("distance_band"),
        )
        .agg(
            row_count().alias("trips"),
            fraction_where(F.col("tip_amount") > 0).alias("tipped_share"),
            mean("tip_amount").alias("avg_tip"),
            safe_divide(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate"),
        )
    )


def party_size_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate service and payment type by passenger count; 0 includes unknown counts."""
    payment_type = F.col("payment_type")
    return (
        read_fact(spark, data_dir)
        .groupBy("passenger_count")
        .agg(
            row_count().alias("trips"),
            fraction_where(F.col("service_type") == SERVICES[GREEN]).alias(
                "green_share"
            ),
            fraction_where(payment_type == CARD).alias("card_share"),
            fraction_where(payment_type == CASH).alias("cash_share"),
            fraction_where(~payment_type.isin(CARD, CASH)).alias("other_share"),
            mean("fare_amount").alias("avg_fare"),
            mean("trip_distance").alias("avg_trip_distance"),
        )
    )


JOBS = (tipping_by_distance, party_size_preferences)
