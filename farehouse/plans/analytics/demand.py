"""Taxi demand by location and local wall-clock time."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    from_micros,
    picked_up_between,
    pickup_date,
    to_micros,
)
from farehouse.functions.measures import safe_divide, row_count, trips_and_revenue
from farehouse.operators.series import fill_gaps
from farehouse.operators.timelines import count_open_intervals, asof_join_forward
from farehouse.plans.warehouse.fact import (
    FIRST_DAY,
    LAST_DAY,
    read_fact,
    read_movements,
)

# Must divide a day evenly so that every midnight starts a bucket.
_SWEEP_BUCKET_WIDTH = 15 * MICROS_PER_MINUTE


def build_trip_events(fact: DataFrame) -> DataFrame:
    """Unpivot trips into pickup and dropoff events, dropping those with a null timestamp."""
    unpivot_sql = """stack(2,
        true, pickup_locationid, pickup_datetime,
        false, dropoff_locationid, dropoff_datetime
    ) AS (is_pickup, locationid, time)"""
    return fact.selectExpr("service_type", unpivot_sql).filter("time IS NOT NULL")


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each borough's trips and revenue by weekday (1 is Monday) and hour."""
    borough_trips = F.sum("trips").over(Window.partitionBy("pickup_borough"))
    return (
        read_fact(spark, data_dir)
        .filter("pickup_datetime IS NOT NULL")
        .groupBy(
            "pickup_borough",
            (F.weekday("pickup_datetime") + 1).alias("weekday"),
            F.hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(*trips_and_revenue())
        .withColumn("borough_share", safe_divide(F.col("trips"), borough_trips))
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net taxi flow (arrivals minus departures) per location and hour."""
    hourly_counts = (
        build_trip_events(read_movements(spark, data_dir))
        .groupBy("locationid", F.hour("time").alias("hour_of_day"))
        .agg(
            F.count_if(~F.col("is_pickup")).alias("arrivals"),
            F.count_if("is_pickup").alias("departures"),
        )
    )
    running_window = Window.partitionBy("locationid").orderBy("hour_of_day")
    return (
        fill_gaps(hourly_counts, ["locationid"], "hour_of_day", 0, 23)
        .withColumn("net_flow", F.expr("arrivals - departures"))
        .withColumn("running_net_flow", F.sum("net_flow").over(running_window))
    )


def peak_concurrent_trips(
    spark: SparkSession, data_dir: str, longest_hours: float = 6
) -> DataFrame:
    """Find each day's peak number of concurrent trips, a lower bound on the active fleet size."""
    trips = (
        read_movements(spark, data_dir)
        .select(
            "service_type",
            to_micros("pickup_datetime").alias("start"),
            to_micros("dropoff_datetime").alias("end"),
        )
        .filter(f"end - start BETWEEN 1 AND {round(longest_hours * MICROS_PER_HOUR)}")
    )
    return (
        count_open_intervals(trips, ["service_type"], _SWEEP_BUCKET_WIDTH)
        .withColumn("time", from_micros("instant"))
        .groupBy("service_type", F.col("time").cast("date").alias("trip_date"))
        .agg(F.expr("max(struct(open, -instant AS earliness, time)) AS peak"))
        .selectExpr(
            "service_type",
            "trip_date",
            "peak.open AS peak_trips",
            "peak.time AS peak_at",
        )
    )


def next_pickup_wait(
    spark: SparkSession, data_dir: str, longest_seconds: int = 3600
) -> DataFrame:
    """Estimate taxi wait time per zone, from each dropoff to the same service's next pickup."""
    keys = ("service_type", "locationid")
    events = build_trip_events(read_movements(spark, data_dir)).select(
        *keys,
        to_micros("time").alias("instant"),
        F.col("is_pickup").alias("is_awaited"),
    )
    matched_count = F.expr("sum(IF(wait IS NULL, 0, waiting))")
    return (
        asof_join_forward(events, keys, longest_seconds * MICROS_PER_SECOND)
        .groupBy(*keys)
        .agg(
            F.sum("waiting").alias("dropoffs"),
            matched_count.alias("followed"),
            safe_divide(
                F.expr(f"sum(wait / {MICROS_PER_SECOND} * waiting)"), matched_count
            ).alias("avg_wait_seconds"),
        )
    )


def demand_anomaly_days(
    spark: SparkSession,
    data_dir: str,
    least_expected: float = 5,
    drop_factor: float = 0.5,
    spike_factor: float = 2,
    first_day: datetime.date = FIRST_DAY,
    last_day: datetime.date = LAST_DAY,
) -> DataFrame:
    """Flag days with anomalous trip counts, which may indicate outages or missing loads.

    The baseline is the median for the same weekday over the previous four weeks.
    """
    keys = ("service_type", "pickup_borough")
    daily_counts = (
        read_movements(spark, data_dir)
        .filter(picked_up_between(first_day, last_day))
        .groupBy(*keys, pickup_date())
        .agg(row_count().alias("trips"))
    )
    window = Window.partitionBy(*keys).orderBy("pickup_date")
    sorted_lags = F.sort_array(
        F.array(*(F.lag("trips", lag).over(window) for lag in (7, 14, 21, 28)))
    )
    # Nulls sort first, so the first element is null until a series has four weeks of history.
    median = F.expr("IF(earlier[0] IS NULL, NULL, (earlier[1] + earlier[2]) / 2)")
    trips = F.col("trips")
    expected = F.col("expected_trips")
    direction = F.when(trips <= expected * drop_factor, "drop").when(
        trips >= expected * spike_factor, "spike"
    )
    return (
        fill_gaps(daily_counts, keys, "pickup_date")
        .withColumn("earlier", sorted_lags)
        .select(*keys, "pickup_date", "trips", median.alias("expected_trips"))
        .withColumn("direction", direction)
        .filter((expected >= least_expected) & F.isnotnull("direction"))
    )


JOBS = (
    weekday_hour_heatmap,
    zone_net_flow,
    peak_concurrent_trips,
    next_pickup_wait,
    demand_anomaly_days,
)
