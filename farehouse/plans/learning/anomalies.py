"""Score trip anomalies against peer groups to detect meter faults and overcharging."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import trip_duration_seconds
from farehouse.operators.joins import with_lookup_match
from farehouse.plans.quality.plausibility import FLAGS, flag_trips
from farehouse.plans.warehouse.fact import ROUTE_KEY, read_fact
from farehouse.storage.scratch import materialize

# Peer group keys, most specific first. If all are too small, the citywide baseline is used.
PEER_GROUPS = {
    "route_hour": (*ROUTE_KEY, "pickup_hour"),
    "route": ROUTE_KEY,
    "boroughs": ("pickup_borough", "dropoff_borough"),
}

# Measures to score. Like log, asinh compares ratios, but it also handles zero and negative values.
MEASURES = {
    "fare": "asinh(fare_amount)",
    "distance": "asinh(trip_distance * 10)",
    "duration": "asinh(seconds / 60)",
    "fare_per_mile": "asinh(fare_amount) - asinh(1 + trip_distance)",
}

# Flat fares have zero variance. This floor caps the z-score of a roughly 5% deviation at 1.
_MIN_STDDEV = 0.05


def score_anomalies(fact_df: DataFrame, least_peers: int = 20) -> DataFrame:
    """Compute each trip's z-scores relative to its peer group.

    Peers are the plausible trips in the most specific group with more than ``least_peers`` of them,
    named in ``compared_with``. Leave-one-out statistics prevent an outlier from masking itself by
    inflating the standard deviation. There is a signed ``_z`` column per measure;
    ``anomaly_score`` is the largest absolute z-score and ``main_cause`` names its measure.
    """
    trips_df = (
        flag_trips(fact_df)
        .withColumn("seconds", trip_duration_seconds())
        .selectExpr(
            "*",
            "hour(pickup_datetime) AS pickup_hour",
            f"INT(NOT ({' OR '.join(FLAGS)})) AS is_peer",
            *(f"{sql} AS {name}" for name, sql in MEASURES.items()),
        )
    )
    baselines_df = materialize(_compute_baselines(trips_df, least_peers))

    def z_score_sql(name: str) -> str:
        mean = f"try_divide({name}_sum - is_peer * {name}, peers)"
        mean_square = f"try_divide({name}_squares - is_peer * {name} * {name}, peers)"
        stddev = (
            f"sqrt(greatest({mean_square} - pow({mean}, 2), pow({_MIN_STDDEV}, 2)))"
        )
        return f"({name} - {mean}) / {stddev} AS {name}_z"

    score_sql = f"greatest({', '.join(f'abs({name}_z)' for name in MEASURES)})"
    cause_clauses = " ".join(f"WHEN abs({name}_z) THEN '{name}'" for name in MEASURES)
    return (
        with_lookup_match(trips_df, baselines_df, PEER_GROUPS["route_hour"])
        .selectExpr("*", "match.*", "match.group_size - is_peer AS peers")
        .selectExpr(
            "service_type",
            "tripid",
            "unique_row_id",
            *PEER_GROUPS["route_hour"],
            "compared_with",
            "peers",
            *map(z_score_sql, MEASURES),
        )
        .selectExpr(
            "*",
            f"{score_sql} AS anomaly_score",
            f"CASE {score_sql} {cause_clauses} END AS main_cause",
        )
    )


def score_trip_anomalies(
    spark: SparkSession, data_dir: str, least_peers: int = 20
) -> DataFrame:
    """Score how unusual each trip's fare, distance and duration are for its route and hour."""
    return score_anomalies(read_fact(spark, data_dir), least_peers)


def _compute_baselines(trips_df: DataFrame, least_peers: int) -> DataFrame:
    """Return the selected peer group's size, sums and sums of squares for each route and hour."""
    sum_exprs = {"group_size": "is_peer"}
    for name in MEASURES:
        sum_exprs[f"{name}_sum"] = f"is_peer * {name}"
        sum_exprs[f"{name}_squares"] = f"is_peer * {name} * {name}"
    stats_df = trips_df.groupBy(
        *PEER_GROUPS["route_hour"], *PEER_GROUPS["boroughs"]
    ).agg(*(F.expr(f"sum({sql}) AS {name}") for name, sql in sum_exprs.items()))
    stats_df = materialize(stats_df)
    city_totals = stats_df.selectExpr(
        *(f"sum({name}) AS {name}" for name in sum_exprs)
    ).first()
    totals = (F.lit(value).alias(name) for name, value in city_totals.asDict().items())
    stats_df = stats_df.withColumn(
        "city", F.struct(F.lit("city").alias("compared_with"), *totals)
    )
    for group, keys in PEER_GROUPS.items():
        totals = (
            F.sum(name).over(Window.partitionBy(*keys)).alias(name)
            for name in sum_exprs
        )
        stats_df = stats_df.withColumn(
            group, F.struct(F.lit(group).alias("compared_with"), *totals)
        )

    when_clauses = (
        f"WHEN {name}.group_size > {least_peers:d} THEN {name}" for name in PEER_GROUPS
    )
    baselines_df = stats_df.withColumn(
        "chosen", F.expr(f"CASE {' '.join(when_clauses)} ELSE city END")
    )
    return baselines_df.select(*PEER_GROUPS["route_hour"], "chosen.*")


JOBS = (score_trip_anomalies,)
