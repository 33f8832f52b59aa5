"""Zone-level demand models: pickup forecasting and clustering by hourly demand profile."""

import datetime
from collections.abc import Iterable

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.feeds import YELLOW
from farehouse.functions.clock import picked_up_between, pickup_date
from farehouse.functions.measures import row_count
from farehouse.operators.series import fill_gaps
from farehouse.plans.warehouse.fact import build_fact, read_movements
from farehouse.plans.warehouse.staging import read_staged, with_service_type
from farehouse.plans.warehouse.zones import read_zones
from farehouse.storage.scratch import materialize

# Half-life of the exponential decay that weights past weeks in a zone's demand level.
_HALF_LIFE_WEEKS = 2

# Prior strength: at this trip count, the zone and citywide weekday factors have equal weight.
_PRIOR_TRIPS = 200

_HOURS = range(24)
_CLUSTERING_ATTEMPTS = 20


def forecast_pickups(
    fact: DataFrame,
    first_day: datetime.date,
    last_day: datetime.date,
    horizon_days: int,
) -> DataFrame:
    """Return forecast and actual daily pickups per location after the training period.

    The forecast is the location's demand level, exponentially smoothed over whole weeks, times a
    weekday factor. For low-volume locations, that factor is shrunk towards the citywide factor.
    """
    horizon_end = last_day + datetime.timedelta(days=horizon_days)
    daily_counts = (
        fact.filter(picked_up_between(first_day, horizon_end))
        .groupBy(F.col("pickup_locationid").alias("locationid"), pickup_date())
        .agg(row_count().alias("trips"))
    )
    age_days = f"datediff(DATE '{last_day}', pickup_date)"
    series = fill_gaps(
        daily_counts, ["locationid"], "pickup_date", first_day, horizon_end
    ).selectExpr(
        "*",
        "weekday(pickup_date) AS weekday",
        f"IF({age_days} >= 0, trips, NULL) AS seen",
        f"IF({age_days} >= 0, pow(0.5, ({age_days} DIV 7) / {_HALF_LIFE_WEEKS}), NULL) AS recency",
    )

    location_window = Window.partitionBy("locationid")
    location_weekday_window = Window.partitionBy("locationid", "weekday")
    city_weekday_total = F.sum("seen").over(Window.partitionBy("weekday"))
    forecast_numerator = (
        f"level * (evidence * own_factor + {_PRIOR_TRIPS} * city_factor)"
    )
    return (
        series.withColumn("in_city", city_weekday_total)
        .withColumns(
            {
                "own_mean": F.avg("seen").over(location_weekday_window),
                "city_mean": F.col("in_city")
                / F.count("seen").over(location_weekday_window),
            }
        )
        .withColumns(
            {
                "evidence": F.sum("seen").over(location_window),
                "level": F.sum(F.expr("seen * recency")).over(location_window)
                / F.sum("recency").over(location_window),
                "own_factor": F.try_divide(
                    "own_mean", F.avg("own_mean").over(location_window)
                ),
                "city_factor": F.try_divide(
                    "city_mean", F.avg("city_mean").over(location_window)
                ),
            }
        )
        .filter("seen IS NULL AND evidence > 0")
        .selectExpr(
            "locationid",
            "pickup_date AS forecast_date",
            "trips AS actual_trips",
            f"{forecast_numerator} / (evidence + {_PRIOR_TRIPS}) AS forecast_trips",
        )
    )


def forecast_zone_demand(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = datetime.date(2020, 1, 1),
    last_day: datetime.date = datetime.date(2020, 7, 31),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily yellow pickups for each zone with training data (four weeks by default)."""
    if (last_day - first_day).days < 6:
        raise ValueError("the training days must cover every weekday")
    trips = with_service_type(read_staged(spark, data_dir, YELLOW), YELLOW)
    fact = build_fact(trips, read_zones(spark, data_dir))
    return forecast_pickups(fact, first_day, last_day, horizon_days)


def build_hourly_profiles(fact: DataFrame, least_trips: int) -> DataFrame:
    """Compute each pickup location's ``trips``, ``peak_hour`` and ``profile`` of hourly shares."""
    hourly_counts_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0))" for hour in _HOURS
    )
    return (
        fact.filter("pickup_datetime IS NOT NULL")
        .selectExpr("pickup_locationid AS locationid", "hour(pickup_datetime) AS hour")
        .groupBy("locationid", "hour")
        .count()
        .groupBy("locationid")
        .agg(
            F.sum("count").alias("trips"),
            F.expr(f"array({hourly_counts_sql}) AS counts"),
        )
        .filter(F.col("trips") >= least_trips)
        .selectExpr(
            "locationid",
            "trips",
            "INT(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, n -> n / trips) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, clusters: int, seed: int = 0) -> DataFrame:
    """Replace each ``profile`` with its k-means ``cluster`` and ``distance`` to the centroid."""
    profiles = materialize(profiles.sortWithinPartitions("locationid"))
    points = profiles.withColumn("features", array_to_vector("profile"))
    clusters = min(clusters, profiles.select("profile").distinct().count())
    if clusters > 1:
        model = _fit_without_empty_clusters(points, clusters, seed)
        assignments = model.transform(points)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    else:
        assignments = points.withColumn("cluster", F.lit(0))
        means = profiles.selectExpr(
            *(f"ifnull(avg(profile[{hour}]), 0)" for hour in _HOURS)
        )
        centroids = [means.first()]

    centroids_sql = ", ".join(_vector_sql(centroid) for centroid in centroids)
    squared_diffs = f"zip_with(profile, array({centroids_sql})[cluster], (own, mean) -> pow(own - mean, 2))"
    return assignments.selectExpr(
        *profiles.drop("profile").columns,
        "cluster",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )


def cluster_zone_profiles(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 4,
    least_trips: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Cluster zones by hourly pickup profile, e.g. into commuter and nightlife areas."""
    profiles = build_hourly_profiles(read_movements(spark, data_dir), least_trips)
    return cluster_profiles(profiles, clusters, seed)


def _vector_sql(values: Iterable[float]) -> str:
    literals = ", ".join(f"{value!r}D" for value in values)
    return f"array({literals})"


def _fit_without_empty_clusters(
    points: DataFrame, clusters: int, seed: int
) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if any cluster is empty."""
    for attempt in range(_CLUSTERING_ATTEMPTS):
        kmeans = KMeans(k=clusters, seed=seed + attempt, tol=1e-12, maxIter=1000)
        model = kmeans.setPredictionCol("cluster").fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return model
    raise RuntimeError(
        f"k-means left one of {clusters} clusters empty in every attempt"
    )


JOBS = (forecast_zone_demand, cluster_zone_profiles)
