"""Estimate each service's effective tariff from its fares with linear regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.clock import trip_duration_seconds
from farehouse.functions.measures import row_count
from farehouse.plans.quality.plausibility import filter_plausible
from farehouse.plans.warehouse.fact import read_fact

STANDARD_RATE = 1

# Miles and minutes are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of fare on miles and minutes for each service.

    Covariances are computed in a single pass. The coefficients and RMSE are null if there is no
    unique solution.
    """
    # x is miles, t is minutes and y is the fare.
    moments = (
        trips.select(
            "service_type",
            F.expr("DOUBLE(trip_distance) AS x"),
            (trip_duration_seconds() / 60).alias("t"),
            F.expr("DOUBLE(fare_amount) AS y"),
        )
        .groupBy("service_type")
        .agg(
            row_count().alias("trips"),
            F.expr("min(x) < max(x) AND min(t) < max(t) AS both_vary"),
            *(F.avg(name).alias(name) for name in "xty"),
            *(
                F.covar_pop(*pair).alias(pair)
                for pair in ("xx", "tt", "yy", "xt", "xy", "ty")
            ),
        )
    )
    is_full_rank = f"both_vary AND xt * xt < (1 - {_COLLINEARITY_TOLERANCE}) * xx * tt"
    return (
        moments.selectExpr(
            "*", f"IF({is_full_rank}, xx * tt - xt * xt, NULL) AS determinant"
        )
        .selectExpr(
            "*",
            "(xy * tt - ty * xt) / determinant AS per_mile",
            "(ty * xx - xy * xt) / determinant AS per_minute",
        )
        .selectExpr(
            "service_type",
            "trips",
            "y - per_mile * x - per_minute * t AS base_fare",
            "per_mile",
            "per_minute",
            "sqrt(abs(yy - per_mile * xy - per_minute * ty)) AS rmse",
        )
    )


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate base fare, per-mile rate and per-minute rate from plausible standard-rate trips."""
    return fit_tariffs(
        filter_plausible(read_fact(spark, data_dir)).filter(
            f"ratecodeid = {STANDARD_RATE}"
        )
    )


JOBS = (fit_fare_model,)
