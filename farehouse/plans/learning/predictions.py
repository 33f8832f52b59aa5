"""Trip-level predictions. Each model is trained on trips before a cutoff and scores later ones.

If the training set is empty, predictions are null unless ``reuse_model`` allows falling back to a
model that a previous run saved in the namespace.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.casts import CARD, CASH, NO_PAYMENT_TYPE
from farehouse.functions.clock import picked_up_before, trip_duration_seconds
from farehouse.plans.analytics.riders import filter_known_tips
from farehouse.plans.learning.linear_models import Features, MeanModel, ProbabilityModel
from farehouse.plans.quality.plausibility import filter_plausible
from farehouse.plans.warehouse.fact import read_fact
from farehouse.storage.tables import Namespace

TRAIN_BEFORE = datetime.date(2020, 7, 1)

_ID_COLUMNS = ("service_type", "tripid", "unique_row_id")
_IS_WEEKEND = "weekday(pickup_datetime) >= 5"
_LOG_MILES = "rint(ln(trip_distance) * 25) / 25"
_LOG_FARE = "rint(log1p(greatest(fare_amount, 0)) * 8) / 8"

DURATION_FEATURES = Features(
    numbers={"log_miles": _LOG_MILES, "log_miles_squared": f"pow({_LOG_MILES}, 2)"},
    categories={
        "service": "service_type",
        "hour_of_day": "hour(pickup_datetime)",
        "hour_of_weekend": f"IF({_IS_WEEKEND}, hour(pickup_datetime), NULL)",
        "from_borough": "pickup_borough",
        "to_borough": "dropoff_borough",
    },
    slots=512,
)

TIP_FEATURES = Features(
    numbers={"log_fare": _LOG_FARE},
    categories={
        "service": "service_type",
        "hour_of_day": "hour(pickup_datetime)",
        "weekend": _IS_WEEKEND,
        "from_borough": "pickup_borough",
        "from_location": "pickup_locationid",
    },
    slots=4096,
)

# Only card tips are recorded, so a non-zero tip almost always implies a card payment.
PAYMENT_FEATURES = Features(
    numbers={"log_fare": _LOG_FARE},
    categories={
        "service": "service_type",
        "has_tip": "tip_amount != 0",
        "from_borough": "pickup_borough",
    },
    slots=1024,
)


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    train_before: datetime.date = TRAIN_BEFORE,
    reuse_model: bool = False,
) -> DataFrame:
    """Predict the duration of plausible trips from their distance, boroughs and time of day.

    The model is linear in log duration, so predictions estimate the median and are always positive.
    """
    trips = filter_plausible(read_fact(spark, data_dir)).withColumn(
        "actual_seconds", trip_duration_seconds()
    )
    is_train = picked_up_before(train_before)
    namespace = namespace or Namespace.scratch(spark)
    model = MeanModel(namespace, "trip_duration", DURATION_FEATURES, reuse_model)
    model.train(trips.filter(is_train), F.log("actual_seconds"))
    scored = model.score(trips.filter(~is_train))
    return scored.selectExpr(
        *_ID_COLUMNS, "actual_seconds", "exp(estimate) AS predicted_seconds"
    )


def predict_generous_tip(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    train_before: datetime.date = TRAIN_BEFORE,
    reuse_model: bool = False,
) -> DataFrame:
    """Predict the probability that a card customer tips at least 20% of the fare."""
    trips = filter_known_tips(read_fact(spark, data_dir))
    trips = trips.withColumn("generous", F.expr("5 * tip_amount >= fare_amount"))
    is_train = picked_up_before(train_before)
    namespace = namespace or Namespace.scratch(spark)
    model = ProbabilityModel(namespace, "generous_tip", TIP_FEATURES, reuse_model)
    model.train(trips.filter(is_train), F.col("generous"))
    scored = model.score(trips.filter(~is_train))
    return scored.selectExpr(*_ID_COLUMNS, "generous", "estimate AS probability")


def impute_payment_type(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    train_before: datetime.date = TRAIN_BEFORE,
    reuse_model: bool = False,
) -> DataFrame:
    """Impute missing payment types as card or cash, and score later labelled trips as a holdout."""
    fact = read_fact(spark, data_dir)
    payment_type = F.col("payment_type")
    is_train = picked_up_before(train_before)
    has_label = payment_type.isin(CARD, CASH)
    namespace = namespace or Namespace.scratch(spark)
    model = ProbabilityModel(namespace, "payment_type", PAYMENT_FEATURES, reuse_model)
    model.train(fact.filter(has_label & is_train), payment_type == CARD)
    scored = model.score(
        fact.filter((payment_type == NO_PAYMENT_TYPE) | (has_label & ~is_train))
    )
    return scored.selectExpr(
        *_ID_COLUMNS,
        "payment_type",
        "estimate AS card_probability",
        f"CASE estimate >= 0.5 WHEN true THEN {CARD} WHEN false THEN {CASH} END AS inferred_type",
    )


JOBS = (predict_trip_duration, predict_generous_tip, impute_payment_type)
