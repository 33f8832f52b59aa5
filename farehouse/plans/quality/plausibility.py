"""Plausibility checks for trip duration, distance, speed and fare."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.clock import MICROS_PER_HOUR, trip_duration_micros
from farehouse.plans.warehouse.fact import read_fact
from farehouse.storage.tables import Namespace, publish_tables

FLAGS = ("bad_duration", "bad_distance", "bad_speed", "bad_fare")

_IS_FLAGGED = " OR ".join(FLAGS)


@dataclass(frozen=True)
class PlausibilityLimits:
    """Inclusive upper bounds for a plausible trip. The trip's values must also be positive."""

    hours: float = 6
    miles: float = 200
    miles_per_hour: float = 80
    fare: float = 500


def flag_trips(
    fact: DataFrame, limits: PlausibilityLimits = PlausibilityLimits()
) -> DataFrame:
    """Add the four non-null flags. Speed is checked only if duration and distance are valid."""

    def out_of_range_sql(column: str, limit: float) -> str:
        return f"coalesce({column} <= 0 OR {column} > {Decimal(str(limit)):f}, true)"

    # Cross-multiply instead of dividing so that rounding cannot flag a trip exactly at the limit.
    exceeds_max_speed = f"trip_distance * {MICROS_PER_HOUR} > {Decimal(str(limits.miles_per_hour)):f}BD * _micros"
    return (
        fact.withColumn("_micros", trip_duration_micros())
        .withColumn(
            "bad_duration",
            F.expr(out_of_range_sql("_micros", round(limits.hours * MICROS_PER_HOUR))),
        )
        .withColumn(
            "bad_distance", F.expr(out_of_range_sql("trip_distance", limits.miles))
        )
        .withColumn(
            "bad_speed",
            F.expr(f"NOT (bad_duration OR bad_distance) AND {exceeds_max_speed}"),
        )
        .withColumn("bad_fare", F.expr(out_of_range_sql("fare_amount", limits.fare)))
        .drop("_micros")
    )


def filter_plausible(
    fact: DataFrame, limits: PlausibilityLimits = PlausibilityLimits()
) -> DataFrame:
    """Return the trips that pass all plausibility checks."""
    return flag_trips(fact, limits).filter(f"NOT ({_IS_FLAGGED})").drop(*FLAGS)


def screen_implausible_trips(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    **limits: float,
) -> DataFrame:
    """Quarantine implausible trips that would distort averages, and return their IDs and flags.

    Each fact row is written to exactly one of the ``plausible_trips`` and ``flagged_trips`` tables.
    ``limits`` are passed to :class:`PlausibilityLimits`.
    """
    fact = read_fact(spark, data_dir)
    trips = flag_trips(fact, PlausibilityLimits(**limits))
    tables = publish_tables(
        trips,
        F.when(F.expr(_IS_FLAGGED), "flagged_trips").otherwise("plausible_trips"),
        {"flagged_trips": trips.columns, "plausible_trips": fact.columns},
        namespace or Namespace.scratch(spark),
    )
    return tables["flagged_trips"].select(
        "service_type", "tripid", "unique_row_id", *FLAGS
    )


JOBS = (screen_implausible_trips,)
