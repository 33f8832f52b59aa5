"""Warehouse data quality checks: a summary of all eleven, and the failing rows per check type."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import GREEN, YELLOW
from farehouse.functions.clock import month_number
from farehouse.functions.measures import row_count
from farehouse.operators.checks import (
    CHECK_LABELS,
    ERROR,
    STATUS_SQL,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    SumNotNull,
    Unique,
    run_checks,
)
from farehouse.plans.warehouse.fact import FACT_MODEL, build_fact
from farehouse.plans.warehouse.mart import (
    MART_KEY,
    MART_MODEL,
    MART_REVENUE,
    build_mart,
)
from farehouse.plans.warehouse.staging import (
    GREEN_MODEL,
    STAGED_FEEDS,
    YELLOW_MODEL,
    union_services,
    read_staged,
    with_service_type,
)
from farehouse.plans.warehouse.zones import (
    ZONE_MODEL,
    flag_known_locations,
    flag_listed_location,
    filter_known_zones,
    join_zones,
    read_zones,
)

# Voided trips (6) have a label but are not accepted, and neither is a missing code (0).
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5)

_LOCATIONS = ("pickup_locationid", "dropoff_locationid")

Models = Mapping[str, DataFrame]


def derive_models(spark: SparkSession, data_dir: str) -> Models:
    """Return all five models by name, as lazy DataFrames over the history tables and zone list."""
    green, yellow = (read_staged(spark, data_dir, feed) for feed in (GREEN, YELLOW))
    zones = read_zones(spark, data_dir)
    fact = build_fact(union_services(green, yellow), zones)
    return {
        GREEN_MODEL: green,
        YELLOW_MODEL: yellow,
        ZONE_MODEL: zones,
        FACT_MODEL: fact,
        MART_MODEL: build_mart(fact),
    }


def build_warehouse_checks(
    zones: DataFrame, payment_types: Sequence[int]
) -> dict[str, list[Check]]:
    """Build the checks per model. Staging failures are warnings; null mart revenue is an error."""
    staging_checks = [
        Unique("unique_row_id"),
        NotNull("unique_row_id"),
        *(Relationship(column, zones, "locationid") for column in _LOCATIONS),
        AcceptedValues("payment_type", payment_types),
    ]
    mart_checks = [NotNull(MART_REVENUE, severity=ERROR)]
    return {**dict.fromkeys(STAGED_FEEDS, staging_checks), MART_MODEL: mart_checks}


def check_models(
    models: Models, zones: DataFrame, payment_types: Sequence[int]
) -> DataFrame:
    """Run all checks on the given models, with one scan per model and no stop on failure."""
    checks = build_warehouse_checks(zones, payment_types)
    return _union_model_findings(
        (name, run_checks(df, checks[name])) for name, df in models.items()
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    payment_types: Sequence[int] = ACCEPTED_PAYMENT_TYPES,
) -> DataFrame:
    """Report the failure count and status of each of the warehouse's eleven checks.

    Each history table is scanned once. The mart check runs on the trips, without building the mart.
    """
    zones = read_zones(spark, data_dir)
    checks = build_warehouse_checks(zones, payment_types)
    group_keys = ("pickup_zone", "pickup_month")
    in_fact = "pickup_borough IS NOT NULL AND dropoff_known"
    revenue_check = SumNotNull(
        MART_REVENUE, "total_amount", group_keys, in_fact, severity=ERROR
    )

    def run_model_checks(model: str) -> DataFrame:
        trips = read_staged(spark, data_dir, STAGED_FEEDS[model])
        trips = trips.withColumn("pickup_month", month_number("pickup_datetime"))
        aliases = {"borough": "pickup_borough", "zone": "pickup_zone"}
        trips = join_zones(
            trips, "pickup_locationid", filter_known_zones(zones), aliases, "left"
        )
        trips = flag_listed_location(
            trips, "dropoff_locationid", filter_known_zones(zones), "dropoff_known"
        )
        return run_checks(trips, [*checks[model], revenue_check])

    model = F.expr(
        f"IF(column_name = '{MART_REVENUE}', '{MART_MODEL}', model) AS model"
    )
    return (
        _union_model_findings((name, run_model_checks(name)) for name in STAGED_FEEDS)
        .groupBy(model, *CHECK_LABELS)
        .agg(F.sum("failures").alias("failures"))
        .selectExpr("*", STATUS_SQL)
    )


def check_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate fingerprints in each staging model and duplicate trip IDs in the fact."""
    trips = _union_model_findings(
        (name, read_staged(spark, data_dir, feed))
        for name, feed in STAGED_FEEDS.items()
    )
    unpivot_ids_sql = f"""stack(2,
        model, 'unique_row_id', unique_row_id,
        '{FACT_MODEL}', 'tripid', IF(pickup_known AND dropoff_known, tripid, NULL)
    ) AS (model, column_name, id_value)"""
    return (
        flag_known_locations(trips, read_zones(spark, data_dir))
        .selectExpr(unpivot_ids_sql)
        .filter("id_value IS NOT NULL")
        .groupBy("model", "column_name", "id_value")
        .agg(row_count().alias("n_records"))
        .filter("n_records > 1")
    )


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged trips with a null fingerprint and mart rows with null revenue."""
    models = derive_models(spark, data_dir)

    def find_nulls(df: DataFrame, column: str, *output_columns: str) -> DataFrame:
        return (
            NotNull(column)
            .violations(df)
            .selectExpr(f"'{column}' AS column_name", *output_columns)
        )

    findings = {
        model: find_nulls(
            with_service_type(models[model], feed),
            "unique_row_id",
            "service_type",
            "tripid",
        )
        for model, feed in STAGED_FEEDS.items()
    }
    findings[MART_MODEL] = find_nulls(models[MART_MODEL], MART_REVENUE, *MART_KEY)
    return _union_model_findings(findings.items())


def check_zone_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each staged pickup or dropoff whose location is not in the zone list."""
    zones = read_zones(spark, data_dir)

    def find_unmatched_locations(trips: DataFrame) -> DataFrame:
        locations = ", ".join(f"'{column}', {column}" for column in _LOCATIONS)
        locations = trips.selectExpr(
            f"stack(2, {locations}) AS (column_name, locationid)",
            "tripid",
            "unique_row_id",
        )
        return Relationship("locationid", zones, "locationid").violations(locations)

    return _union_model_findings(
        (model, find_unmatched_locations(read_staged(spark, data_dir, feed)))
        for model, feed in STAGED_FEEDS.items()
    )


def check_payment_codes(
    spark: SparkSession,
    data_dir: str,
    payment_types: Sequence[int] = ACCEPTED_PAYMENT_TYPES,
) -> DataFrame:
    """List the payment codes outside the accepted set, with the trip count for each."""
    check = AcceptedValues("payment_type", payment_types)
    return _union_model_findings(
        (model, check.violations(read_staged(spark, data_dir, feed)))
        for model, feed in STAGED_FEEDS.items()
    )


def _union_model_findings(findings: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    labelled_dfs = (df.selectExpr(f"'{model}' AS model", "*") for model, df in findings)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


JOBS = (
    quality_report,
    check_unique_ids,
    check_missing_values,
    check_zone_references,
    check_payment_codes,
)
