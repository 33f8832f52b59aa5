"""Data quality audits for the green and yellow history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import GREEN, YELLOW
from farehouse.functions.cells import parse_floored_number
from farehouse.functions.keys import fingerprint_sql
from farehouse.functions.measures import row_count
from farehouse.operators.conflicts import find_conflicting_pairs
from farehouse.operators.joins import filter_to_duplicate_keys
from farehouse.plans.warehouse.zones import join_zones, read_zones
from farehouse.schemas import (
    HISTORY_SCHEMA,
    FINGERPRINT_COLUMNS,
    DOUBLE,
    STRING,
    TIMESTAMP,
    TRIP_SCHEMA,
)
from farehouse.sources.tables import read_history, create_small_df

# Natural key: a single meter cannot record two different trips with the same values for these.
_TRIP_KEY = ("feed", "vendorid", "pickup_datetime", "dropoff_datetime")


def read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the green and yellow history tables, adding a ``feed`` column."""
    green, yellow = (
        read_history(spark, data_dir, feed).selectExpr(f"'{feed.name}' AS feed", "*")
        for feed in (GREEN, YELLOW)
    )
    return green.unionByName(yellow)


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both history tables: null counts, exact distinct counts and ranges.

    All columns are unpivoted and counted by value in one scan, so low-cardinality columns shuffle
    very little data.
    """
    value_columns = {"text": STRING, "number": DOUBLE, "time": TIMESTAMP}

    def build_stack_row(name: str) -> str:
        value = f"nanvl({name}, NULL)" if HISTORY_SCHEMA[name] == DOUBLE else name
        value_exprs = (
            value if dtype == HISTORY_SCHEMA[name] else "NULL"
            for dtype in value_columns.values()
        )
        return f"'{name}', {', '.join(value_exprs)}"

    stack_sql = f"stack({len(HISTORY_SCHEMA)}, {', '.join(map(build_stack_row, HISTORY_SCHEMA))})"
    value_counts = (
        read_histories(spark, data_dir)
        .selectExpr("feed", f"{stack_sql} AS (column_name, {', '.join(value_columns)})")
        .groupBy("feed", "column_name", *value_columns)
        .count()
    )
    zero_counts = create_small_df(
        spark,
        [(feed.name, name, 0) for feed in (GREEN, YELLOW) for name in HISTORY_SCHEMA],
        {"feed": STRING, "column_name": STRING, "count": "bigint"},
    )
    is_null = " AND ".join(f"{column} IS NULL" for column in value_columns)
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("feed", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr(f"sum(IF({is_null}, count, 0))").alias("null_count"),
            F.expr(f"count_if(NOT ({is_null}))").alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def verify_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per batch label whose fingerprint is null or differs from the recomputed value.

    A load cannot deduplicate against these rows, so a redelivered trip would be inserted again.
    """
    return (
        read_histories(spark, data_dir)
        .groupBy("feed", "filename")
        .agg(
            row_count().alias("row_count"),
            F.expr("count_if(unique_row_id IS NULL) AS missing"),
            F.expr(f"count_if(unique_row_id != {fingerprint_sql()}) AS mismatched"),
        )
    )


def classify_repeated_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each repeated fingerprint as a duplicate, a correction or a key collision."""
    key_columns = ("feed", "unique_row_id")
    history = read_histories(spark, data_dir).filter("unique_row_id IS NOT NULL")
    comparison_exprs = (
        f"round({name}, 6) AS {name}" if TRIP_SCHEMA[name] == DOUBLE else name
        for name in TRIP_SCHEMA
    )
    classification = (
        "IF(identities > 1, 'collision', IF(versions > 1, 'correction', 'repeat'))"
    )
    return (
        filter_to_duplicate_keys(history, key_columns)
        .selectExpr(*key_columns, *comparison_exprs)
        .groupBy(*key_columns, *TRIP_SCHEMA)
        .count()
        .groupBy(*key_columns, *FINGERPRINT_COLUMNS)
        .agg(F.sum("count").alias("count"), row_count().alias("versions"))
        .groupBy(*key_columns)
        .agg(
            F.sum("count").alias("row_count"),
            row_count().alias("identities"),
            F.sum("versions").alias("versions"),
        )
        .withColumn("kind", F.expr(classification))
    )


def conflicting_trip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of trips with the same feed, vendor and timestamps but different fingerprints.

    Each side includes its pickup zone and total. Trips whose pickup location is not in the zone
    lookup are excluded. The output is quadratic in the size of each conflict group, so run
    ``conflicting_trip_groups`` first on unfamiliar data.
    """
    trips = read_histories(spark, data_dir).select(
        *_TRIP_KEY,
        F.col("unique_row_id").alias("row_id"),
        F.col("total_amount").alias("total"),
        parse_floored_number("pickup_location_id").alias("location"),
    )
    trips_with_zone = join_zones(
        trips, "location", read_zones(spark, data_dir), {"zone": "zone"}
    )
    return find_conflicting_pairs(
        trips_with_zone.drop("location"), _TRIP_KEY, "row_id"
    ).select(
        *_TRIP_KEY,
        *(f"{name}_{side}" for name in ("row_id", "zone", "total") for side in "ab"),
    )


def conflicting_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip key that has multiple fingerprints, with its min and max total."""
    return (
        read_histories(spark, data_dir)
        .filter("unique_row_id IS NOT NULL")
        .groupBy(*_TRIP_KEY)
        .agg(
            row_count().alias("row_count"),
            F.count_distinct("unique_row_id").alias("fingerprints"),
            F.min("total_amount").alias("lowest_total"),
            F.max("total_amount").alias("highest_total"),
        )
        .filter("fingerprints > 1")
    )


JOBS = (
    history_column_profile,
    verify_fingerprints,
    classify_repeated_fingerprints,
    conflicting_trip_pairs,
    conflicting_trip_groups,
)
