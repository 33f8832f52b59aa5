"""Reconcile trip counts and amounts across the history tables, fact table and billed totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import GREEN, YELLOW, Feed
from farehouse.functions.casts import AMOUNT_TYPE, decimal_amount_sql
from farehouse.functions.clock import pickup_month
from farehouse.functions.measures import row_count, total
from farehouse.operators.joins import join_null_safe, semi_join
from farehouse.operators.ranking import with_row_number
from farehouse.plans.warehouse.fact import read_fact
from farehouse.plans.warehouse.staging import (
    AMOUNT_COLUMNS,
    read_staged,
    with_service_type,
)
from farehouse.plans.warehouse.zones import flag_known_locations, read_zones
from farehouse.sources.tables import read_history

# The reason staging drops a trip with a non-null vendor, per feed.
_STAGING_DROP_REASONS = {GREEN: "duplicate", YELLOW: "outside_year"}


def trip_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and revenue dropped by each rule between the history and fact tables.

    Uses signed ledger entries: every history row with a vendor is first counted as dropped in
    staging, then each staged row reverses that entry and adds one for its actual outcome. Sums are
    exact, so the net balance equals the rows dropped in staging without having to rank them.
    """
    zones = read_zones(spark, data_dir)

    def build_ledger_entries(feed: Feed) -> DataFrame:
        drop_reason = f"'{_STAGING_DROP_REASONS[feed]}'"
        history_entries = read_history(spark, data_dir, feed).selectExpr(
            f"IF(vendorid IS NULL, 'no_vendor', {drop_reason}) AS outcome",
            "1 AS sign",
            f"{decimal_amount_sql('total_amount')} AS total_amount",
        )
        staged = flag_known_locations(read_staged(spark, data_dir, feed), zones)
        outcome = """CASE
            WHEN NOT pickup_known THEN 'bad_pickup_zone'
            WHEN NOT dropoff_known THEN 'bad_dropoff_zone'
            ELSE 'kept'
        END"""
        adjustments = staged.selectExpr(
            f"stack(2, {drop_reason}, -1, {outcome}, 1) AS (outcome, sign)",
            "total_amount",
        )
        return with_service_type(history_entries.unionByName(adjustments), feed)

    has_amounts = F.expr("sum(sign) FILTER (WHERE total_amount IS NOT NULL) > 0")
    net_amount = total(F.expr("IF(sign > 0, total_amount, -total_amount)"))
    return (
        build_ledger_entries(GREEN)
        .unionByName(build_ledger_entries(YELLOW))
        .groupBy("service_type", "outcome")
        .agg(
            F.sum("sign").alias("trips"),
            F.when(has_amounts, net_amount).alias("revenue"),
        )
        .filter("trips > 0")
    )


def summarize_billing_discrepancies(fact: DataFrame) -> DataFrame:
    """Aggregate trips by the type of discrepancy between their total and their summed charges."""
    charges_sum = " + ".join(
        f"coalesce({name}, 0)" for name in AMOUNT_COLUMNS if name != "total_amount"
    )
    discrepancy_type = """CASE
        WHEN gap IS NULL THEN 'no_total'
        WHEN gap = 0 THEN 'balanced'
        WHEN gap = -congestion_surcharge THEN 'congestion_left_out'
        ELSE 'unexplained'
    END"""
    return (
        fact.withColumn("gap", F.expr(f"total_amount - ({charges_sum})"))
        .groupBy(
            "service_type",
            "vendorid",
            pickup_month(),
            F.expr(discrepancy_type).alias("finding"),
        )
        .agg(
            row_count().alias("trips"),
            total("gap").alias("net_gap"),
            total(F.abs("gap")).alias("absolute_gap"),
        )
    )


def reconcile_total_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals against the sum of their charges, per vendor and month."""
    return summarize_billing_discrepancies(read_fact(spark, data_dir))


def pair_refunds(staged: DataFrame) -> DataFrame:
    """Return one row per staged refund (negative fare), with the charge it reverses, if any.

    The match key is the trip ID, dropoff time, locations and absolute fare. Within each key,
    refunds and charges are numbered separately by descending absolute total and joined on row
    number, so each charge is matched at most once.
    """
    match_key = (
        "tripid",
        "dropoff_datetime",
        "pickup_locationid",
        "dropoff_locationid",
        "fare",
    )
    records = staged.withColumn("fare", F.abs("fare_amount")).selectExpr(
        *match_key,
        "fare_amount < 0 AS is_refund",
        "unique_row_id AS row_id",
        "total_amount AS total",
    )
    candidates = semi_join(
        records, records.filter("is_refund").select(*match_key).distinct()
    )
    order_by = (
        F.abs("total").desc_nulls_last(),
        *map(F.asc_nulls_last, ("total", "row_id")),
    )
    ranked = with_row_number(candidates, (*match_key, "is_refund"), order_by)
    refunds, charges = (
        ranked.filter(condition).selectExpr(
            *match_key, "place", f"row_id AS {side}_row_id", f"total AS {side}_total"
        )
        for side, condition in (("refund", "is_refund"), ("charge", "NOT is_refund"))
    )
    # Spark cannot estimate the ranked row count, so hint a sort-merge join to prevent a broadcast.
    charges = charges.withColumn("matched", F.lit(True)).hint("merge")
    return join_null_safe(refunds, charges, (*match_key, "place"), "left").selectExpr(
        "tripid",
        "refund_row_id",
        "refund_total",
        "matched IS NOT NULL AS matched",
        "charge_row_id",
        "charge_total",
        f"CAST(refund_total + charge_total AS {AMOUNT_TYPE}) AS net_total",
    )


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each yellow taxi refund to the charge it reverses, and flag unmatched refunds."""
    return pair_refunds(read_staged(spark, data_dir, YELLOW))


JOBS = (trip_attrition, reconcile_total_amounts, match_refunds)
