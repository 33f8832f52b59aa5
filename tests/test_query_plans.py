"""Tests for physical plan properties that only matter at scale."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farehouse.feeds import GREEN, YELLOW
from farehouse.operators.sizing import add_codegen_barrier
from farehouse.plans.analytics.dashboard import monthly_trend
from farehouse.plans.ingest.extract import read_cleaned
from farehouse.plans.ingest.history import HistoryTable
from farehouse.plans.ingest.load import simulate_backfill, backfill
from farehouse.plans.warehouse.checks import check_unique_ids, quality_report
from farehouse.plans.warehouse.fact import read_movements
from farehouse.plans.warehouse.staging import read_staged
from farehouse.sources.deliveries import read_deliveries


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )

    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_has_no_shuffle_or_python_udf(spark, sample_dir, plan_of):
    assert not re.search(
        "Exchange|Python|Arrow", plan_of(read_cleaned(spark, sample_dir, GREEN))
    )


def test_merge_with_few_duplicates_does_not_shuffle_trips(spark, sample_dir, plan_of):
    plan = plan_of(simulate_backfill(read_deliveries(spark, sample_dir, GREEN), GREEN))
    assert "hashpartitioning" not in plan


def test_yellow_scan_pushes_down_year_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan_lines = plan_of(monthly_trend(spark, sample_dir)).splitlines()
    (scan,) = (line for line in plan_lines if "yellow_history" in line)
    assert "GreaterThanOrEqual(pickup_datetime,2020-01-01" in scan
    assert "total_amount" in scan and "tip_amount" not in scan


def test_read_movements_prunes_amount_columns_despite_green_tie_break(
    spark, sample_dir, plan_of
):
    scans = re.findall("ReadSchema: .*", plan_of(read_movements(spark, sample_dir)))
    assert scans and not any("amount" in scan for scan in scans)


def test_green_trips_are_partially_deduplicated_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(read_staged(spark, sample_dir, GREEN))
    )


def test_widest_codegen_stages_stay_below_jit_method_size_limit(
    spark, sample_dir, plan_of, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    backfill_df = simulate_backfill(read_deliveries(spark, sample_dir, GREEN), GREEN)
    for df in (backfill_df, read_staged(spark, sample_dir, YELLOW)):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < 8000


def test_codegen_barrier_preserves_partition_count(spark):
    assert add_codegen_barrier(spark.range(0, 100, 1, 37)).rdd.getNumPartitions() == 37


@pytest.mark.parametrize("job", [quality_report, check_unique_ids])
def test_quality_checks_scan_each_history_table_once(spark, sample_dir, plan_of, job):
    plan = plan_of(job(spark, sample_dir))
    assert plan.count("green_history") == plan.count("yellow_history") == 1


def test_backfill_scans_input_twice(spark, sample_dir, namespace):
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_rows(values: pa.Array) -> pa.Array:
        rows_read.add(len(values))
        return values

    raw_df = read_deliveries(spark, sample_dir, YELLOW, YELLOW.calendar())
    instrumented_df = raw_df.withColumn("vendorid", count_rows("vendorid"))
    backfill(
        HistoryTable.open(namespace, YELLOW, sample_dir),
        instrumented_df,
        YELLOW.calendar(),
    )
    assert rows_read.value == 2 * raw_df.count()
