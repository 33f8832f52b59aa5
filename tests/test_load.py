"""Tests for loading raw files: replays, rejections, failure recovery and concurrent writers."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farehouse.feeds import FEEDS, FHV, GREEN, YELLOW, Month
from farehouse.plans.ingest.extract import read_cleaned
from farehouse.plans.ingest.history import HistoryTable
from farehouse.plans.ingest.load import (
    RejectedFile,
    backfill,
    backfill_fhv_history,
    backfill_green_history,
    build_accepted_landing,
    load_all_feeds,
    load_month,
)
from farehouse.sources.deliveries import read_deliveries
from farehouse.storage.lease import WriterConflict
from farehouse.storage.location import Location
from farehouse.storage.tables import Namespace, Table
from tests.by_hand import fingerprint
from tests.support import (
    assert_matches_reference,
    at,
    raw_line,
    collect_sorted,
    trip,
    write_raw_files,
)

JANUARY, FEBRUARY, MARCH = (Month(2020, month) for month in (1, 2, 3))


def lines(feed, month, vendor_ids, **overrides):
    """Build one raw row per vendor ID. Rows with the same vendor ID share a fingerprint."""
    return [
        raw_line(feed, month, "2020-01-05 08:00:00", vendorid=v, **overrides)
        for v in vendor_ids
    ]


def test_deduplicates_across_files_but_not_within_first_file(
    spark, make_data, namespace
):
    data_dir = make_data(
        green_feed=lines(GREEN, FEBRUARY, "abb") + lines(GREEN, JANUARY, "aa")
    )
    expected = [("a", "green_1data")] * 2 + [("b", "green_2data")] * 2
    for _ in range(2):
        history_df = backfill_green_history(spark, data_dir, namespace)
        assert collect_sorted(history_df, "vendorid", "filename") == expected
    assert spark.sql("SELECT * FROM dev.green_history").count() == 4


def test_file_is_merged_again_only_when_changed(
    spark, make_data, namespace, monkeypatch
):
    def load_and_get_vendors(vendor_ids):
        data_dir = make_data(green_feed=lines(GREEN, JANUARY, vendor_ids))
        history_df = backfill_green_history(spark, data_dir, namespace)
        return "".join(vendor for (vendor,) in collect_sorted(history_df, "vendorid"))

    assert load_and_get_vendors("aab") == "aab"
    assert load_and_get_vendors("ccb") == "aabcc"
    monkeypatch.delattr(HistoryTable, "merge")
    assert load_and_get_vendors("bcc") == "aabcc"


def test_merge_candidates_are_limited_to_batch_months_and_edited_rows(
    spark, make_data, namespace
):
    january_trip, march_trip = (
        record | {"unique_row_id": fingerprint(record)}
        for record in (
            trip(f"2020-0{month}-05 08:00:00", dropoff_datetime=None)
            for month in (1, 3)
        )
    )
    edited_trip = january_trip | {"pickup_datetime": at("2020-07-01")}
    data_dir = make_data(
        green_history=[edited_trip, march_trip], green_feed=[raw_line(GREEN, JANUARY)]
    )
    assert backfill_green_history(spark, data_dir, namespace).count() == 2
    candidates_df = HistoryTable(namespace, GREEN).possible_matches(
        read_cleaned(spark, data_dir, GREEN)
    )
    assert collect_sorted(candidates_df, "pickup_datetime") == [(at("2020-07-01"),)]


@pytest.mark.parametrize("step", [1, -1])
def test_fingerprint_matches_regardless_of_column_boundaries(
    spark, make_data, namespace, step
):
    timestamp = "2019-01-05 08:00:00"
    variants = [
        {"pickup_datetime": timestamp},
        {"pickup_datetime": None, "dropoff_datetime": timestamp},
        {"pickup_datetime": None, "vendorid": f"B001{timestamp}"},
    ]
    for overrides in variants[::step]:
        data_dir = make_data(fhv_feed=[raw_line(FHV, Month(2019, 6), **overrides)])
        assert backfill_fhv_history(spark, data_dir, namespace).count() == 1


def test_rejected_file_is_skipped_without_blocking_other_files(
    spark, make_data, caplog
):
    invalid_batch = lines(GREEN, JANUARY, "a") + lines(
        GREEN, JANUARY, "b", trip_type="street"
    )
    history_df = backfill_green_history(
        spark, make_data(green_feed=invalid_batch + lines(GREEN, MARCH, "a"))
    )
    assert collect_sorted(history_df, "vendorid", "filename") == [("a", "green_3data")]
    assert f"{GREEN.raw_name(JANUARY)} is rejected" in caplog.text


def test_backfill_filters_files_by_year_and_month(spark, make_data):
    months = [Month(2019, 1), JANUARY, FEBRUARY, Month(2021, 1)]
    data_dir = make_data(green_feed=[raw_line(GREEN, month) for month in months])
    history_df = backfill_green_history(spark, data_dir, years=[2020, 2021], months=[1])
    assert [row[0].year for row in collect_sorted(history_df, "pickup_datetime")] == [
        2020,
        2021,
    ]


def test_sequential_monthly_loads_match_backfill(spark, sample_dir, namespace):
    for month in range(8, 13):
        load_month(spark, sample_dir, "green", 2020, month, namespace)
    assert_matches_reference(
        HistoryTable(namespace, GREEN).trips(), "backfill_green_history", sample_dir
    )


def test_landing_table_contains_only_latest_accepted_batch(spark, make_data, namespace):
    batches = lines(YELLOW, JANUARY, "a") + lines(
        YELLOW, FEBRUARY, "abb", payment_type="2.0"
    )
    data_dir = make_data(
        yellow_feed=batches + lines(YELLOW, MARCH, "c", payment_type="cash")
    )

    def load(month):
        landing_df = load_month(spark, data_dir, "yellow", 2020, month, namespace)
        return collect_sorted(landing_df, "vendorid", "inserted")

    assert load(1) == [("a", True)]
    assert load(2) == [("a", False), ("b", True), ("b", True)]
    assert load(2) == [("a", False), ("b", False), ("b", False)]
    with pytest.raises(RejectedFile):
        load(3)
    assert (
        collect_sorted(namespace.read("yellow_landing"), "payment_type") == [(2.0,)] * 3
    )
    assert collect_sorted(namespace.read("yellow_history"), "payment_type") == [
        ("1",),
        ("2",),
        ("2",),
    ]


def test_load_all_feeds_from_files_is_idempotent(spark, tmp_path, namespace):
    raw_rows = (
        lines(GREEN, JANUARY, "aa") + lines(GREEN, MARCH, "ab") + lines(FHV, MARCH, "c")
    )
    input_dir = write_raw_files(tmp_path / "inbox", raw_rows)

    def load():
        return collect_sorted(
            load_all_feeds(spark, input_dir, namespace, years={"fhv": [2020]})
        )

    assert load() == [
        ("fhv", 2020, 3, 1, 1, 0, 1),
        ("green", 2020, 1, 2, 2, 0, 2),
        ("green", 2020, 3, 2, 1, 1, 3),
    ]
    assert load() == [
        ("fhv", 2020, 3, 1, 0, 1, 1),
        ("green", 2020, 1, 2, 0, 2, 3),
        ("green", 2020, 3, 2, 0, 2, 3),
    ]
    assert [namespace.read(f"{name}_history").count() for name in FEEDS] == [3, 0, 1]


def test_unknown_feed_raises_before_loading(spark, sample_dir, namespace):
    with pytest.raises(ValueError, match="unknown feed"):
        load_all_feeds(spark, sample_dir, namespace, feeds=["green", "purple"])
    assert not HistoryTable(namespace, GREEN).exists()


def test_backfill_resumes_after_write_failure(spark, sample_dir, namespace):
    # This column is only evaluated on write, so the load runs until it reaches mid-November.
    failing_expr = """IF(source_file LIKE '%2019-11%' AND pickup_datetime > '2019-11-15',
        raise_error('killed'), affiliated_base_number)"""
    raw_df = read_deliveries(spark, sample_dir, FHV)
    raw_df = raw_df.withColumn("affiliated_base_number", F.expr(failing_expr))
    with pytest.raises(PySparkException, match="killed"):
        backfill(
            HistoryTable.open(namespace, FHV), raw_df, FHV.calendar(), files_per_pass=5
        )

    partial_df = HistoryTable(namespace, FHV).trips()
    assert set(collect_sorted(partial_df, "filename")) == {
        (f"fhv_{month}data",) for month in range(1, 11)
    }
    resumed_df = backfill_fhv_history(spark, sample_dir, namespace)
    assert set(partial_df.inputFiles()) < set(resumed_df.inputFiles())
    assert_matches_reference(resumed_df, "backfill_fhv_history", sample_dir)


def test_backfill_resumes_after_failure_between_partition_commits(
    spark, sample_dir, namespace, monkeypatch
):
    original_move_to = Location.move_to

    def move_or_fail_on_april(source, target):
        if source.name == "period=201904":
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_fail_on_april)
        backfill_fhv_history(spark, sample_dir, namespace)
    assert (
        len(set(collect_sorted(HistoryTable(namespace, FHV).trips(), "filename"))) == 3
    )
    resumed_df = backfill_fhv_history(spark, sample_dir, namespace)
    assert_matches_reference(resumed_df, "backfill_fhv_history", sample_dir)


def test_history_table_rejects_concurrent_writers(spark, sample_dir, tmp_path):
    namespace = Namespace(spark, "dev", tmp_path, lease_seconds=2)
    history = HistoryTable.open(namespace, FHV)
    with history.sole_writer(), pytest.raises(WriterConflict):
        backfill_fhv_history(spark, sample_dir, namespace)
    assert history.trips().isEmpty()


def test_colon_in_id_and_late_rows_do_not_expand_merge_candidates(
    spark, make_data, namespace
):
    existing_rows = [
        raw_line(GREEN, JANUARY, f"2020-01-0{day} 08:00:00") for day in (4, 5, 6)
    ]
    backfill_green_history(spark, make_data(green_feed=existing_rows), namespace)
    raw_df = read_deliveries(
        spark, make_data(green_feed=lines(GREEN, MARCH, ["a", "b:"])), GREEN
    )
    candidates_df = HistoryTable(namespace, GREEN).possible_matches(
        build_accepted_landing(raw_df, GREEN)
    )
    assert collect_sorted(candidates_df, "pickup_datetime") == [
        (at("2020-01-05 08:00:00"),)
    ]
