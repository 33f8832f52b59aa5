from pathlib import Path

import pytest

from farehouse.feeds import FHV, GREEN, YELLOW, Month
from farehouse.plans.quality.deliveries import late_arrival_report
from farehouse.plans.quality.pending import feed_drift, preview_merge
from tests.by_hand import fingerprint
from tests.support import raw_line, collect_sorted, trip, write_table

JANUARY = Month(2020, 1)
STORED_TRIP = trip(dropoff_datetime=None, ratecodeid=None)
STORED_TRIP["unique_row_id"] = fingerprint(STORED_TRIP)


def test_merge_preview_distinguishes_corrections_from_duplicates(spark, make_data):
    resent_rows = [
        raw_line(YELLOW, JANUARY, tip_amount=tip) for tip in ("0.0", "2", None)
    ]
    new_rows = [raw_line(YELLOW, JANUARY, vendorid="2")] * 3
    preview_df = preview_merge(
        spark,
        make_data(yellow_history=[STORED_TRIP], yellow_feed=resent_rows + new_rows),
    )
    assert collect_sorted(preview_df) == [
        ("yellow", YELLOW.raw_name(JANUARY), "accepted", 6, 3, 1, 2)
    ]


def test_drift_detects_fares_in_cents_and_all_null_column(spark, make_data):
    lines = [
        raw_line(YELLOW, JANUARY, fare_amount=fare)
        for fare in ("10", "1000", "950", "1200")
    ]
    drift_df = feed_drift(
        spark, make_data(yellow_history=[STORED_TRIP], yellow_feed=lines)
    )
    assert collect_sorted(drift_df.filter("drift > 0"), "column_name", "drift") == [
        ("fare_amount", pytest.approx(0.75)),
        ("passenger_count", pytest.approx(1)),
    ]


def test_merge_preview_lists_rejected_ignored_and_fhv_files(spark, make_data):
    yellow_rows = [
        raw_line(YELLOW, JANUARY, payment_type=code) for code in ("1", "cash")
    ]
    yellow_rows.append(raw_line(YELLOW, Month(2021, 1)))
    data_dir = make_data(
        yellow_feed=yellow_rows, fhv_feed=[raw_line(FHV, Month(2019, 1))]
    )
    assert collect_sorted(preview_merge(spark, data_dir)) == [
        ("fhv", "fhv_tripdata_2019-01.csv.gz", "accepted", 1, 1, 0, 0),
        ("yellow", "yellow_tripdata_2020-01.csv.gz", "rejected", 2, 0, 0, 0),
        ("yellow", "yellow_tripdata_2021-01.csv.gz", "ignored", 1, 0, 0, 0),
    ]


def test_drift_covers_all_columns_all_codes_and_fhv_history(spark, make_data):
    overrides = {
        "total_amount": "1000",
        "pickup_location_id": "",
        "dropoff_location_id": None,
    }
    line = raw_line(
        YELLOW,
        JANUARY,
        vendorid="1.0",
        ratecodeid="999",
        passenger_count="1",
        **overrides
    )
    data_dir = make_data(
        yellow_history=[STORED_TRIP | {"ratecodeid": "101"}],
        yellow_feed=[line],
        fhv_feed=[raw_line(FHV, JANUARY, vendorid=base) for base in ("B001", "B002")],
    )
    write_table(
        Path(data_dir, "fhv_history.parquet"),
        "yellow_history",
        [STORED_TRIP | {"vendorid": "B001"}],
    )
    drift_rows = collect_sorted(
        feed_drift(spark, data_dir), "feed", "column_name", "drift"
    )
    assert len(drift_rows) == len(YELLOW.raw_columns) + len(FHV.raw_columns)
    assert [row for row in drift_rows if row[2]] == [
        ("fhv", "vendorid", 0.5),
        *(("yellow", name, 1.0) for name in sorted([*overrides, "ratecodeid"])),
    ]


def test_late_arrival_report_has_one_row_for_filename_without_month(spark, make_data):
    pickups = ("2020-01-05 08:00:00", "2020-02-05 08:00:00", "soon")
    lines = [raw_line(GREEN, Month(2020, 2), pickup) for pickup in pickups]
    lines += [line | {"source_file": "green_extra.csv.gz"} for line in lines]
    assert collect_sorted(
        late_arrival_report(spark, make_data(green_feed=lines)).drop("feed")
    ) == [
        ("green_extra.csv.gz", None, 3, 1.0),
        *(
            ("green_tripdata_2020-02.csv.gz", months_late, 1, 1 / 3)
            for months_late in (None, 0, 1)
        ),
    ]
