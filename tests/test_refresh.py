"""Tests for full and incremental mart refreshes from raw files, including interrupted runs."""

import pytest

from farehouse.feeds import GREEN, YELLOW, Month
from farehouse.plans.warehouse.fact import trip_fact
from farehouse.plans.warehouse.refresh import (
    feeds_to_revenue_mart,
    refresh_after_zone_change,
    refresh_revenue_mart,
)
from farehouse.storage.tables import Table
from tests.support import (
    ZONES,
    at,
    read_input_rows,
    raw_line,
    collect_sorted,
    trip,
)

AUGUST = Month(2020, 8)


@pytest.fixture
def data(make_data):
    """Build input where a trip with an unknown dropoff zone supersedes January's only green trip."""
    return make_data(
        green_history=[
            trip(unique_row_id="z"),
            trip("2020-02-05 08:00:00"),
            trip(None),
        ],
        yellow_history=[trip(), trip("2020-02-05 08:00:00")],
        green_feed=[
            raw_line(GREEN, AUGUST, "2020-01-05 08:00:00", dropoff_location_id="264"),
            raw_line(GREEN, AUGUST, "no time", vendorid="2"),
        ],
        yellow_feed=[
            raw_line(YELLOW, AUGUST),
            raw_line(YELLOW, AUGUST, "2020-02-20 08:00:00"),
        ],
    )


EXPECTED_CHANGES = [
    ("Old Market", None, "Green", "changed", 1, 2, 10.0, 20.0),
    ("Old Market", at("2020-01-01"), "Green", "removed", 1, 0, 10.0, None),
    ("Old Market", at("2020-02-01"), "Yellow", "changed", 1, 2, 10.0, 20.0),
    ("Old Market", at("2020-08-01"), "Yellow", "added", 0, 1, None, 10.0),
]


def fail_before_write(monkeypatch, table_name):
    original_stage = Table.stage

    def stage_or_fail(table, *args):
        if table.name == table_name:
            raise InterruptedError
        return original_stage(table, *args)

    monkeypatch.setattr(Table, "stage", stage_or_fail)


def build_without_deliveries(spark, data_dir, make_data, namespace):
    histories = {
        name: read_input_rows(data_dir, name)
        for name in ("green_history", "yellow_history")
    }
    assert refresh_revenue_mart(spark, make_data(**histories), namespace).isEmpty()


def test_refresh_rebuilds_fact_table_overwritten_by_another_job(
    spark, make_data, namespace
):
    data_dir = make_data(yellow_history=[trip()])
    refresh_revenue_mart(spark, data_dir, namespace)
    trip_fact(spark, make_data(), namespace)
    refresh_revenue_mart(spark, data_dir, namespace)
    assert namespace.read("trip_fact").count() == 1


def test_refresh_applies_zone_lookup_changes(spark, make_data, namespace):
    refresh_revenue_mart(spark, make_data(yellow_history=[trip()]), namespace)
    updated_zones = [ZONES[0] | {"zone": "New Market"}, *ZONES[1:]]
    changes_df = refresh_revenue_mart(
        spark, make_data(zone_lookup=updated_zones), namespace
    )
    assert collect_sorted(changes_df, "revenue_zone", "change_kind") == [
        ("New Market", "added"),
        ("Old Market", "removed"),
    ]
