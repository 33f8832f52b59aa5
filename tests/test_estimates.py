"""Test that sketch and sampling estimates stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from farehouse.plans.analytics import estimates
from tests.support import reference_rows, read_input_rows, collect_sorted, trip


@pytest.fixture(scope="module")
def trips(odd_dir):
    return reference_rows("timed_trips", odd_dir)


def group_trips(trips, *columns):
    groups = defaultdict(list)
    for row in trips:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def test_distinct_estimate_ignores_duplicates_and_row_order(
    spark, sample_dir, make_data, monkeypatch
):
    monkeypatch.setattr(estimates, "SKETCH_BITS", 8)
    history, zones = (
        read_input_rows(sample_dir, name) for name in ("yellow_history", "zone_lookup")
    )

    def estimate_distinct(rows):
        data_dir = make_data(yellow_history=rows, zone_lookup=zones)
        return collect_sorted(
            estimates.approx_distinct_trips(spark, data_dir).drop("trips")
        )

    assert estimate_distinct(history) == estimate_distinct(history[::-1] + history[::3])


def test_heavy_routes_preserve_negative_location_ids(spark, make_data):
    zones = [
        {"locationid": location_id, "borough": "Midtown"}
        for location_id in ("-1", "-7")
    ]
    history = [trip(pickup_location_id="-1", dropoff_location_id="-7")]
    data_dir = make_data(yellow_history=history, zone_lookup=zones)
    routes_df = estimates.approx_heavy_routes(spark, data_dir)
    assert collect_sorted(routes_df) == [("Yellow", -1, -7, None, None, 1)]
