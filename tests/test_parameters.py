"""Tests for non-default job parameters. Defaults are covered elsewhere."""

import datetime

from farehouse.feeds import FHV, Month
from farehouse.plans.analytics.demand import (
    demand_anomaly_days,
    next_pickup_wait,
    peak_concurrent_trips,
)
from farehouse.plans.analytics.revenue import daily_revenue_trend
from farehouse.plans.quality.near_duplicates import near_duplicate_trip_clusters
from farehouse.plans.quality.plausibility import screen_implausible_trips
from farehouse.plans.warehouse.checks import check_payment_codes
from farehouse.streaming.sessions import stream_base_sessions
from tests.support import at, raw_line, collect_sorted, trip


def january(day):
    return datetime.date(2020, 1, day)


def test_accepted_payment_codes_are_configurable(spark, make_data):
    data_dir = make_data(yellow_history=[trip(payment_type=code) for code in "1126"])
    assert collect_sorted(check_payment_codes(spark, data_dir, [2, 6])) == [
        ("stage_yellow_trips", 1, 2)
    ]


def test_date_range_limits_daily_series_and_moving_averages(spark, make_data):
    data_dir = make_data(
        yellow_history=[trip(f"2020-01-0{day} 23:59:59") for day in (1, 2, 4, 5)]
    )
    trend_df = daily_revenue_trend(spark, data_dir, january(2), january(4))
    assert collect_sorted(trend_df, "pickup_date", "trips", "trips_avg_7d") == [
        (january(2), 1, 1.0),
        (january(3), 0, 1 / 2),
        (january(4), 1, 2 / 3),
    ]


def test_demand_anomaly_thresholds_are_configurable(spark, make_data):
    days = [1, 8, 15, 22] * 2 + [29] * 3
    data_dir = make_data(
        yellow_history=[trip(f"{january(day)} 08:00:00") for day in days]
    )
    anomalies_df = demand_anomaly_days(
        spark, data_dir, least_expected=2, spike_factor=1.5
    )
    assert collect_sorted(anomalies_df) == [
        ("Yellow", "Midtown", january(29), 3, 2.0, "spike")
    ]


def test_max_trip_duration_and_max_wait_are_configurable(spark, make_data):
    next_trip = trip("2020-01-05 10:10:00", minutes=14 * 60, pickup_location_id="56")
    data_dir = make_data(yellow_history=[trip(), next_trip])
    peaks_df = peak_concurrent_trips(spark, data_dir, longest_hours=14)
    assert collect_sorted(peaks_df, "peak_at") == [
        (at("2020-01-05 08:00"),),
        (at("2020-01-06 00:00"),),
    ]
    assert collect_sorted(next_pickup_wait(spark, data_dir, 7200)) == [
        ("Yellow", 56, 2, 1, 7200.0)
    ]


def test_near_duplicate_tolerance_is_configurable(spark, make_data):
    data_dir = make_data(
        yellow_history=[trip(f"2020-01-05 08:{minute}:00") for minute in (10, 15, 21)]
    )
    assert collect_sorted(
        near_duplicate_trip_clusters(spark, data_dir, 300), "row_count"
    ) == [(2,)]


def test_session_gap_is_configurable(spark, make_data):
    lines = [
        raw_line(FHV, Month(2019, 1), f"2019-01-05 08:{minute}:00")
        for minute in (10, 15, 21)
    ]
    sessions_df = stream_base_sessions(spark, make_data(fhv_feed=lines), gap_minutes=5)
    assert collect_sorted(sessions_df, "trips") == [(1,), (2,)]
