"""Tests for fitted models and their accuracy on held-out trips."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest

from farehouse.definitions import build_query
from farehouse.plans.learning import predictions
from farehouse.plans.learning.anomalies import score_trip_anomalies
from farehouse.plans.learning.tariff import fit_fare_model
from farehouse.plans.learning.zone_demand import (
    cluster_zone_profiles,
    forecast_zone_demand,
)
from tests.support import at, read_input_rows, collect_sorted, run_sql, trip

JULY = at("2020-07-01")


@pytest.fixture(scope="module")
def trips(odd_dir):
    trips_pdf = run_sql(build_query("screened_trips"), odd_dir).to_pandas()
    return trips_pdf.astype(
        dict.fromkeys(["fare_amount", "tip_amount", "trip_distance"], float)
    )


def test_fare_model_is_null_when_rank_deficient(spark, make_data):
    collinear_trips = [
        trip(minutes=n + 1, trip_distance=0.1 * n, fare_amount=n + 2)
        for n in range(1, 9)
    ]
    fare_models_df = fit_fare_model(
        spark, make_data(yellow_history=collinear_trips, green_history=[trip()])
    )
    assert collect_sorted(fare_models_df) == [
        ("Green", 1, *[None] * 4),
        ("Yellow", 8, *[None] * 4),
    ]


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_trip_duration,
        predictions.predict_generous_tip,
        predictions.impute_payment_type,
    ],
)
def test_predicts_with_one_training_row_and_returns_null_with_none(
    spark, make_data, job
):
    holdout_trip = trip("2020-08-05 08:00:00")
    (untrained_row,) = job(spark, make_data(yellow_history=[holdout_trip])).collect()
    (trained_row,) = job(
        spark, make_data(yellow_history=[holdout_trip, trip()])
    ).collect()
    assert untrained_row[-1] is None
    assert 0 <= trained_row[-1] <= 601


def test_forecast_does_not_leak_future_data(spark, sample_dir, make_data):
    history, zones = (
        read_input_rows(sample_dir, name) for name in ("yellow_history", "zone_lookup")
    )
    history_through_july = [
        row for row in history if (row["pickup_datetime"] or JULY) < at("2020-08-01")
    ]
    data_dirs = sample_dir, make_data(
        yellow_history=history_through_july, zone_lookup=zones
    )
    with_future, without_future = (
        collect_sorted(forecast_zone_demand(spark, d).drop("actual_trips"))
        for d in data_dirs
    )
    assert with_future == without_future


@pytest.mark.parametrize(("hours", "clusters"), [((8, 8, 8), 1), ((8, 8, 9), 2)])
def test_cluster_count_is_capped_by_distinct_profiles(
    spark, make_data, hours, clusters
):
    history = [
        trip(f"2020-01-05 0{hour}:00:00", pickup_location_id=location_id)
        for location_id, hour in zip(("4", "56", "57"), hours)
    ]
    rows = cluster_zone_profiles(
        spark, make_data(yellow_history=history * 24)
    ).collect()
    assert {(row.cluster, row.distance) for row in rows} == {
        (n, 0.0) for n in range(clusters)
    }


def test_injected_anomalies_score_highest(spark, make_data):
    rng = random.Random(6)

    def make_trip(
        row_id="usual",
        fare_factor=1.0,
        distance_factor=1.0,
        duration_factor=1.0,
        **overrides,
    ):
        jitter = rng.uniform(0.85, 1.15)
        return trip(
            minutes=15 * jitter * duration_factor,
            unique_row_id=row_id,
            trip_distance=3 * jitter * distance_factor,
            fare_amount=(3 + 9 * jitter) * fare_factor,
            **overrides,
        )

    history = [make_trip() for _ in range(400)]
    history += [
        make_trip("overcharged", fare_factor=3),
        make_trip("stuck", duration_factor=9),
        make_trip("no miles", distance_factor=0),
    ]
    history += [make_trip("at night", pickup="2020-01-05 03:00:00")]
    data_dir = make_data(
        yellow_history=history, green_history=[make_trip("no time", pickup=None)]
    )
    scores = score_trip_anomalies(spark, data_dir).toPandas().set_index("unique_row_id")

    assert len(scores) == len(history) + 1
    assert set(scores.index[scores.anomaly_score > 4]) == {
        "overcharged",
        "stuck",
        "no miles",
    }
    assert scores.main_cause["stuck"] == "duration"
    assert scores.fare_z["overcharged"] > 4 and scores.distance_z["no miles"] < -4
    assert list(scores.compared_with[["stuck", "at night"]]) == ["route_hour", "route"]
    assert scores.anomaly_score.notna().all()
