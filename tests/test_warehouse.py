"""Test the warehouse jobs on datasets small enough to verify by hand."""

import pytest
from pyspark.errors import PySparkException
from farehouse.plans.analytics import dashboard
from farehouse.plans.analytics.dashboard import (
    compute_panels,
    dashboard_from_summary,
    fact_summary,
)
from farehouse.plans.ingest.load import load_all_feeds
from farehouse.plans.warehouse.checks import quality_report
from farehouse.plans.warehouse.fact import read_fact, read_movements, trip_fact
from farehouse.plans.warehouse.staging import stage_green_trips, stage_yellow_trips
from farehouse.plans.warehouse.zones import zone_dimension
from farehouse.storage.tables import Namespace
from tests.support import (
    ZONES,
    at,
    collect_sorted,
    trip,
)

COLUMNS = (
    "unique_row_id",
    "vendorid",
    "pickup_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "payment_type",
)
GREEN_TRIPS = [
    ("g1", "1", at("2020-01-05 08:00:00"), "56", "4", 1, 2, 10, 12, "1"),
    ("g2 loses to g1", "1", at("2020-01-05 08:00:00"), "56", "4", 3, 9, 30, 30, "2"),
    (
        "g3 shares a name",
        "2",
        at("2020-01-31 23:59:59"),
        "57",
        "132",
        None,
        None,
        20.5,
        20.5,
        None,
    ),
    ("g4 has no vendor", None, at("2020-01-06 09:00:00"), "4", "4", 1, 1, 6, 6, "1"),
    (
        "g5 is an old refund",
        "2",
        at("2019-12-31 23:00:00"),
        "4",
        "56",
        2,
        1.5,
        -5,
        -5,
        "6",
    ),
    ("g6 ends unknown", "2", at("2020-02-01 00:00:00"), "4", "264", 1, 1, 7, 7, "1"),
]
YELLOW_TRIPS = [
    ("y1", "1", at("2020-01-05 08:00:00"), "132", "4", 2, 17, 52, 62, "1"),
    ("y2 stays too", "1", at("2020-01-05 08:00:00"), "132", "56", 1, 9, 28, 28, "2"),
    ("y3 is too old", "2", at("2019-12-31 23:59:59"), "4", "4", 1, 1, 5, 5, "1"),
    ("y4 starts nowhere", "2", at("2020-02-10 12:00:00"), None, "4", 1, 1, 8, 8, "1"),
    ("y5 has no total", "2", at("2020-03-08 02:30:00"), "4", "4", 1, 0.5, 4, None, "3"),
]


@pytest.fixture
def data(make_data):
    return make_data(
        green_history=[dict(zip(COLUMNS, row)) for row in GREEN_TRIPS],
        yellow_history=[dict(zip(COLUMNS, row)) for row in YELLOW_TRIPS],
    )


def test_green_dedup_keeps_first_sorted_row_per_raw_vendor_id_and_pickup_time(
    spark, make_data
):
    trips = [
        trip(unique_row_id="a", fare_amount=1.0),
        trip(unique_row_id=None, fare_amount=3.0),
        trip(unique_row_id=None, fare_amount=2.0),
        trip(vendorid="1.0", fare_amount=4.0),
        trip(None, unique_row_id="b", fare_amount=5.0),
        trip(None, unique_row_id="C", fare_amount=6.0),
    ]
    staged_df = stage_green_trips(spark, make_data(green_history=trips))
    assert collect_sorted(staged_df, "vendorid", "fare_amount") == [
        (1, 2),
        (1, 4),
        (1, 6),
    ]


def test_movements_match_fact_table(spark, odd_dir):
    movements_df = read_movements(spark, odd_dir)
    assert collect_sorted(movements_df) == collect_sorted(
        read_fact(spark, odd_dir), *movements_df.columns
    )


def test_filtered_out_rows_do_not_raise_cast_errors(spark, make_data):
    data_dir = make_data(
        yellow_history=[trip(), trip("2019-05-05 08:00:00", ratecodeid="night")]
    )
    assert len(stage_yellow_trips(spark, data_dir).collect()) == 1
    with pytest.raises(PySparkException, match="night"):
        stage_yellow_trips(spark, data_dir, year=2019).collect()


def test_zone_dimension_reads_csv_lookup(spark, tmp_path, namespace):
    header = '"Zone","LocationID","Borough","service_zone"'
    lines = [header, '"Café, Old", 7 ,NA,Boro Boro', ",8,,N/A"]
    (tmp_path / "zone_lookup.csv").write_text("\n".join(lines), encoding="utf-8-sig")
    zone_dimension(spark, str(tmp_path), namespace)
    assert collect_sorted(namespace.read("zone_dimension")) == [
        (7, "NA", "Café, Old", "Green Green"),
        (8, None, None, "N/A"),
    ]


@pytest.mark.parametrize("job", [zone_dimension, trip_fact])
@pytest.mark.parametrize(
    ("location", "complaint"), [("04", "twice"), ("4.5", "whole number")]
)
def test_job_fails_on_invalid_zone_lookup(spark, make_data, job, location, complaint):
    zones = [*ZONES, {"locationid": location, "borough": "Midtown"}]
    with pytest.raises(Exception, match=complaint):
        job(spark, make_data(zone_lookup=zones, yellow_history=[trip()]))


def test_panels_compute_weighted_averages_from_summary(spark, make_data, namespace):
    fares = [(10.0, "1"), (20.0, "2"), (30.0, "2"), (None, "2")]
    trips = [trip(fare_amount=fare, payment_type=code) for fare, code in fares]
    panels_df = dashboard_from_summary(
        spark, make_data(yellow_history=trips), namespace
    )
    assert all("/dev/fact_summary/" in file for file in panels_df.inputFiles())
    assert collect_sorted(
        panels_df.filter("panel = 'kpi'"), "total_trips", "avg_fare"
    ) == [(4, 20.0)]

    fact_summary(spark, make_data(yellow_history=trips[:1]), namespace)
    assert set(
        collect_sorted(compute_panels(namespace.read("fact_summary")), "avg_fare")
    ) == {(10.0,)}


def test_dashboard_skips_fact_read_when_summary_is_fresh(
    spark, make_data, namespace, monkeypatch
):
    def request_kpis():
        reopened_namespace = Namespace(
            spark.newSession(), "dev", namespace.folder.parent
        )
        kpi_df = dashboard.request_dashboard(reopened_namespace).filter("panel = 'kpi'")
        return collect_sorted(kpi_df, "summary_refreshed", "total_trips")

    data_dir = make_data(yellow_history=[trip()] * 2)
    other_namespace = namespace.beside("elsewhere")
    dashboard_from_summary(spark, data_dir, other_namespace)
    trip_fact(spark, make_data(yellow_history=[trip()]), namespace)
    assert request_kpis() == [(True, 1)]
    trip_fact(spark, data_dir, namespace)
    assert request_kpis() == [(True, 2)]

    monkeypatch.delattr(dashboard, "read_fact")
    assert request_kpis() == [(False, 2)]
    assert dashboard_from_summary(spark, namespace.folder.path).count() == 4
    assert dashboard_from_summary(spark, data_dir, other_namespace).count() == 4
