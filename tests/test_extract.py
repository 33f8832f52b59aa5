"""Tests for reading and cleaning raw files. All file contents are synthetic."""

import csv
import gzip

import pytest

from farehouse.feeds import FEEDS, FHV, GREEN, Month, feed_named
from farehouse.plans.ingest.extract import clean_trips, extract_feed, extract_fhv_feed
from farehouse.sources.deliveries import read_deliveries
from tests.support import (
    assert_matches_reference,
    read_input_rows,
    raw_line,
    collect_sorted,
    write_data,
    write_raw_files,
)

JANUARY, FEBRUARY = Month(2019, 1), Month(2019, 2)


def write_gzip_file(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(text.encode("latin-1")))


def read_output_rows(output_dir):
    parts = (
        part.read_text(encoding="utf-8").splitlines()
        for part in output_dir.glob("*.csv")
    )
    return [row for lines in parts for row in csv.DictReader(lines)]


@pytest.mark.parametrize("name", FEEDS)
def test_extract_from_gzip_matches_reference(spark, sample_dir, tmp_path, name):
    input_dir = write_raw_files(tmp_path, read_input_rows(sample_dir, f"{name}_feed"))
    assert_matches_reference(
        extract_feed(spark, input_dir, FEEDS[name]), f"extract_{name}_feed", sample_dir
    )


def test_columns_resolve_by_name_across_header_layouts(spark, tmp_path):
    write_gzip_file(
        tmp_path / GREEN.raw_name(JANUARY),
        "Fare_Amount,a.b,VendorID,VENDORID\r\n5,x,é,9\r\n",
    )
    write_gzip_file(
        tmp_path / GREEN.raw_name(FEBRUARY),
        'vendorid,fare_amount,extra\n" a,""b""\nc",6\n',
    )
    write_gzip_file(tmp_path / GREEN.raw_name(Month(2019, 3)), "vendorid\n")
    write_gzip_file(tmp_path / GREEN.raw_name(Month(2019, 4)), "")
    raw_df = read_deliveries(spark, str(tmp_path), GREEN)
    assert raw_df.columns == ["source_file", *GREEN.raw_columns]
    assert collect_sorted(
        raw_df, "source_file", "vendorid", "fare_amount", "extra"
    ) == [
        (GREEN.raw_name(JANUARY), "é", "5", None),
        (GREEN.raw_name(FEBRUARY), ' a,"b"\nc', "6", None),
    ]


def test_strict_extract_checks_only_required_columns(spark, tmp_path):
    write_gzip_file(
        tmp_path / FHV.raw_name(JANUARY), ",".join(FHV.required_columns) + "\nB001\n"
    )
    assert extract_fhv_feed(spark, str(tmp_path), strict=True).count() == 1
    write_gzip_file(tmp_path / FHV.raw_name(FEBRUARY), ",".join(FHV.raw_columns[1:]))
    with pytest.raises(ValueError, match="lacks the columns dispatching_base_num"):
        extract_fhv_feed(spark, str(tmp_path), strict=True)


def test_multipart_month_requires_matching_headers(spark, tmp_path):
    month_dir = tmp_path / GREEN.raw_name(JANUARY)
    write_gzip_file(month_dir / "a.csv.gz", "vendorid,extra\n1,5\n")
    write_gzip_file(month_dir / "b.csv.gz", "VendorID,extra\n2,6\n")
    raw_df = read_deliveries(spark, str(tmp_path), GREEN)
    assert collect_sorted(raw_df, "source_file", "vendorid") == [
        (month_dir.name, "1"),
        (month_dir.name, "2"),
    ]

    write_gzip_file(month_dir / "c.csv.gz", "extra,vendorid\n7,3\n")
    with pytest.raises(Exception, match="header"):
        read_deliveries(spark, str(tmp_path), GREEN)


def test_files_are_selected_by_feed_and_month(spark, tmp_path):
    write_raw_files(tmp_path, [raw_line(GREEN, JANUARY), raw_line(FHV, JANUARY)])
    (tmp_path / GREEN.raw_name(FEBRUARY)).write_text("no gzip, and never opened")
    raw_df = read_deliveries(spark, str(tmp_path), GREEN, [JANUARY])
    assert collect_sorted(raw_df, "source_file") == [(GREEN.raw_name(JANUARY),)]


def test_raw_file_takes_precedence_over_feed_table_rows(spark, tmp_path):
    lines = [
        raw_line(FHV, JANUARY, vendorid="old"),
        raw_line(FHV, FEBRUARY, vendorid="kept"),
    ]
    write_data(tmp_path, fhv_feed=lines)
    input_dir = write_raw_files(tmp_path, [raw_line(FHV, JANUARY, vendorid="new")])
    assert collect_sorted(
        clean_trips(read_deliveries(spark, input_dir, FHV), FHV), "vendorid"
    ) == [
        ("kept",),
        ("new",),
    ]


def test_cleaning_adds_missing_columns_and_drops_undeclared_columns(spark):
    cleaned_df = clean_trips(
        spark.sql("SELECT 'f' AS source_file, '.5' AS Extra, 'x' AS shift"), GREEN
    )
    assert cleaned_df.columns == ["source_file", *GREEN.trip_names.values()]
    assert collect_sorted(cleaned_df, "extra", "ehail_fee") == [(0.5, None)]


def test_rerun_overwrites_only_months_in_its_input(spark, make_data, tmp_path):
    def extract(*lines):
        extract_fhv_feed(spark, make_data(fhv_feed=lines), str(tmp_path))

    special_text = ' Café "Nord", Inc. '
    extract(raw_line(FHV, JANUARY), raw_line(FHV, FEBRUARY), raw_line(FHV, FEBRUARY))
    extract(raw_line(FHV, FEBRUARY, store_and_fwd_flag=special_text))
    assert sorted(path.name for path in tmp_path.glob("fhv*")) == [
        "fhv_2019_1",
        "fhv_2019_2",
    ]
    assert len(read_output_rows(tmp_path / "fhv_2019_1")) == 1
    assert read_output_rows(tmp_path / "fhv_2019_2") == [
        {
            "vendorid": "B001",
            "pickup_datetime": "2019-02-05 08:00:00",
            "dropoff_datetime": "",
            "pickup_location_id": "4",
            "dropoff_location_id": "56",
            "trip_type": "",
            "store_and_fwd_flag": special_text,
        }
    ]


def test_invalid_feed_month_or_directory_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown feed"):
        feed_named("purple")
    with pytest.raises(ValueError, match="1 to 12"):
        GREEN.calendar(months=[13])
    with pytest.raises(FileNotFoundError):
        read_deliveries(spark, str(tmp_path / "mistyped"), GREEN)
