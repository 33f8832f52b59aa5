"""Test the strict load against a pure Python reference implementation."""

import csv
import re

import pytest

from farehouse.feeds import FEEDS, FHV, GREEN, Month
from farehouse.plans.ingest.extract import extract_fhv_feed
from farehouse.plans.ingest.history import HistoryTable
from farehouse.plans.ingest.strict_load import (
    load_cleaned_files,
    quarantine_cleaned_lines,
    raw_files_to_history,
)
from farehouse.schemas import (
    HISTORY_SCHEMA,
    LANDING_SCHEMA,
    DOUBLE,
    NUMERIC_CODES,
    TIMESTAMP,
)
from farehouse.sources.cleaned_files import read_cleaned_files
from tests.by_hand import fingerprint, to_optional_str, parse_cell
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    read_input_rows,
    raw_line,
    collect_sorted,
    write_data,
)

# Synthetic files as (name, header, lines). Most are intentionally malformed.
EDGE_CASE_FILES = [
    (
        "green_2018_1.csv",
        "extra,Tip_Amount,pickup_datetime",
        ["x,y,z", "x,y,", '1,"2', "1,2", "1,,"],
    ),
    (
        "green_2018_2.csv",
        " VendorID , extra,filename",
        ['" N ","",mine', "N,.5,", "N,.5,"],
    ),
    ("green_2018_10.csv", "vendorid,payment_type", ["N,1.0", "9,1.50"]),
    ("green_2018_3.csv", "vendorid,VENDORID", ["1,1"]),
    ("green_2018_4.csv", None, ["1"]),
    ("green_2018_5.csv", "trip_type", ["nan"]),
    ("green_2018_06.csv", "vendorid", ["padded month"]),
    ("purple_2018_6.csv", "vendorid", ["unknown feed"]),
]


@pytest.fixture(scope="module")
def tables(sample_dir):
    table_names = ("cleaned_files", "cleaned_lines", "green_history", "yellow_history")
    tables = {name: read_input_rows(sample_dir, name) for name in table_names}
    edge_case_lines = [
        (name, line) for name, _, lines in EDGE_CASE_FILES for line in lines
    ]
    edge_case_lines.append(("green_2018_7.csv", "a line without a file"))
    tables["cleaned_files"] += [
        {"file_name": name, "header_text": header}
        for name, header, _ in EDGE_CASE_FILES
    ]
    tables["cleaned_lines"] += [
        {"line_id": -index, "file_name": name, "line_text": line}
        for index, (name, line) in enumerate(edge_case_lines, 1)
    ]
    return tables


@pytest.fixture(scope="module")
def cleaned_dir(tables, tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("cleaned"), **tables)


def reference_parse(header, line):
    """Parse a CSV line, returning (None, trip) if valid or ((reason, column), None) if not."""
    columns = [name.strip(" ") for name in (header or "").lower().split(",")]
    if len(set(columns) & set(HISTORY_SCHEMA)) < len(columns):
        return ("bad_header", None), None
    cells = next(csv.reader([line]))
    if line.count('"') % 2 or len(cells) != len(columns):
        return ("bad_width", None), None
    trip = {
        name: parse_cell(cell, LANDING_SCHEMA[name])
        for name, cell in zip(columns, cells)
        if cell
    }
    for data_type, reason in ((TIMESTAMP, "bad_time"), (DOUBLE, "bad_number")):
        for name, value in trip.items():
            if value is None and LANDING_SCHEMA[name] == data_type:
                return (reason, name), None
    return None, trip


def parsed_lines(tables):
    headers = {
        file["file_name"]: file["header_text"] for file in tables["cleaned_files"]
    }
    for line in tables["cleaned_lines"]:
        yield line, *reference_parse(headers.get(line["file_name"]), line["line_text"])


def reference_load(tables):
    lines_by_file = {}
    for line, _, trip in parsed_lines(tables):
        match = re.fullmatch(
            r"(green|yellow|fhv)_(\d{4})_([1-9]\d?)\.csv", line["file_name"]
        )
        if match:
            lines_by_file.setdefault(
                (int(match[2]), int(match[3]), match[1]), []
            ).append((line, trip))
    existing_ids = {
        feed: {row["unique_row_id"] for row in tables.get(f"{feed}_history", [])}
        for feed in FEEDS
    }
    for (_, month, feed), lines in sorted(lines_by_file.items()):
        if any(trip is None for _, trip in lines):
            continue
        for line, trip in lines:
            if fingerprint(trip) not in existing_ids[feed]:
                row = trip | {
                    code: to_optional_str(trip.get(code)) for code in NUMERIC_CODES
                }
                row |= {
                    "unique_row_id": fingerprint(trip),
                    "filename": f"{feed}_{month}data",
                }
                yield line["line_id"], line["file_name"], *map(row.get, HISTORY_SCHEMA)
        existing_ids[feed] |= {fingerprint(trip) for _, trip in lines}


def test_quarantine_is_idempotent(spark, tables, cleaned_dir, namespace):
    expected = [
        (*line.values(), *error) for line, error, _ in parsed_lines(tables) if error
    ]
    for _ in range(2):
        assert_same_rows(
            collect_sorted(quarantine_cleaned_lines(spark, cleaned_dir, namespace)),
            expected,
        )
    assert_same_rows(collect_sorted(namespace.read("quarantined_lines")), expected)


def test_merges_valid_files_and_reports_rejected_files(
    spark, tables, cleaned_dir, namespace
):
    expected = list(reference_load(tables))
    assert_same_rows(
        collect_sorted(load_cleaned_files(spark, cleaned_dir, namespace)), expected
    )
    assert load_cleaned_files(spark, cleaned_dir, namespace).isEmpty()

    for name, feed in FEEDS.items():
        existing_rows = [
            tuple(row.values()) for row in tables.get(f"{name}_history", [])
        ]
        inserted_rows = [row[2:] for row in expected if row[1].startswith(name)]
        assert_same_rows(
            collect_sorted(HistoryTable(namespace, feed).trips()),
            existing_rows + inserted_rows,
        )

    rejected_files = dict(
        collect_sorted(namespace.read("rejected_files"), "file_name", "reason")
    )
    assert set(rejected_files) == {
        line["file_name"] for line, error, _ in parsed_lines(tables) if error
    }
    assert rejected_files["green_2018_3.csv"] == "bad_header"
    assert rejected_files["green_2018_5.csv"] == "bad_number"


def test_maps_csv_columns_by_header(spark, tmp_path, namespace):
    (tmp_path / "fhv_2019_1.csv").write_text(
        'trip_type,VendorID\r\n1.0,"a,""é"""\r\n', "utf-8"
    )
    (tmp_path / "fhv_2019_2.csv").write_text(
        "vendorid,trip_type\nb,\nvendorid,trip_type\n"
    )
    (tmp_path / "fhv_2019_3.csv").write_text("")
    inserted_df = load_cleaned_files(spark, str(tmp_path), namespace)
    assert collect_sorted(inserted_df, "filename", "vendorid", "trip_type") == [
        ("fhv_1data", 'a,"é"', "1")
    ]
    assert collect_sorted(
        namespace.read("rejected_files"), "file_name", "reason", "bad_column"
    ) == [("fhv_2019_2.csv", "bad_number", "trip_type")]


def test_loading_extracted_files_matches_raw_backfill(
    spark, sample_dir, make_data, tmp_path, namespace
):
    lines = [
        line
        for line in read_input_rows(sample_dir, "fhv_feed")
        if "2019" in line["source_file"]
    ]
    extract_fhv_feed(spark, make_data(fhv_feed=lines), str(tmp_path / "cleaned"))
    load_cleaned_files(spark, str(tmp_path / "cleaned"), namespace)
    assert_matches_reference(
        HistoryTable(namespace, FHV).trips(), "backfill_fhv_history", sample_dir
    )


def test_parts_use_own_headers_and_invalid_part_rejects_whole_file(
    spark, tmp_path, namespace
):
    part_files = {
        "yellow_2020_1/a.csv": "fare_amount,tip_amount\n20,2\n",
        "yellow_2020_1/b.csv": "﻿Tip_Amount,fare_amount\r\n3,30\r\n\r\n",
        "yellow_2020_2/a.csv": "fare_amount\n40\n",
        "yellow_2020_2/b.csv": 'vendorid,fare_amount\n"never closed,50\n1,60\n',
        "yellow_2020_3/a.csv": "fare_amount\r70\r",
    }
    for name, content in part_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    inserted_df = load_cleaned_files(spark, str(tmp_path), namespace, ["yellow"])
    assert collect_sorted(inserted_df, "fare_amount", "tip_amount") == [
        (20, 2),
        (30, 3),
    ]
    assert collect_sorted(namespace.read("rejected_files"), "file_name", "reason") == [
        ("yellow_2020_2.csv", "bad_width"),
        ("yellow_2020_3.csv", "bad_header"),
    ]


def test_extracted_values_round_trip_across_input_splits(spark, make_data, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 0}
    )
    flags = [
        "two\nlines",
        'say "Ł€",\r\n\nthen go ',
        "\n",
        "ends in\r",
        "plain",
        "x\n" * 600,
    ]
    lines = [
        raw_line(GREEN, Month(2020, 1), vendorid=str(index), store_and_fwd_flag=flag)
        for index, flag in enumerate(flags)
    ]
    history_df = raw_files_to_history(spark, make_data(green_feed=lines))
    assert [
        flag for _, flag in collect_sorted(history_df, "vendorid", "store_and_fwd_flag")
    ] == flags


def test_multiline_csv_is_distributed_across_partitions(spark, tmp_path, configure):
    # Simulate a large file: many input splits, no broadcast joins and no partition coalescing.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    templates = [
        "{0},plain",
        '{0},"a\n""b""\n\nc"',
        '"{0}\n","two\ncells"',
        '{0},"closed"',
    ]
    records = [templates[index % 4].format(index) for index in range(600)]
    (tmp_path / "fhv_2019_1.csv").write_text(
        "\n".join(["vendorid,store_and_fwd_flag", *records])
    )
    lines_df = read_cleaned_files(spark, str(tmp_path)).lines
    line_texts, partition_ids = zip(
        *collect_sorted(
            lines_df.selectExpr("line_text", "spark_partition_id() AS task")
        )
    )
    assert sorted(line_texts) == sorted(records)
    assert max(map(partition_ids.count, set(partition_ids))) < len(records) / 2


def test_long_multiline_record_loads_only_if_quote_is_closed(
    spark, tmp_path, namespace
):
    flag = "x\n" * 12_000
    (tmp_path / "fhv_2019_1.csv").write_text(
        f'vendorid,store_and_fwd_flag\n1,"{flag}"\n2,N\n'
    )
    # Intentionally malformed: the second record has an unclosed quote.
    (tmp_path / "fhv_2019_2.csv").write_text(f'vendorid\n"3\n3"\n"{flag}')
    inserted_df = load_cleaned_files(spark, str(tmp_path), namespace, ["fhv"])
    assert collect_sorted(inserted_df, "vendorid", "store_and_fwd_flag") == [
        ("1", flag),
        ("2", "N"),
    ]
    assert collect_sorted(
        namespace.read("rejected_files"), "file_name", "reason", "bad_lines"
    ) == [("fhv_2019_2.csv", "bad_width", 1)]
