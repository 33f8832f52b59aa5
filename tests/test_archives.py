"""Test archive ingestion against a pure Python reference implementation."""

import csv
import gzip
import re
import zlib

import pytest

from farehouse.feeds import FEEDS, OPTIONAL_COLUMNS
from farehouse.functions.cells import MISSING_TOKENS
from farehouse.plans.ingest.archives import clean_archives, extract_feed_archives
from farehouse.plans.quality.deliveries import audit_archive_layouts, audit_layouts
from farehouse.schemas import TRIP_SCHEMA
from farehouse.sources.archives import read_archives, unpack_archives
from farehouse.storage.tables import Table
from tests.by_hand import parse_cell
from tests.support import assert_same_rows, read_input_rows, collect_sorted, write_data

VALID_ARCHIVE = gzip.compress(b"VendorID,extra\n1,2\n")

# Synthetic archives, several of them intentionally corrupted.
EDGE_CASE_FILES = [
    (
        "green_a",
        gzip.compress(
            b'extra,"Shift, Code",EXTRA,\r\n\r\n1,"a,b",2,\r\n3\n \n\xe9\r\x85,4'
        ),
    ),
    ("green_b", gzip.compress(b"")),
    ("green_c", VALID_ARCHIVE + gzip.compress(b"3,4\n")),
    ("fhv", gzip.compress(b'Affiliated_base_number,extra\n"open, end\nnext,1\n')),
    ("yellow_a", b""),
    ("yellow_b", VALID_ARCHIVE[:-1]),
    ("yellow_c", VALID_ARCHIVE[:-8] + bytes(4) + VALID_ARCHIVE[-4:]),
    ("yellow_d", VALID_ARCHIVE + b"trailing text"),
    ("Green_a", VALID_ARCHIVE),
    ("purple_a", b"no gzip"),
]


@pytest.fixture(scope="module")
def archives(sample_dir):
    edge_case_rows = [
        {"delivery_id": -index, "source_file": name, "file_bytes": content}
        for index, (name, content) in enumerate(EDGE_CASE_FILES, 1)
    ]
    return read_input_rows(sample_dir, "feed_archives") + edge_case_rows


@pytest.fixture(scope="module")
def archive_dir(archives, tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("archives"), feed_archives=archives)


def reference_unpack(archive):
    """Return ``(rejection_reason, feed, columns, rows)``; the reason is None if accepted."""
    feed = FEEDS.get(archive["source_file"].split("_")[0])
    if feed is None:
        return "unknown_feed", None, None, []
    try:
        text = gzip.decompress(archive["file_bytes"] or b"?").decode("latin-1")
    except (OSError, EOFError, zlib.error):
        return "damaged", None, None, []
    header, *lines = re.split("\r?\n", text)

    def parse_csv_line(line):
        row = next(csv.reader([line.replace("\r", "\0")]))
        return [cell.replace("\0", "\r") for cell in row]

    return (
        None,
        feed,
        parse_csv_line(header.lower()),
        [parse_csv_line(line) for line in lines if line],
    )


def reference_trips(archives):
    for archive in archives:
        _, feed, columns, rows = reference_unpack(archive)
        for row in rows:
            raw_record = dict(reversed(list(zip(columns, row))))
            cells = {
                name: raw_record.get(raw_name)
                for raw_name, name in feed.trip_names.items()
            }
            values = (
                (
                    None
                    if cells.get(name) in MISSING_TOKENS
                    else parse_cell(cells.get(name), dtype)
                )
                for name, dtype in TRIP_SCHEMA.items()
            )
            yield archive["delivery_id"], feed.name, *values


def audit_by_hand(archive):
    rejection_reason, feed, columns, rows = reference_unpack(archive)
    delivery = archive["delivery_id"], archive["source_file"]
    if rejection_reason:
        return *delivery, rejection_reason, *[None] * 5
    missing = set(feed.raw_columns) - set(columns)
    unexpected = set(columns) - set(feed.raw_columns)
    schema_diffs = missing - OPTIONAL_COLUMNS, missing & OPTIONAL_COLUMNS, unexpected
    status = (
        "incomplete" if schema_diffs[0] else "drifted" if any(schema_diffs) else "ok"
    )
    num_ragged_rows = sum(len(row) != len(columns) for row in rows)
    return (
        *delivery,
        status,
        *(",".join(sorted(diff)) for diff in schema_diffs),
        len(rows),
        num_ragged_rows,
    )


def test_partitions_trips_by_feed_and_reports_rejected_archives(
    spark, archives, archive_dir, namespace
):
    trips_df = extract_feed_archives(spark, archive_dir, namespace)
    assert_same_rows(collect_sorted(trips_df), reference_trips(archives))
    expected_rejections = [
        audit[:3] for audit in map(audit_by_hand, archives) if audit[3] is None
    ]
    assert_same_rows(
        collect_sorted(namespace.read("refused_deliveries")), expected_rejections
    )
    partitions = Table(namespace, "archive_trips").version.children()
    assert {partition.name for partition in partitions} == {
        f"feed={name}" for name in FEEDS
    }


def test_layout_audit_matches_reference(spark, archives, archive_dir):
    audit_df = audit_archive_layouts(spark, archive_dir)
    assert_same_rows(collect_sorted(audit_df), map(audit_by_hand, archives))


def test_results_are_independent_of_chunk_size(spark, archives, archive_dir):
    unpacked_df = unpack_archives(read_archives(spark, archive_dir), chunk_bytes=7)
    assert_same_rows(
        collect_sorted(clean_archives(unpacked_df)), reference_trips(archives)
    )
    assert_same_rows(
        collect_sorted(audit_layouts(unpacked_df)), map(audit_by_hand, archives)
    )
