"""Test that streaming results match batch results across micro-batch splits and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farehouse.feeds import FHV, GREEN, YELLOW, Month
from farehouse.plans.ingest.history import HistoryTable
from farehouse.storage.tables import AppendTable
from farehouse.streaming import sinks
from farehouse.streaming.dashboards import (
    stream_borough_demand_windows,
    stream_zone_revenue,
)
from farehouse.streaming.loading import stream_dedup_green_trips, stream_load_history
from farehouse.streaming.quality import stream_feed_quality
from farehouse.streaming.sessions import stream_base_sessions
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    at,
    reference_rows,
    read_input_rows,
    raw_line,
    collect_sorted,
    write_raw_files,
    write_table,
)


def fail_after(monkeypatch, method_name):
    """Patch an AppendTable method to fail after the write but before the stream commits it."""
    original_method = getattr(AppendTable, method_name)

    def write_then_fail(table, *args):
        original_method(table, *args)
        raise InterruptedError

    monkeypatch.setattr(AppendTable, method_name, write_then_fail)


@pytest.fixture
def run_in_pieces(spark, odd_dir, tmp_path, namespace, monkeypatch):
    """Return a runner that feeds a job three random batches, crashing after the second write."""
    monkeypatch.setattr(sinks, "LOADS_BEFORE_FOLDING", 2)
    input_dir = tmp_path / "arriving"
    write_table(
        input_dir / "zone_lookup.parquet",
        "zone_lookup",
        read_input_rows(odd_dir, "zone_lookup"),
    )

    def run(job, *table_names):
        tables = {name: read_input_rows(odd_dir, name) for name in table_names}
        for rows in tables.values():
            random.Random(1).shuffle(rows)

        def run_batch(index):
            for name, rows in tables.items():
                write_table(
                    input_dir / f"{name}.parquet" / f"{index}.parquet",
                    name,
                    rows[index::3],
                )
            return job(spark, str(input_dir), namespace, files_per_batch=1)

        run_batch(0)
        with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
            fail_after(patcher, "append")
            run_batch(1)
        return run_batch(2)

    return run


def test_base_sessions_match_reference_after_restart(run_in_pieces, odd_dir, namespace):
    run_in_pieces(stream_base_sessions, "fhv_feed")
    assert_matches_reference(
        namespace.read("base_sessions"), "stream_base_sessions", odd_dir
    )


def test_deduplicates_green_trips_across_batches(run_in_pieces, odd_dir):
    result_df = run_in_pieces(stream_dedup_green_trips, "green_feed")
    expected_keys = [
        tuple(row.values())[:3]
        for row in reference_rows("stream_dedup_green_trips", odd_dir)
    ]
    assert_same_rows(collect_sorted(result_df, *result_df.columns[:3]), expected_keys)
    trips_df = result_df.drop("tripid")
    cleaned_rows = reference_rows("extract_green_feed", odd_dir)
    assert set(collect_sorted(trips_df)) <= {
        tuple(map(row.get, trips_df.columns)) for row in cleaned_rows
    }


def test_late_arriving_pickup_merges_two_sessions(spark, tmp_path, namespace):
    def run_batch(*times):
        lines = [
            raw_line(FHV, Month(2019, 1), f"2019-01-05 {time}:00") for time in times
        ]
        write_table(
            tmp_path / "fhv_feed.parquet" / f"{len(times)}.parquet", "fhv_feed", lines
        )
        return collect_sorted(stream_base_sessions(spark, str(tmp_path), namespace))

    assert len(run_batch("08:00", "09:00", "09:31")) == 3
    assert run_batch("08:30", "07:50") == [
        ("B001", at("2019-01-05 07:50"), at("2019-01-05 09:00"), 4),
        ("B001", at("2019-01-05 09:31"), at("2019-01-05 09:31"), 1),
    ]


def test_duplicate_file_in_same_batch_is_loaded_once(spark, make_data, tmp_path):
    lines = [raw_line(YELLOW, Month(2020, 1))] * 2
    for subfolder in ("first", "second"):
        write_raw_files(tmp_path / subfolder, lines)
    assert stream_load_history(spark, make_data(), str(tmp_path)).count() == 2


def test_stream_fails_on_reordered_columns(spark, make_data, tmp_path, namespace):
    source_file, *fields = raw_line(YELLOW, Month(2020, 1)).items()
    input_dir = write_raw_files(
        tmp_path / "inbox", [dict([source_file, *reversed(fields)])]
    )
    with pytest.raises(StreamingQueryException, match="header"):
        stream_load_history(spark, make_data(), input_dir, namespace)
    assert HistoryTable(namespace, YELLOW).trips().isEmpty()


@pytest.mark.parametrize(
    ("job", "feed"), [(stream_dedup_green_trips, GREEN), (stream_base_sessions, FHV)]
)
def test_single_day_batch_prunes_other_month_partitions(
    spark, tmp_path, namespace, job, feed
):
    def run_batch(*days):
        lines = [raw_line(feed, Month(2019, 6), f"2019-{day} 08:00:00") for day in days]
        name = f"{feed.name}_feed"
        write_table(tmp_path / f"{name}.parquet" / f"{len(days)}.parquet", name, lines)
        return job(spark, str(tmp_path), namespace)

    run_batch("01-05", "02-05", "03-05")
    files = Path(tmp_path, "warehouse").rglob("*.parquet")
    other_month_files = {
        file: file.read_bytes()
        for file in files
        if f"={2019 * 12 + 2}" not in str(file)
    }
    assert len(other_month_files) == 2
    # Corrupt the other months' files so that the batch fails if it reads them.
    for file, content in other_month_files.items():
        file.write_bytes(bytes(len(content)))
    result_df = run_batch("02-05")
    for file, content in other_month_files.items():
        file.write_bytes(content)
    assert result_df.count() == 3
