"""Helpers for building small test inputs and comparing tables."""

import csv
import datetime
import gzip
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from farehouse import schemas
from farehouse.definitions import build_query
from farehouse.feeds import FEEDS, Feed, Month

INPUT_TABLES = {
    **{
        f"{name}_feed": dict.fromkeys(
            ("source_file", *feed.raw_columns), schemas.STRING
        )
        for name, feed in FEEDS.items()
    },
    "green_history": schemas.HISTORY_SCHEMA,
    "yellow_history": schemas.HISTORY_SCHEMA,
    "zone_lookup": schemas.ZONE_LIST_SCHEMA,
    "zone_lookup_revised": {**schemas.ZONE_LIST_SCHEMA, "locationid": "bigint"},
    "cleaned_files": schemas.CLEANED_FILES_SCHEMA,
    "cleaned_lines": schemas.CLEANED_LINES_SCHEMA,
    "feed_archives": schemas.ARCHIVES_SCHEMA,
}

_ARROW_TYPES = {
    schemas.STRING: pa.string(),
    schemas.TIMESTAMP: pa.timestamp("us"),
    schemas.DOUBLE: pa.float64(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
}

# Synthetic zone lookup. Locations 56 and 57 share a zone name.
ZONES = [
    {
        "locationid": "4",
        "borough": "Midtown",
        "zone": "Old Market",
        "service_zone": "Yellow Zone",
    },
    {
        "locationid": "56",
        "borough": "Eastside",
        "zone": "Mill Park",
        "service_zone": "Boro Zone",
    },
    {
        "locationid": "57",
        "borough": "Eastside",
        "zone": "Mill Park",
        "service_zone": "Boro Zone",
    },
    {
        "locationid": "132",
        "borough": "Eastside",
        "zone": "Airfield",
        "service_zone": "Airports",
    },
    {"locationid": "264", "borough": "Unknown", "zone": "NA", "service_zone": "N/A"},
]


def revised_zones(overrides: Mapping[int, Mapping]) -> list[dict]:
    """Return the default zones with integer IDs, applying ``overrides`` by location ID."""
    zones = [zone | {"locationid": int(zone["locationid"])} for zone in ZONES]
    return [{**zone, **overrides.get(zone["locationid"], {})} for zone in zones]


def at(timestamp: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(timestamp)


def trip(
    pickup: str | None = "2020-01-05 08:00:00", minutes: float = 10, **overrides
) -> dict:
    """Build a trip history row with realistic defaults and optional column overrides."""
    start = pickup and at(pickup)
    return {
        "unique_row_id": "row",
        "vendorid": "1",
        "pickup_datetime": start,
        "dropoff_datetime": start and start + datetime.timedelta(minutes=minutes),
        "ratecodeid": "1",
        "pickup_location_id": "4",
        "dropoff_location_id": "56",
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "tip_amount": 0.0,
        "total_amount": 10.0,
        "payment_type": "1",
        **overrides,
    }


def raw_line(
    feed: Feed, month: Month, pickup: str | None = None, **overrides: str | None
) -> dict:
    """Build a raw row for a feed's monthly file. ``overrides`` use trip schema column names."""
    values = {
        "vendorid": "B001" if feed.name == "fhv" else "1",
        "pickup_datetime": pickup or f"{month.year}-{month.month:02d}-05 08:00:00",
        "pickup_location_id": "4",
        "dropoff_location_id": "56",
        "trip_distance": "2",
        "fare_amount": "10",
        "tip_amount": "0",
        "total_amount": "10",
        "payment_type": "1",
        **overrides,
    }
    row = {raw_name: values.get(name) for raw_name, name in feed.trip_names.items()}
    return {"source_file": feed.raw_name(month), **row}


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write rows with the schema of the input table ``name``; missing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_TABLES[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_data(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables. Unless supplied, zone lookups use defaults and the rest are empty."""
    tables = {"zone_lookup": ZONES, "zone_lookup_revised": revised_zones({}), **tables}
    for name in INPUT_TABLES:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_raw_files(output_dir: Path, rows: Sequence[Mapping]) -> str:
    """Write raw rows as gzipped Latin-1 CSV files, one per ``source_file`` value."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in dict.fromkeys(row["source_file"] for row in rows):
        file_rows = [row for row in rows if row["source_file"] == name]
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, list(file_rows[0])[1:], extrasaction="ignore")
        writer.writeheader()
        writer.writerows(file_rows)
        (output_dir / name).write_bytes(
            gzip.compress(buffer.getvalue().encode("latin-1"))
        )
    return str(output_dir)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def reference_rows(name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL query and return its rows."""
    return run_sql(build_query(name), data_dir).to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[Sequence]) -> list:
    """Sort rows with a null-safe key, comparing non-float values before floats."""

    def sort_key(row: Sequence) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [
            f"{value + 0.0:+.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float rounding error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    got, wanted = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert got == wanted, f"{got} != {wanted}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_matches_reference(result_df: DataFrame, name: str, data_dir: str) -> int:
    """Assert that a DataFrame matches the named reference SQL query and return its row count."""
    actual = result_df.toArrow()
    assert_same_table(actual, run_sql(build_query(name), data_dir))
    return actual.num_rows


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
