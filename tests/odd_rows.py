"""Sample tables extended with edge cases. All added rows, including malformed text, are synthetic."""

import random
from pathlib import Path

from farehouse.feeds import FHV, GREEN, YELLOW, Month
from tests.support import INPUT_TABLES, at, read_input_rows, raw_line, trip, write_data

NAN = float("nan")

EDGE_CASE_TRIPS = [
    # Fractional seconds, daylight saving transitions, and day and year boundaries.
    trip("2020-05-05 10:00:00.120000", unique_row_id="fraction"),
    trip("2020-03-08 01:55:00", minutes=70, unique_row_id="over the gap"),
    trip("2020-03-08 02:30:00", unique_row_id="in the gap"),
    trip("2020-11-01 01:30:00", minutes=45, unique_row_id="repeated hour"),
    trip("2020-10-09 23:50:00", unique_row_id="ends at midnight"),
    trip("2020-12-31 23:59:59.999999", minutes=360, unique_row_id="last moment"),
    trip("1969-12-31 23:59:30", unique_row_id="before 1970"),
    trip("1970-01-01 00:00:20", unique_row_id="after 1970"),
    # Unusual but valid numeric values.
    trip("2020-04-01 09:00:00", fare_amount=NAN, total_amount=NAN, trip_distance=NAN),
    trip(
        "2020-04-01 09:10:00", fare_amount=0.1 + 0.2, total_amount=1.0000005, extra=-0.0
    ),
    trip(
        "2020-04-01 09:20:00",
        vendorid=" 2 ",
        payment_type="1.9",
        pickup_location_id="4e0",
    ),
    trip(
        "2020-04-01 09:30:00",
        minutes=3,
        trip_distance=4.0,
        unique_row_id="at the speed limit",
    ),
    # More refunds than charges, all with a null dropoff time.
    *[trip("2020-06-01 12:00:00", dropoff_datetime=None, unique_row_id="charge")] * 2,
    *[
        trip(
            "2020-06-01 12:00:00",
            dropoff_datetime=None,
            fare_amount=-10.0,
            total_amount=total,
        )
        for total in (-10.0, -10.0, -12.0, None)
    ],
    # A chain of near-duplicates across a month boundary, plus one just outside the tolerance.
    *[
        trip(pickup, unique_row_id=pickup, dropoff_datetime=at(dropoff))
        for pickup, dropoff in [
            ("2020-06-30 23:58:30", "2020-07-01 00:10:00"),
            ("2020-06-30 23:59:30", "2020-07-01 00:09:00"),
            ("2020-07-01 00:00:30", "2020-07-01 00:10:00"),
            ("2020-07-01 00:01:31", "2020-07-01 00:10:00"),
        ]
    ],
    {},
    {"vendorid": "1"},
]

EDGE_CASE_LINES = {
    "green_feed": [
        raw_line(GREEN, Month(2020, 3), "2020-03-08 02:30:00", fare_amount="1e7"),
        raw_line(GREEN, Month(2020, 3), "2020-03-09 02:30:00\n", fare_amount="1e999"),
        raw_line(
            GREEN, Month(2020, 3), "0000-03-09 02:30:00", trip_distance="-0.0000004"
        ),
        # A rejected file, followed by a file that redelivers its valid trip.
        raw_line(GREEN, Month(2020, 4)),
        raw_line(GREEN, Month(2020, 4), "2020-04-06 08:00:00", payment_type="card"),
        raw_line(GREEN, Month(2020, 5), "2020-04-05 08:00:00"),
        raw_line(GREEN, Month(2020, 5))
        | {"source_file": "green_tripdata_2020-13.csv.gz"},
    ],
    "yellow_feed": [
        raw_line(YELLOW, Month(2020, 3), "1969-12-31 23:50:00", payment_type="2.50"),
        raw_line(
            YELLOW, Month(2021, 2), pickup_location_id="north", payment_type="cash"
        ),
        raw_line(YELLOW, Month(2020, 3))
        | {"source_file": "green_tripdata_2020-03.csv.gz"},
    ],
    "fhv_feed": [
        raw_line(FHV, Month(2019, 3), "2019-03-10 01:45:00", vendorid=" z9 "),
        raw_line(FHV, Month(2019, 3), "2019-03-10 02:15:00", vendorid="Z9"),
        raw_line(
            FHV,
            Month(2019, 3),
            "2019-03-10 02:45:01",
            vendorid="Z9",
            store_and_fwd_flag="y8",
        ),
        raw_line(FHV, Month(2019, 3), vendorid="Z9\n")
        | {"source_file": "notes/../read me.txt"},
    ],
}


def write_edge_case_data(sample_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)

    def inject_nulls_and_duplicates(rows: list[dict]) -> list[dict]:
        rows_with_nulls = [
            {
                name: value
                for name, value in row.items()
                if name == "source_file" or should_keep_value()
            }
            for row in rng.sample(rows, 150)
        ]
        combined_rows = rows + rows_with_nulls + rng.sample(rows, 100)
        return rng.sample(combined_rows, len(combined_rows))

    def should_keep_value() -> bool:
        return rng.random() > 0.2

    tables = {name: read_input_rows(sample_dir, name) for name in INPUT_TABLES}
    edge_cases = {
        "green_history": EDGE_CASE_TRIPS,
        "yellow_history": EDGE_CASE_TRIPS,
        **EDGE_CASE_LINES,
    }
    for name, rows in edge_cases.items():
        tables[name] = inject_nulls_and_duplicates(tables[name]) + rows
    return write_data(output_dir, **tables)
