"""Definitions of the three trip feeds: columns, file naming and the months to load."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

# Maps lowercase raw headers to their names in the cleaned trip schema. For-hire trips are not
# metered, so their base numbers and shared-ride flag reuse three of the taxi columns.
TRIP_COLUMN_MAPPING = {
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    "dispatching_base_num": "vendorid",
    "sr_flag": "trip_type",
    "affiliated_base_number": "store_and_fwd_flag",
}

# Declared columns that a valid source file may omit.
OPTIONAL_COLUMNS = frozenset(
    {"ehail_fee", "trip_type", "congestion_surcharge", "sr_flag"}
)

ALL_MONTHS = tuple(range(1, 13))


class Month(NamedTuple):
    """The calendar month in a source file's name."""

    year: int
    month: int

    @property
    def period(self) -> int:
        """The month as a sortable YYYYMM integer, such as 202008."""
        return self.year * 100 + self.month


@dataclass(frozen=True)
class Feed:
    """A source of monthly trip files."""

    name: str
    years: tuple[int, ...]
    raw_columns: tuple[str, ...]

    @property
    def trip_names(self) -> dict[str, str]:
        """Mapping from raw to cleaned column names, in declared order."""
        return {raw: TRIP_COLUMN_MAPPING.get(raw, raw) for raw in self.raw_columns}

    @property
    def required_columns(self) -> list[str]:
        return [name for name in self.raw_columns if name not in OPTIONAL_COLUMNS]

    @property
    def optional_columns(self) -> list[str]:
        return [name for name in self.raw_columns if name in OPTIONAL_COLUMNS]

    @property
    def raw_pattern(self) -> str:
        """Regex matching this feed's raw file names, with capture groups for year and month."""
        return f"{self.name}_tripdata_([0-9]{{4}})-(0[1-9]|1[0-2])[.]csv[.]gz"

    def raw_names_of(self, trip_columns: Collection[str]) -> list[str]:
        """Return the raw columns that map to any of the given trip columns."""
        return [raw for raw, name in self.trip_names.items() if name in trip_columns]

    def raw_name(self, month: Month) -> str:
        """Return the raw file name for a month."""
        return f"{self.name}_tripdata_{month.year:04d}-{month.month:02d}.csv.gz"

    def month_of(self, file_name: str) -> Month:
        """Parse the month from a raw file name. Inverse of :meth:`raw_name`."""
        return Month(*map(int, re.fullmatch(self.raw_pattern, file_name).groups()))

    def calendar(
        self, years: Iterable[int] | None = None, months: Iterable[int] = ALL_MONTHS
    ) -> list[Month]:
        """Return the selected months, oldest first. Defaults to the feed's configured years."""
        months = set(months)
        if not months <= set(ALL_MONTHS):
            raise ValueError(f"months run from 1 to 12, got {sorted(months)}")
        years = set(self.years if years is None else years)
        return sorted(Month(year, month) for year in years for month in months)


GREEN = Feed(
    name="green",
    years=(2019, 2020),
    raw_columns=(
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "store_and_fwd_flag",
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    ),
)

YELLOW = Feed(
    name="yellow",
    years=(2020,),
    raw_columns=(
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "store_and_fwd_flag",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
    ),
)

FHV = Feed(
    name="fhv",
    years=(2019,),
    raw_columns=(
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "sr_flag",
        "affiliated_base_number",
    ),
)

FEEDS = {feed.name: feed for feed in (GREEN, YELLOW, FHV)}


def feed_named(name: str) -> Feed:
    """Look up a feed by name, raising ``ValueError`` if it is unknown."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}; the feeds are {', '.join(FEEDS)}")
    return FEEDS[name]
