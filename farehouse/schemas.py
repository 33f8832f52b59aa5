"""Schemas of the tables that jobs read and write."""

from collections.abc import Mapping

STRING = "string"
TIMESTAMP = "timestamp_ntz"
DOUBLE = "double"

# A cleaned trip from any feed. Timestamps are wall-clock times and distances are in miles.
TRIP_SCHEMA = {
    "vendorid": STRING,
    "pickup_datetime": TIMESTAMP,
    "dropoff_datetime": TIMESTAMP,
    "store_and_fwd_flag": STRING,
    "ratecodeid": STRING,
    "pickup_location_id": STRING,
    "dropoff_location_id": STRING,
    "passenger_count": DOUBLE,
    "trip_distance": DOUBLE,
    "fare_amount": DOUBLE,
    "extra": DOUBLE,
    "mta_tax": DOUBLE,
    "tip_amount": DOUBLE,
    "tolls_amount": DOUBLE,
    "ehail_fee": DOUBLE,
    "improvement_surcharge": DOUBLE,
    "total_amount": DOUBLE,
    "payment_type": STRING,
    "trip_type": STRING,
    "congestion_surcharge": DOUBLE,
}

# A history table row: the fingerprint, the source batch label and the trip columns.
HISTORY_SCHEMA = {"unique_row_id": STRING, "filename": STRING, **TRIP_SCHEMA}

# Codes that are stored as strings but must be numeric to be loaded.
NUMERIC_CODES = ("payment_type", "trip_type")
LANDING_SCHEMA = {**HISTORY_SCHEMA, **dict.fromkeys(NUMERIC_CODES, DOUBLE)}

# The natural key of a trip, in the order used to compute its fingerprint.
FINGERPRINT_COLUMNS = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
    "trip_distance",
)

ZONE_LIST_SCHEMA = {
    "locationid": STRING,
    "borough": STRING,
    "zone": STRING,
    "service_zone": STRING,
}
CLEANED_FILES_SCHEMA = {"file_name": STRING, "header_text": STRING}
CLEANED_LINES_SCHEMA = {"line_id": "bigint", "file_name": STRING, "line_text": STRING}
ARCHIVES_SCHEMA = {
    "delivery_id": "bigint",
    "source_file": STRING,
    "file_bytes": "binary",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
