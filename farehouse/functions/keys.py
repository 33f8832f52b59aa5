"""The two trip hash keys (fingerprint and trip ID) and the canonical strings they hash."""

from farehouse.schemas import FINGERPRINT_COLUMNS, DOUBLE, STRING, TRIP_SCHEMA

# Placeholder for a null component of a trip ID. Existing IDs depend on this exact string.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def format_number_sql(column: str) -> str:
    """Format a double to six decimals with no exponent or trailing zeros: 10, 0.5, 10000000."""
    fixed_point = f"""CASE
        WHEN abs({column}) < 1e31 THEN CAST(CAST({column} AS DECIMAL(38, 6)) AS STRING)
        WHEN {column} IS NOT NULL THEN format_string('%.6f', {column})
    END"""
    return f"TRIM(TRAILING '.' FROM TRIM(TRAILING '0' FROM {fixed_point}))"


def fingerprint_sql() -> str:
    """Build the ``unique_row_id`` of a cleaned trip, used to detect rows that are already loaded.

    Fields are concatenated without a separator, for compatibility with existing history. Locations
    (1, 23) and (12, 3) therefore collide. Correcting a tip does not change the fingerprint.
    """
    parts = (
        (
            format_number_sql(name)
            if TRIP_SCHEMA[name] == DOUBLE
            else f"CAST({name} AS STRING)"
        )
        for name in FINGERPRINT_COLUMNS
    )
    return f"md5(concat_ws('', {', '.join(parts)}))"


def fingerprint_day_sql() -> str:
    """Build a date key, such as 20200831, shared by all trips with the same fingerprint.

    The key is the date of the first timestamp in the hashed string, or 0 if there is none. Only a
    colon in an ID could be mistaken for part of a timestamp and shift that date, so such trips
    get a null key.
    """
    id_columns = ", ".join(
        name for name in FINGERPRINT_COLUMNS if TRIP_SCHEMA[name] == STRING
    )
    ts = "coalesce(pickup_datetime, dropoff_datetime)"
    date_key = f"coalesce(year({ts}) * 10000L + month({ts}) * 100 + day({ts}), 0)"
    return f"IF(contains(concat_ws('', {id_columns}), ':'), NULL, {date_key})"


def trip_id_sql() -> str:
    """Build the ``tripid`` surrogate key by hashing the raw vendor ID string and pickup time."""
    parts = (
        f"coalesce(CAST({name} AS STRING), '{NULL_KEY_PLACEHOLDER}')"
        for name in ("vendorid", "pickup_datetime")
    )
    return f"md5(concat_ws('-', {', '.join(parts)}))"
