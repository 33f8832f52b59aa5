"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` all convert to the session time zone first,
which shifts timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def month_start(timestamp: str) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return F.expr(f"CAST(trunc(CAST({timestamp} AS DATE), 'month') AS TIMESTAMP_NTZ)")


def month_index_sql(timestamp: str) -> str:
    """Return an index that increases by one each calendar month."""
    return f"year({timestamp}) * 12 + month({timestamp})"


def month_number(timestamp: str) -> Column:
    return F.expr(month_index_sql(timestamp))


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.expr(f"({end} - {start}) DIV {_MICROSECOND}")


def to_micros(timestamp: str) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return micros_between(_EPOCH, timestamp)


def from_micros(micros: str) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return F.expr(f"{_EPOCH} + {_MICROSECOND} * {micros}")


def time_bucket(micros: str, bucket_micros: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``micros``."""
    return F.expr(f"({micros} - pmod({micros}, {bucket_micros})) DIV {bucket_micros}")


def pickup_month() -> Column:
    """Return the start of the pickup month, aliased as ``pickup_month``."""
    return month_start("pickup_datetime").alias("pickup_month")


def pickup_date() -> Column:
    """Return the pickup date, aliased as ``pickup_date``."""
    return F.expr("CAST(pickup_datetime AS DATE)").alias("pickup_date")


def trip_duration_micros() -> Column:
    """Return the trip duration in microseconds."""
    return micros_between("pickup_datetime", "dropoff_datetime")


def trip_duration_seconds() -> Column:
    """Return the trip duration in fractional seconds."""
    return trip_duration_micros() / MICROS_PER_SECOND


def picked_up_before(cutoff_date: datetime.date) -> Column:
    """Match pickups before ``cutoff_date``, in a form that allows Parquet predicate pushdown."""
    return F.expr(
        f"pickup_datetime < TIMESTAMP_NTZ '{cutoff_date.isoformat()} 00:00:00'"
    )


def picked_up_between(start_date: datetime.date, end_date: datetime.date) -> Column:
    """Match pickups from ``start_date`` to ``end_date``, inclusive."""
    return ~picked_up_before(start_date) & picked_up_before(
        end_date + datetime.timedelta(days=1)
    )
