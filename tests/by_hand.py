"""Pure-Python reference logic for cells and trips, used to verify jobs that SQL cannot express."""

import datetime
import hashlib
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from farehouse.schemas import FINGERPRINT_COLUMNS, DOUBLE, TIMESTAMP


def parse_cell(cell: str | None, data_type: str) -> object:
    """Parse a cell as the given column type, returning None if it is null or invalid."""
    if cell is None or data_type not in (DOUBLE, TIMESTAMP):
        return cell
    try:
        if data_type == TIMESTAMP:
            timestamp = datetime.datetime.strptime(cell, "%Y-%m-%d %H:%M:%S")
            return timestamp if str(timestamp) == cell else None
        number = float(cell)
        return (
            number
            if math.isfinite(number) and re.fullmatch("[-+0-9.eE ]+", cell)
            else None
        )
    except ValueError:
        return None


def to_optional_str(value: object) -> str | None:
    if isinstance(value, float):
        rounded = Decimal(repr(value)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        return f"{(rounded + 0).normalize():f}"
    return None if value is None else str(value)


def fingerprint(trip: dict) -> str:
    parts = (to_optional_str(trip.get(name)) or "" for name in FINGERPRINT_COLUMNS)
    return hashlib.md5("".join(parts).encode()).hexdigest()
