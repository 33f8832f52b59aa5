"""Parse CSV fields into typed values. Unparseable fields become null."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.schemas import DOUBLE, TIMESTAMP

# Null markers in the raw feeds, matched against the whole field. N is also the usual value of the
# store-and-forward flag, so a cleaned flag is either Y or null.
MISSING_TOKENS = ("", "N", "nan", "NaT", "NULL", "NA", "N/A")

# Spark's casts are too lenient: they accept '1d' and 'NaN' as numbers and '2020' as a timestamp.
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def literal_sql(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def array_literal_sql(values: Iterable[str]) -> str:
    """Build a SQL array literal from strings."""
    return f"array({', '.join(map(literal_sql, values))})"


def parse_string_sql(column: str, null_tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Replace values in ``null_tokens`` with null, leaving other values unchanged."""
    if not null_tokens:
        return column
    # Avoid IN: it generates code for every token, which adds up across a feed's columns.
    return f"IF(array_contains({array_literal_sql(null_tokens)}, {column}), NULL, {column})"


def parse_double_sql(column: str) -> str:
    """Parse a field as a finite double: '.50', '7.5e0' and ' 8' are valid, '12,50' is not."""
    value = f"CAST({column} AS DOUBLE)"
    is_finite = f"abs({value}) < DOUBLE('Infinity')"
    return (
        f"CASE WHEN {column} RLIKE r'{NUMBER_PATTERN}' AND {is_finite} THEN {value} END"
    )


def parse_timestamp_sql(column: str) -> str:
    """Parse a field as TIMESTAMP_NTZ, accepting only valid yyyy-MM-dd HH:mm:ss values."""
    return f"CASE WHEN {column} RLIKE r'{TIME_PATTERN}' THEN try_cast({column} AS TIMESTAMP_NTZ) END"


def parse_value_sql(
    column: str, dtype: str, null_tokens: Sequence[str] = MISSING_TOKENS
) -> str:
    """Parse a field as ``dtype``. ``null_tokens`` is only needed for strings."""
    if dtype == DOUBLE:
        return parse_double_sql(column)
    if dtype == TIMESTAMP:
        return parse_timestamp_sql(column)
    return parse_string_sql(column, null_tokens)


def parse_floored_number(column: str) -> Column:
    """Parse and floor a numeric field, so '7' and '7.0' map to the same location or code."""
    return F.expr(f"try_cast(floor({parse_double_sql(column)}) AS INT)")


def parse_base_number(column: str) -> Column:
    """Parse a for-hire base number (a letter followed by digits), trimmed and uppercased."""
    return F.when(
        F.col(column).rlike(r"\A *[A-Za-z][0-9]+ *\z"), F.upper(F.trim(column))
    )
