"""Split CSV lines whose schema varies by row, which ``from_csv`` does not support.

Fields are comma-separated and may be double-quoted. Embedded quotes are escaped by doubling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking and recursion on very long fields.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+'
_CLOSED_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'


def split_csv_line(line: str) -> Column:
    """Split a line into unquoted fields. An unclosed quote consumes the rest of the line."""
    quoted = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    plain = F.split(line, ",")
    return F.when(F.col(line).contains('"'), F.transform(quoted, _unquote)).otherwise(
        plain
    )


def find_column_indices(header: str, names_sql: str) -> Column:
    """Return the first zero-based header index of each name in an array, or -1 if absent."""
    return F.expr(
        f"transform({names_sql}, name -> INT(array_position({header}, name)) - 1)"
    )


def get_fields_at(fields: str, indices: str) -> Column:
    """Return the fields at the given indices, with null for empty or missing fields."""
    return F.expr(f"transform({indices}, place -> nullif(get({fields}, place), ''))")


def has_unclosed_quote(line: str) -> Column:
    """Check whether the line contains an unmatched quote."""
    text = F.col(line)
    has_odd_quotes = F.regexp_count(text, F.lit('"')) % 2 == 1
    all_closed = text.rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
    )
    return text.contains('"') & (has_odd_quotes | ~all_closed)


def _unquote(cell: Column) -> Column:
    content = F.regexp_replace(cell, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return F.when(
        cell.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
