"""Encode keys as binary to reduce shuffle size, as the codec cannot compress hex digests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack_string_sql(column: str) -> str:
    """Losslessly encode any string as binary. Lowercase MD5 digests shrink to about half size."""
    is_digest = rf"{column} RLIKE r'\A[0-9a-f]{{32}}\z'"
    return f"IF({is_digest}, concat(X'01', unhex({column})), concat(X'00', BINARY({column})))"


def get_string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that are strings and can therefore be packed."""
    return [name for name, dtype in df.dtypes if name in columns and dtype == "string"]


def pack_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: F.expr(pack_string_sql(name)) for name in columns})


def unpack_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode packed columns back to strings. Inverse of :func:`pack_strings`."""
    template = "IF(substr({0}, 1, 1) = X'01', lower(hex(substr({0}, 2))), STRING(substr({0}, 2)))"
    return df.withColumns({name: F.expr(template.format(name)) for name in columns})
