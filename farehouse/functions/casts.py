"""Strict casts for the staging models. A value that cannot be cast fails the job.

Keep these expressions small. Staging applies up to seven of them in one generated method, and the
JVM does not JIT-compile methods over 8,000 bytes, so those run at less than half the speed.
"""

from farehouse.functions.cells import literal_sql

AMOUNT_TYPE = "DECIMAL(18, 6)"

# Labels for the payment type codes reported by taxi meters.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
DEFAULT_PAYMENT_LABEL = "Empty"
NO_PAYMENT_TYPE, CARD, CASH = 0, 1, 2


def floor_to_int_sql(column: str, *, from_text: bool = True) -> str:
    """Floor a number or numeric string to INT: '1.0' gives 1, '-1.5' gives -2 and null gives 0."""
    number = f"CAST({column} AS DECIMAL(38, 28))" if from_text else column
    error_sql = _cast_error_sql(
        f"{column} IS NOT NULL", f"{column} must be a number that fits INT"
    )
    # Integer strings skip the decimal cast. Failed casts are slow, so do not try '1.0' as an INT.
    fast_path = (
        f"IF(contains({column}, '.'), NULL, try_cast({column} AS INT)), "
        if from_text
        else ""
    )
    return f"coalesce({fast_path}try_cast(floor({number}) AS INT), {error_sql}, 0)"


def fits_decimal_sql(column: str) -> str:
    """Check that a double round-trips through a decimal with 9 integer and 6 fractional digits."""
    return f"abs({column}) < 1e9 AND rint({column} * 1e6) / 1e6 = {column}"


def fast_decimal_cast_sql(column: str) -> str:
    """Cast a double that satisfies :func:`fits_decimal_sql` to a decimal.

    Casting via an interval avoids the string round trip in Spark's double-to-decimal cast.
    """
    return f"CAST(INTERVAL '0.000001' SECOND * BIGINT(rint({column} * 1e6)) AS {AMOUNT_TYPE})"


def decimal_amount_sql(column: str) -> str:
    """Cast a double to a decimal with scale 6, rounding half up. NaN becomes null."""
    error_sql = _cast_error_sql(
        f"{column} != DOUBLE('NaN')", f"{column} must fit {AMOUNT_TYPE}"
    )
    rounded = f"coalesce(CAST({column} AS {AMOUNT_TYPE}), {error_sql})"
    return f"IF({fits_decimal_sql(column)}, {fast_decimal_cast_sql(column)}, {rounded})"


def payment_label_sql(code: str) -> str:
    """Map an integer payment code to its label."""
    cases = " ".join(
        f"WHEN {key} THEN {literal_sql(text)}" for key, text in PAYMENT_LABELS.items()
    )
    return f"CASE {code} {cases} ELSE {literal_sql(DEFAULT_PAYMENT_LABEL)} END"


def _cast_error_sql(has_value: str, message: str) -> str:
    """Build SQL that raises when a cast silently returns null (infinity, or ANSI mode off)."""
    return f"IF({has_value}, raise_error({literal_sql(message)}), NULL)"
