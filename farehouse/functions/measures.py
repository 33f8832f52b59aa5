"""Report aggregates. Amounts are summed as exact decimals and cast to double only at the end."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count() -> Column:
    """Count the rows in a group."""
    return F.count(F.lit(1))


def total(column: Column | str) -> Column:
    """Return a group's exact sum cast to double, or null if it has no non-null values."""
    return F.sum(column).cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(column: str) -> Column:
    """Return a group's mean, computed from its exact sum, or null if it has no non-null values."""
    return safe_divide(F.sum(column), F.count(column))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that meet a condition."""
    return safe_divide(F.count_if(condition), row_count())


def trips_and_revenue() -> tuple[Column, Column]:
    """Return the trip count and revenue aggregates used by most reports."""
    return row_count().alias("trips"), total("total_amount").alias("revenue")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for final output."""
    return df.selectExpr(
        *(
            f"DOUBLE({name}) AS {name}" if dtype.startswith("decimal") else name
            for name, dtype in df.dtypes
        )
    )
