"""Exact quantiles from a histogram. Avoids ``percentile``, which buffers a group in one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.ranking import with_running_total

BUCKETS_PER_DOUBLING = 16


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group, with its ``group_size`` and a column for each named quantile.

    ``histogram`` holds the ``count`` of each distinct, non-null value per group. Quantile p is the
    value at position p * (n - 1) in sorted order. Fractional positions are linearly interpolated,
    or use the lower value if ``interpolate`` is false.
    """
    bucket = F.expr(
        f"floor(sign({value_col}) * log2(1 + abs({value_col})) * {BUCKETS_PER_DOUBLING})"
    )
    ranked = with_running_total(histogram, keys, [value_col], "count", bucket)
    return ranked.groupBy(*keys).agg(
        F.max("group_weight").alias("group_size"),
        *(
            _quantile(value_col, p, interpolate).alias(name)
            for name, p in quantiles.items()
        ),
    )


def _quantile(value_col: str, p: float, interpolate: bool) -> Column:
    if not 0 <= p <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, got {p}")
    position = f"CAST({Decimal(str(p)):f} AS DECIMAL(13, 12)) * (group_weight - 1)"
    lower, upper = (
        f"DOUBLE(max(IF(weight_before <= {round_fn}({position}), {value_col}, NULL)))"
        for round_fn in ("floor", "ceil")
    )
    if not interpolate:
        return F.expr(lower)
    return F.expr(f"{lower} + ({upper} - {lower}) * DOUBLE(max({position} % 1))")
