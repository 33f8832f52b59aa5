"""Exact-size stratified sampling that is independent of input order."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import join_null_safe
from farehouse.operators.ranking import repeat_rows, with_running_total
from farehouse.operators.sizing import broadcast_if_small
from farehouse.storage.scratch import materialize

ROWS_PER_BUCKET = 100_000


def stratified_sample(
    df: DataFrame, strata: Sequence[str], rate: float, seed: int
) -> DataFrame:
    """Sample ceil(n * rate) of each stratum's n rows and add their sampling ``weight``.

    Every row, including each duplicate, is hashed to a pseudorandom value between 0 and 1, and the
    lowest values are selected. Only rows below a cutoff are ranked (Meng, "Scalable simple random
    sampling and stratified sampling", 2013). The cutoff has a margin of over twelve standard
    deviations, and the job fails rather than returning too few rows.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"the rate must be above 0 and at most 1, got {rate}")
    exact_rate = f"CAST({Decimal(str(rate)):f} AS DECIMAL(16, 15))"
    sample_sizes = df.groupBy(*strata).agg(
        F.expr("count(*) AS _size"),
        F.expr(f"BIGINT(ceil(count(*) * {exact_rate})) AS _quota"),
    )

    numbered = repeat_rows(df.groupBy(*df.columns).count(), "count")
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
    random_expr = f"shiftrightunsigned(xxhash64({seed:d}L, {hash_inputs}, copy_number), 11) / pow(2, 53)"
    candidates = (
        join_null_safe(numbered, broadcast_if_small(materialize(sample_sizes)), strata)
        .selectExpr("*", f"{random_expr} AS _draw", "1 AS _one")
        .filter("_draw * _size < _quota + 12 * sqrt(_quota) + 100")
    )

    bucket = F.expr(f"floor(_draw * _size / {ROWS_PER_BUCKET})")
    order = ["_draw", *df.columns, "copy_number"]
    ranked = with_running_total(materialize(candidates), strata, order, "_one", bucket)
    sample_size_expr = "IF(group_weight < _quota, raise_error('too few draws; use another seed'), _quota)"
    return ranked.filter(f"weight_before < {sample_size_expr}").selectExpr(
        *df.columns, "_size / _quota AS weight"
    )
