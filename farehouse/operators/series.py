"""Fill gaps in date or integer series without joining to a calendar table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    start: object = None,
    end: object = None,
) -> DataFrame:
    """Add a zero-filled row for each key's missing date or integer values of ``index_col``.

    ``df`` must be aggregated to one row per key and index value, so the calendar bounds the number
    of rows per key. Each series runs from ``start`` to ``end``, which must enclose all its index
    values and default to the key's own minimum and maximum. Null measures are also replaced by 0.
    """
    measure_cols = [name for name in df.columns if name not in (*keys, index_col)]
    window = Window.partitionBy(*keys).orderBy(index_col)
    is_first = F.lag(index_col).over(window).isNull()
    ranges = df.withColumns(
        {
            "_from": F.coalesce(F.when(is_first, F.lit(start)), index_col),
            "_until": F.coalesce(
                F.lead(index_col).over(window) - 1, F.lit(end), index_col
            ),
        }
    )
    return ranges.selectExpr(
        "*", "explode(sequence(_from, _until)) AS _step"
    ).selectExpr(
        *keys,
        f"_step AS {index_col}",
        *(
            f"coalesce(IF(_step = {index_col}, {name}, NULL), 0) AS {name}"
            for name in measure_cols
        ),
    )
