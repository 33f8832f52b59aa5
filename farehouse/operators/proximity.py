"""Single-linkage clustering of 2D points without pairwise comparisons.

Two points with the same key are linked when they differ by at most ``max_distance`` in both ``x``
and ``y``. On a grid with that cell size, all points in a cell are linked, so only neighbouring cells
need to be checked, which takes one sorted sweep over their points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import time_bucket
from farehouse.functions.measures import row_count
from farehouse.operators.components import connected_components
from farehouse.storage.scratch import materialize

# Offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))

_CELLS_PER_PATCH_SIDE = 32


def cluster_points(df: DataFrame, keys: Sequence[str], max_distance: int) -> DataFrame:
    """Return distinct candidate points with their row count (``copies``) and ``cluster``.

    Every cluster of two or more rows is complete. Some isolated points may also be included.
    """
    points = df.groupBy(*keys, "x", "y").agg(row_count().alias("copies"))
    points = materialize(_drop_isolated_points(points, keys, max_distance))
    points = points.withColumns(
        {
            "cell_x": time_bucket("x", max_distance),
            "cell_y": time_bucket("y", max_distance),
        }
    )
    components = connected_components(_build_cell_edges(points, keys, max_distance))
    return (
        points.withColumn("node", _cell_key(keys, F.col("cell_x"), F.col("cell_y")))
        .join(components, "node", "left")
        .select(
            *keys, "x", "y", "copies", F.coalesce("component", "node").alias("cluster")
        )
    )


def _drop_isolated_points(
    points: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Prune most isolated points with one sort. Points near a patch boundary are always kept."""
    patch_size = max_distance * _CELLS_PER_PATCH_SIDE
    window = Window.partitionBy(
        time_bucket("x", patch_size), time_bucket("y", patch_size), *keys
    ).orderBy("x")
    min_x_gap = F.least(
        F.col("x") - F.lag("x").over(window), F.lead("x").over(window) - F.col("x")
    )
    near_boundary = " OR ".join(
        f"pmod({axis} + {max_distance}, {patch_size}) < {2 * max_distance}"
        for axis in "xy"
    )
    return (
        points.withColumn("nearest", min_x_gap)
        .filter(f"copies > 1 OR nearest <= {max_distance} OR {near_boundary}")
        .drop("nearest")
    )


def _build_cell_edges(
    points: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Build edges between neighbouring cells that contain a pair of linked points.

    For each offset, a point is emitted twice: as a near point for its own cell and as a far point
    for the cell one offset back. With coordinates oriented along the offset and far points shifted
    back by ``max_distance``, a near point links to a far point if and only if it is greater than or
    equal to it on both axes.
    """
    stack_args = ", ".join(
        f"{dx}, {dy}, {far}" for dx, dy in _NEIGHBOUR_OFFSETS for far in (0, 1)
    )
    expanded = points.selectExpr(
        "*", f"stack({2 * len(_NEIGHBOUR_OFFSETS)}, {stack_args}) AS (dx, dy, far)"
    )
    projected = expanded.selectExpr(
        *keys,
        "dx",
        "dy",
        "far",
        "cell_x - far * dx AS near_x",
        "cell_y - far * dy AS near_y",
        f"dx * x - far * {max_distance} AS u",
        f"dy * y - far * {max_distance} AS v",
    )
    window = Window.partitionBy("near_x", "near_y", "dx", "dy", *keys).orderBy(
        F.desc("u")
    )
    max_near_v = F.max(F.expr("IF(far = 0, v, NULL)")).over(window)
    return (
        projected.withColumn("best_near", max_near_v)
        .filter("far = 1 AND best_near >= v")
        .select(
            _cell_key(keys, F.col("near_x"), F.col("near_y")).alias("src"),
            _cell_key(keys, F.expr("near_x + dx"), F.expr("near_y + dy")).alias("dst"),
        )
    )


def _cell_key(keys: Sequence[str], cell_x: Column, cell_y: Column) -> Column:
    parts = (*map(F.col, keys), cell_x, cell_y)
    return F.to_json(F.array(*(part.cast("string") for part in parts)))
