"""All-pairs shortest paths by path doubling: each join doubles the maximum hop count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.sizing import broadcast_if_small
from farehouse.storage.scratch import materialize

# Cost and hop count are packed into one integer, with cost in the high bits, so that adding and
# comparing paths are plain integer operations.
_HOP_COUNT_RADIX = 1 << 20


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``src`` to every other reachable ``dst``.

    ``legs`` is the fewest hops that achieve that cost. ``edges`` must be a materialized table with
    one row per (``src``, ``dst``) pair, no self-loops and a positive integer ``cost``. A shortest
    path of more than n hops starts with a shortest path of exactly n hops, so only those are
    extended, and the search ends when there are none.
    """
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    shortest = edges.selectExpr(
        "src", "dst", f"BIGINT(cost) * {_HOP_COUNT_RADIX} + 1 AS price"
    )
    frontier, hops = shortest, 1
    while not frontier.isEmpty():
        # The join fans out, so repartition the frontier even when it is small.
        prefixes = frontier.repartition(num_partitions, "src").toDF(
            "src", "via", "head"
        )
        suffixes = broadcast_if_small(shortest.toDF("via", "dst", "tail"))
        extended = prefixes.join(suffixes, "via").filter("src != dst")
        candidates = shortest.unionByName(
            extended.selectExpr("src", "dst", "head + tail AS price")
        )
        shortest = materialize(
            candidates.groupBy("src", "dst").agg(F.min("price").alias("price"))
        )
        hops *= 2
        frontier = shortest.filter(f"price % {_HOP_COUNT_RADIX} = {hops}")
    return shortest.selectExpr(
        "src",
        "dst",
        f"price DIV {_HOP_COUNT_RADIX} AS cost",
        f"INT(price % {_HOP_COUNT_RADIX}) AS legs",
    )
