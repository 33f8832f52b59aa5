"""Weighted PageRank by power iteration: each step is one join and one aggregation over the edges.

Teleportation and dangling-node mass are routed through a virtual hub node that redistributes them
uniformly. This preserves the ratios between the other scores and avoids a global sum at each step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.sizing import broadcast_if_small
from farehouse.storage.scratch import materialize, scratch_tables

STEPS_PER_PASS = 10

_HUB_NODE_SQL = f"{-(2**63)}L"


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each integer ``node``.

    ``edges`` has one row per (``src``, ``dst``) pair, with a ``weight``. Dangling nodes distribute
    their score uniformly, as teleportation does. Scores sum to 1. Iteration stops when the total
    absolute change over a pass is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    with scratch_tables() as store:
        transitions = store(_build_transitions(store(edges), damping))
        ranks = transitions.filter(f"node = {_HUB_NODE_SQL}").selectExpr(
            "dst AS node", "share AS mass"
        )
        transitions, residual = broadcast_if_small(transitions), 1.0
        while residual > tolerance:
            negated_previous = ranks.selectExpr("node", "-mass")
            for _ in range(STEPS_PER_PASS):
                contributions = ranks.join(transitions, "node").groupBy(
                    F.col("dst").alias("node")
                )
                ranks = contributions.agg(F.expr("sum(mass * share) AS mass"))
            ranks = store(ranks)
            deltas = (
                ranks.union(negated_previous)
                .groupBy("node")
                .agg(F.abs(F.sum("mass")).alias("own"))
            )
            residual = (
                deltas.filter(f"node != {_HUB_NODE_SQL}").agg(F.sum("own")).first()[0]
                or 0.0
            )
        ranks = ranks.filter(f"node != {_HUB_NODE_SQL}")
        (total_mass,) = ranks.agg(F.sum("mass")).first()
        return materialize(
            ranks.select("node", (F.col("mass") / total_mass).alias("score"))
        )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``dst``."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = edges.join(out_weights, "src").selectExpr(
        "src AS node", "dst", f"{damping}D * weight / outgoing AS share"
    )
    hub_expr = f"""stack(2,
        BIGINT(src), {_HUB_NODE_SQL}, IF(outgoing IS NULL, 1D, {1 - damping}D),
        {_HUB_NODE_SQL}, BIGINT(src), {0.5 / max(nodes.count(), 1)}D
    )"""
    # The hub retains half its mass to damp oscillation between it and the dangling nodes.
    hub_self_loop = edges.sparkSession.sql(
        f"SELECT {_HUB_NODE_SQL}, {_HUB_NODE_SQL}, 0.5D"
    )
    return edge_transitions.union(
        nodes.join(out_weights, "src", "left").selectExpr(hub_expr)
    ).union(hub_self_loop)
