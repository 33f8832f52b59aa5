"""Community detection with the Louvain method (Blondel et al., 2008), implemented with joins.

Each step computes the best community for every node in parallel and moves a random fraction of the
nodes. Simultaneous moves can conflict, so a step is accepted only if modularity increases. Otherwise
it is retried with half the fraction, and eventually with only the best move. Node moves and
community merges alternate until neither improves modularity.
"""

import itertools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.storage.scratch import Materializer, materialize, scratch_tables

# A move must increase modularity by more than floating-point error could.
_MIN_GAIN = 1e-11


class _CommunityState(NamedTuple):
    """Optimization state: each ``node``'s ``degree``, ``community``, best ``target`` and ``gain``."""

    nodes: DataFrame
    quality: float
    best_gain: float
    best_node: int | None


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each integer ``node`` to a ``community``, identified by its smallest node ID.

    ``edges`` holds undirected edges (``src``, ``dst``, ``weight``) with no self-loops. At any graph
    size, the result cannot be improved by moving one node or merging two communities.
    """
    with scratch_tables() as store:
        adjacency = store(
            _sum_edge_weights(
                edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
            )
        )
        (total_weight,) = adjacency.agg(F.sum("weight")).first()
        membership = _init_singleton_communities(adjacency)
        while total_weight:
            membership, _ = _optimize_modularity(
                adjacency, membership, total_weight, store
            )
            coarse_edges = store(
                _sum_edge_weights(
                    _relabel(_relabel(adjacency, "src", membership), "dst", membership)
                )
            )
            merges, has_merged = _optimize_modularity(
                coarse_edges,
                _init_singleton_communities(coarse_edges),
                total_weight,
                store,
            )
            if not has_merged:
                break
            membership = _relabel(membership, "community", merges)
        min_node_ids = (
            membership.groupBy("community").agg(F.min("node")).toDF("node", "community")
        )
        return materialize(
            _relabel(membership.drop("degree"), "community", min_node_ids)
        )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(
        F.sum("weight").cast("double").alias("weight")
    )


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return degrees.withColumn("community", F.col("node").cast("bigint"))


def _relabel(df: DataFrame, column: str, membership: DataFrame) -> DataFrame:
    labelled = df.join(
        membership.select("node", "community").toDF(column, "_label"), column
    )
    return labelled.withColumn(column, F.col("_label")).select(*df.columns)


def _optimize_modularity(
    edges: DataFrame, membership: DataFrame, total_weight: float, store: Materializer
) -> tuple[DataFrame, bool]:
    """Move nodes until no move improves modularity. Return the membership and whether it changed."""
    state = _compute_modularity_gains(edges, membership, total_weight, store)
    move_fraction = 0.6
    for attempt in itertools.count():
        if state.best_gain <= _MIN_GAIN:
            return state.nodes.drop("target", "gain"), attempt > 0
        is_sampled = f"pmod(xxhash64(node, {attempt}), 1000000) < {int(move_fraction * 1_000_000)}"
        should_move = (
            f"gain > {_MIN_GAIN} AND (node = {state.best_node} OR {is_sampled})"
        )
        # A node with no target gains most as a singleton, so generate a new community ID for it.
        target = f"ifnull(target, xxhash64(node, community, {attempt}))"
        new_membership = state.nodes.selectExpr(
            "node", "degree", f"IF({should_move}, {target}, community) community"
        )
        candidate = _compute_modularity_gains(
            edges, new_membership, total_weight, store
        )
        if candidate.quality > state.quality + _MIN_GAIN:
            state = candidate
            move_fraction = min(1.5 * move_fraction, 0.9)
        else:
            move_fraction /= 2


def _compute_modularity_gains(
    edges: DataFrame, membership: DataFrame, total_weight: float, store: Materializer
) -> _CommunityState:
    """Compute each node's best target community and the gain from moving to it.

    ``pull`` is the normalized edge weight between a node and a community in excess of that expected
    from their degrees. Summed over each node's own community, it equals modularity up to a constant.
    """
    targets = membership.selectExpr("node AS dst", "community AS target")
    neighbour_weights = (
        edges.filter("src != dst")
        .join(targets, "dst")
        .select("src", "target", "weight")
    )
    current_communities = membership.selectExpr(
        "node", "community AS target", "0D AS weight"
    )
    community_degrees = membership.groupBy(F.col("community").alias("target")).agg(
        F.sum("degree").alias("size")
    )
    expected_weight = (
        f"degree * (size - IF(target = community, degree, 0)) / {total_weight}D"
    )
    scores = (
        current_communities.union(neighbour_weights)
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
        .join(community_degrees, "target")
        .join(membership, "node")
        .withColumn("pull", F.expr(f"(weight - {expected_weight}) / {total_weight}D"))
    )
    nodes = scores.groupBy("node", "degree", "community").agg(
        F.expr("sum(pull) FILTER (WHERE target = community) AS own_pull"),
        F.expr("max(struct(pull, target)) FILTER (WHERE pull >= 0) AS best"),
    )
    gain_expr = "ifnull(best.pull, 0) - own_pull AS gain"
    nodes = store(nodes.selectExpr("* EXCEPT (best)", "best.target", gain_expr))
    quality, best_move = nodes.selectExpr(
        "sum(own_pull)", "max(struct(gain, node))"
    ).first()
    return _CommunityState(nodes.drop("own_pull"), quality, *best_move)
