"""Distributed union-find.

Edges are sharded by node; only high-degree nodes have their edges split across several shards. Each
task runs union-find on one shard in memory. A node that appears in several shards then has several
roots, which become the edges of the next level, where fewer shards are needed. When no edges
remain, the path from each node to its final root is compressed.

Unions are ordered by the hash of each root rather than by its ID, so that a chain of ascending IDs
takes a logarithmic number of levels like any other chain.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.hashing import mix64
from farehouse.operators.salting import join_salted, collect_salts, with_salt
from farehouse.storage.scratch import materialize, scratch_tables

LINKS_PER_SHARD = 250_000


def find_roots(links: DataFrame) -> DataFrame:
    """Return each ``node`` in ``links`` (``src``, ``dst``: bigint) with the ``root`` of its set."""
    links = links.filter("src != dst")
    with scratch_tables() as store:
        levels, num_links = [], links.count()
        min_shards = links.sparkSession.sparkContext.defaultParallelism
        while num_links or not levels:
            num_shards = max(
                math.ceil(num_links / LINKS_PER_SHARD), min_shards >> 3 * len(levels)
            )
            level = store(_union_by_shard(links, num_shards))
            levels.append(level.select("node", "root"))
            links = level.selectExpr("root AS src", "explode(other_roots) AS dst")
            num_links = links.count()

        roots = levels.pop()
        for level in reversed(levels):
            parent_roots = roots.selectExpr("node AS root", "root AS last_root")
            roots = level.join(parent_roots, "root", "left").selectExpr(
                "node", "coalesce(last_root, root) AS root"
            )
        return materialize(roots)


def compute_local_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``size - 1`` to the smallest node in its connected component."""
    root = np.arange(size)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != (grandparent := root[root])).any():
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _union_by_shard(links: DataFrame, num_shards: int) -> DataFrame:
    """Return each ``node`` with its own shard's ``root`` and at most one other root per shard."""
    symmetric = with_salt(
        links.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)"), "dst"
    )
    num_splits = F.ceil(F.count("*") / LINKS_PER_SHARD).alias("cuts")
    nodes = symmetric.groupBy("src").agg(num_splits, collect_salts())
    shard_expr = (
        f"pmod(xxhash64(src, pmod(xxhash64(dst), cuts)), {num_shards}) AS shard"
    )
    forests = (
        join_salted(symmetric.distinct(), nodes, ["src"])
        .selectExpr(shard_expr, "src", "dst")
        .groupBy("shard")
        .applyInArrow(_build_forest, "node bigint, root bigint, is_guest boolean")
    )
    primary_root = F.min(F.struct("is_guest", "root"))["root"]
    other_roots = F.array_remove(F.collect_set("root"), primary_root)
    return forests.groupBy("node").agg(
        primary_root.alias("root"), other_roots.alias("other_roots")
    )


def _build_forest(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["src"].to_numpy(), links["dst"].to_numpy()])
    _, first_idx, ranks = np.unique(
        mix64(endpoints.view(np.uint64)), return_index=True, return_inverse=True
    )
    nodes, (src, dst) = endpoints[first_idx], ranks.reshape(2, -1)
    is_remote = np.bincount(src, minlength=len(nodes)) == 0
    root = nodes[compute_local_roots(len(nodes), src, dst)]
    return pa.table({"node": nodes, "root": root, "is_guest": is_remote})
