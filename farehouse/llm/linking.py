"""Cluster bucketed candidate texts into connected components by exact Jaccard similarity.

Candidate pairs are never materialized. Each task receives a tile of at most two blocks of texts,
compares their full shingle sets with one matrix product, and returns a spanning forest of the
matching edges.

A bucket larger than one block is first randomly partitioned into blocks, in two rounds. This
connects the core (largest component) of a dense group of near duplicates in linear time. Pairs
within the core cannot change the components, so only texts outside it are then compared with the
whole bucket, tile by tile. That would be quadratic when many texts fall outside the core, such as
texts that only share a template, so those buckets are first split by rare shingles. No match within
a bucket is lost, regardless of bucket size.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.chunks import (
    iter_chunk_slices,
    is_run_start,
    counts_to_offsets,
    parent_indices,
)
from farehouse.llm.hashing import Shingler
from farehouse.llm.rare_shingles import build_rare_shingle_buckets
from farehouse.llm.union_find import find_roots, compute_local_roots
from farehouse.operators.salting import salted_lookup, with_group_aggregates
from farehouse.storage.scratch import Materializer, scratch_tables

TEXTS_PER_BLOCK = 128
SHINGLES_PER_BLOCK = 500_000

# Above this many blocks outside the core, splitting a pool is cheaper than exhaustive comparison.
OUTER_BLOCKS = 32

_MAX_MATRIX_CELLS = 4_000_000


def block_weight(n_shingles: Column) -> Column:
    """Return ``share``, the number of block slots a text occupies. Long texts occupy several."""
    slots = F.ceil(n_shingles * (TEXTS_PER_BLOCK / SHINGLES_PER_BLOCK))
    return F.least(slots, F.lit(TEXTS_PER_BLOCK)).cast("int").alias("share")


def filter_candidate_buckets(members: DataFrame) -> DataFrame:
    """Keep the (``bucket``, ``node``, ``share``) rows whose bucket has multiple distinct nodes.

    Adds ``least``, the bucket's minimum node id, and ``blocks``, its size in blocks.
    """
    aggregates = (
        F.min("node").alias("least"),
        F.max("node").alias("greatest"),
        _block_count("share"),
    )
    candidates = with_group_aggregates(
        members, "bucket", "node", *aggregates, having="least < greatest"
    )
    return candidates.drop("greatest")


def cluster_candidates(
    candidates: DataFrame, texts: DataFrame, shingler: Shingler, threshold: float
) -> DataFrame:
    """Return the component ``root`` of each matched ``node``.

    ``candidates`` is the materialized output of :func:`filter_candidate_buckets`, and ``texts`` is
    a materialized table of each candidate's ``node`` and ``text``. Two texts match if the Jaccard
    similarity of their shingle sets is at least ``threshold``, using exact arithmetic.
    """
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    build_forests = partial(_build_tile_forests, shingler, exact_threshold)
    with scratch_tables() as store:

        def cluster_tiles(
            tiles: DataFrame, known_roots: DataFrame | None = None
        ) -> DataFrame:
            tile_texts = tiles.join(texts.select("node", "text"), "node")
            tile_texts = tile_texts.repartition("tile").sortWithinPartitions("tile")
            edges = store(
                tile_texts.mapInArrow(build_forests, "src bigint, dst bigint")
            )
            return find_roots(
                edges if known_roots is None else edges.union(known_roots)
            )

        pools = _merge_overlapping_buckets(candidates, store)
        roots = cluster_tiles(_assign_random_blocks(pools))
        if pools.filter("blocks > 1").isEmpty():
            return roots
        unresolved = _with_core_components(pools, roots, store)
        needs_split = F.col("n_outer") > OUTER_BLOCKS
        if not unresolved.filter(needs_split).isEmpty():
            texts_to_rebucket = texts.join(
                unresolved.filter(needs_split).select("node"), "node", "left_semi"
            )
            pools = _pool_rare_shingle_buckets(
                build_rare_shingle_buckets(
                    texts_to_rebucket, shingler, exact_threshold, store
                ),
                store,
            )
            roots = cluster_tiles(
                _assign_random_blocks(pools).union(_replicate_hubs(pools)), roots
            )
            unresolved = unresolved.filter(~needs_split).unionByName(
                _with_core_components(pools, roots, store)
            )
        return (
            roots
            if unresolved.isEmpty()
            else cluster_tiles(_outer_tiles(unresolved), roots)
        )


def _block_count(share: Column | str, name: str = "blocks") -> Column:
    return F.ceil(F.sum(share) / TEXTS_PER_BLOCK).alias(name)


def _merge_overlapping_buckets(members: DataFrame, store: Materializer) -> DataFrame:
    """Merge overlapping buckets into pools, since near duplicates collide in many buckets.

    Each bucket is assigned to the lowest ``least`` among the buckets containing its minimum node.
    Merging only adds candidate pairs, so no match is lost.
    """
    members_by_min_node = store(members.select("least", "node", "share").distinct())
    pool_lookup = (
        members_by_min_node.groupBy("node").agg(F.min("least")).toDF("least", "pool")
    )
    pooled = (
        salted_lookup(members_by_min_node, pool_lookup, "least", "node")
        .select("pool", "node", "share")
        .distinct()
    )
    return store(with_group_aggregates(pooled, "pool", "node", _block_count("share")))


def _pool_rare_shingle_buckets(members: DataFrame, store: Materializer) -> DataFrame:
    """Merge rare-shingle buckets into pools by minimum node id and select each pool's ``hub``."""
    members = store(
        members.select("bucket", "node", "commonness", block_weight(F.col("size")))
    )
    pooled = filter_candidate_buckets(members).selectExpr(
        "~least AS pool", "node", "share", "commonness"
    )
    hub = F.max(F.struct("commonness", "node"))["node"].alias("hub")
    return store(
        with_group_aggregates(
            store(pooled.distinct()), "pool", "node", _block_count("share"), hub
        )
    )


def _assign_random_blocks(pools: DataFrame) -> DataFrame:
    rounds = pools.selectExpr("*", "explode(sequence(1L, least(blocks, 2))) AS deal")
    return rounds.selectExpr(
        "xxhash64(pool, deal, pmod(xxhash64(node, deal), blocks)) tile", "node"
    )


def _replicate_hubs(pools: DataFrame) -> DataFrame:
    """Replicate each pool's hub to every first-round block.

    The hub is the pool's most representative text and may be the only one its edited copies match.
    """
    replicas = pools.filter("node = hub").selectExpr(
        "*", "explode(sequence(0L, blocks - 1)) AS block"
    )
    return replicas.selectExpr("xxhash64(pool, 1L, block) tile", "node")


def _with_core_components(
    pools: DataFrame, roots: DataFrame, store: Materializer
) -> DataFrame:
    """Return the members of pools with multiple blocks and components, each with its ``root``.

    Also adds ``core``, the root of the pool's largest component, and ``n_inner`` and ``n_outer``,
    the block counts inside and outside that component.
    """
    large_pools = pools.filter("blocks > 1").join(roots, "node", "left")
    members = store(
        large_pools.selectExpr("pool", "node", "share", "coalesce(root, node) AS root")
    )
    components = members.groupBy("pool", "root").agg(F.sum("share").alias("share"))
    pool_stats = components.groupBy("pool").agg(
        F.max(F.struct("share", "root"))["root"].alias("core"),
        F.ceil(F.max("share") / TEXTS_PER_BLOCK).alias("n_inner"),
        F.ceil((F.sum("share") - F.max("share")) / TEXTS_PER_BLOCK).alias("n_outer"),
    )
    return store(
        salted_lookup(members, pool_stats.filter("n_outer > 0"), "pool", "node")
    )


def _outer_tiles(crowds: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a pool, except pairs within its core component."""
    block_pairs = crowds.selectExpr(
        "pool",
        "node",
        "IF(root = core, n_outer + pmod(hash(node), n_inner), pmod(hash(node), n_outer)) AS own",
        "explode(sequence(0L, n_outer + IF(root = core, 0, n_inner) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "xxhash64(pool, least(own, other), greatest(own, other)) tile", "node"
    )


def _build_tile_forests(
    shingler: Shingler, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile's similarity graph. Rows must be sorted by tile."""
    current_tile, shingles_by_node = None, {}
    for batch in batches:
        edges = []
        for chunk_slice in iter_chunk_slices(batch["text"]):
            rows = batch[chunk_slice]
            values, counts = shingler(rows["text"])
            shingle_sets = np.split(values, counts_to_offsets(counts)[1:-1])
            for tile, node, shingles in zip(
                rows["tile"].to_pylist(), rows["node"].to_pylist(), shingle_sets
            ):
                if tile != current_tile:
                    edges += _find_spanning_edges(shingles_by_node, threshold)
                    current_tile, shingles_by_node = tile, {}
                shingles_by_node[node] = shingles
        yield _edges_to_batch(edges)
    yield _edges_to_batch(_find_spanning_edges(shingles_by_node, threshold))


def _edges_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"src": src, "dst": dst})


def _find_spanning_edges(
    shingles_by_node: dict[int, np.ndarray], threshold: Fraction
) -> list[tuple[int, int]]:
    if len(shingles_by_node) < 2:
        return []
    nodes = list(shingles_by_node)
    intersections = _intersection_sizes(list(shingles_by_node.values()))
    unions = (
        np.add.outer(intersections.diagonal(), intersections.diagonal()) - intersections
    )
    adjacency = intersections * threshold.denominator >= unions * threshold.numerator
    roots = compute_local_roots(len(nodes), *np.nonzero(adjacency)).tolist()
    return [(nodes[i], nodes[root]) for i, root in enumerate(roots) if i != root]


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix, in chunks to bound memory."""
    values = np.concatenate(shingle_sets)
    order = np.argsort(values)
    set_ids = parent_indices([len(shingles) for shingles in shingle_sets])[order]
    shingle_ids = np.cumsum(is_run_start(values[order])) - 1
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    num_distinct = shingle_ids[-1] + 1
    chunk_size = _MAX_MATRIX_CELLS // len(shingle_sets)
    for start in range(0, num_distinct, chunk_size):
        chunk_slice = slice(*shingle_ids.searchsorted([start, start + chunk_size]))
        incidence = np.zeros(
            (min(chunk_size, num_distinct - start), len(shingle_sets)), np.float32
        )
        incidence[shingle_ids[chunk_slice] - start, set_ids[chunk_slice]] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    return intersections
