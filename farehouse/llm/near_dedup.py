"""Near-duplicate detection using a chosen-path set similarity join.

The method is from Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018.
Each distinct shingle set is reduced to a MinHash signature. Every tree node hashes its path to
select ``1 / threshold`` signature positions on average, and partitions its documents by their
values at those positions. A pair at the threshold therefore shares one child on average, while
dissimilar pairs separate quickly. Documents in a node are compared exhaustively on their full
shingle sets once the node is small, or when they are too similar for any position to split them.
The number of independent trees is chosen to meet the target recall.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.chunks import to_list_array, chunked_udf
from farehouse.llm.documents import (
    document_key,
    filter_documents_by_key,
    read_documents,
    sanitize_text,
    workspace,
)
from farehouse.llm.hashing import (
    HashLists,
    to_sorted_sets,
    minhash_signatures,
    mix64,
    build_shingles,
    segment_sums,
    word_hashes,
)
from farehouse.llm.linking import (
    block_weight,
    cluster_candidates,
    filter_candidate_buckets,
)
from farehouse.operators.salting import (
    join_salted,
    collect_salts,
    with_group_aggregates,
    with_salt,
)
from farehouse.storage.scratch import Materializer, materialize

NUM_MINHASHES = 256

# Depths at which nodes are checked for further splitting. All nodes at the last depth are leaves.
TREE_DEPTHS = (5, 12)

# A node is homogeneous if its mean pairwise similarity, estimated from this many
# MinHash values, is at least this fraction of the threshold.
_CROWD_TOKENS, _CROWD_SIMILARITY = 48, 0.7

_SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: array<bigint>, tokens: binary>"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns, for every row, ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its
    connected component), ``kept`` (whether this is that canonical document) and ``key``. Every match
    is verified on the full sets of 64-bit shingle hashes. ``recall`` is the probability of finding
    a worst-case pair, exactly at the threshold in the deepest node; it is much higher for other
    pairs. Identical sets always match.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a
    shingle counts as one shingle. Null, empty or blank text has no shingles and matches nothing.
    Null ids sort last, duplicate rows get the same result, and empty input returns no rows.
    """
    num_trees = trees_for_recall(threshold, recall)
    shingler = partial(_word_shingles, shingle_words)
    sketch = chunked_udf(partial(_compute_sketches, shingler), _SKETCH_SCHEMA)(
        sanitize_text()
    )
    with workspace(docs.sparkSession) as store:
        sketches = docs.select(document_key(), sketch.alias("sketch")).select(
            "key", "sketch.*"
        )
        sketches = store(with_salt(sketches, F.monotonically_increasing_id()))
        shingle_sets = store(_distinct_sets(sketches))

        leaves = _build_lsh_forest(shingle_sets, threshold, num_trees, store)
        candidate_keys = shingle_sets.select("key", "node").join(
            leaves.select("node"), "node", "left_semi"
        )
        texts = docs.select(document_key(), sanitize_text()).dropDuplicates(["key"])
        roots = cluster_candidates(
            leaves, store(texts.join(candidate_keys, "key")), shingler, threshold
        )

        clustered = shingle_sets.join(roots, "node", "left").filter(
            "copies > 1 OR root IS NOT NULL"
        )
        clustered = clustered.selectExpr(
            "digest", "key", "salts AS own", "ifnull(root, node) AS root"
        )
        canonical_keys = with_group_aggregates(
            clustered, "root", "digest", F.min("key").alias("keeper")
        )
        canonical_keys = canonical_keys.selectExpr("digest", "own AS salts", "keeper")
        return materialize(
            join_salted(sketches, canonical_keys, ["digest"], "left").selectExpr(
                "key.doc_id",
                "n_shingles",
                "coalesce(keeper, key).doc_id AS component_id",
                "coalesce(keeper, key) = key AS kept",
                "key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, per component from :func:`find_near_duplicates`."""
    return filter_documents_by_key(
        docs, find_near_duplicates(docs, shingle_words, threshold).filter("kept")
    )


def trees_for_recall(threshold: float, recall: float) -> int:
    """Return the minimum number of trees to meet ``recall`` at the threshold and maximum depth.

    For a pair at the threshold, the number of matching MinHash values is binomial, and all trees
    sample the same signature. Given that number, the pair's shared paths form a branching process.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be from 0.5 to 1, and the recall between 0 and 1"
        )
    match_counts = np.arange(NUM_MINHASHES + 1)
    binomial_coeffs = np.array(
        [float(math.comb(NUM_MINHASHES, count)) for count in match_counts]
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (NUM_MINHASHES - match_counts)
    )
    second_child_prob = 1 / threshold - 1
    miss_prob = np.zeros(NUM_MINHASHES + 1)
    for _ in range(TREE_DEPTHS[-1]):
        child_miss_prob = 1 - match_counts / NUM_MINHASHES * (1 - miss_prob)
        miss_prob = (
            1 - second_child_prob
        ) * child_miss_prob + second_child_prob * child_miss_prob**2
    num_trees = 1
    while match_pmf @ miss_prob**num_trees > 1 - recall:
        num_trees += 1
    return num_trees


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Assign one ``node`` per distinct shingle set, so exact duplicates are indexed only once."""
    shingle_sets = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "tokens"
    )
    shingle_sets = shingle_sets.agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), collect_salts()
    )
    node = F.monotonically_increasing_id().alias("node")
    return shingle_sets.select("*", node, block_weight(F.col("n_shingles")))


def _build_lsh_forest(
    shingle_sets: DataFrame, threshold: float, num_trees: int, store: Materializer
) -> DataFrame:
    """Return the members of all leaves with multiple sets. ``bucket`` is the leaf's path hash."""
    shingle_sets = shingle_sets.select("node", "share", "tokens")
    paths = shingle_sets.selectExpr(
        "*", f"explode(sequence(1L, {num_trees})) AS bucket"
    )
    leaves, current_depth = [], 0
    for depth in TREE_DEPTHS:
        for _ in range(current_depth, depth):
            paths = _split_nodes(paths, threshold)
        members = store(filter_candidate_buckets(paths.drop("tokens")))
        current_depth = depth
        oversized = members.filter("blocks > 1")
        if depth == TREE_DEPTHS[-1] or oversized.isEmpty():
            break
        nodes_to_split = store(
            _find_heterogeneous_nodes(oversized.join(shingle_sets, "node"), threshold)
        )
        if nodes_to_split.isEmpty():
            break
        leaves.append(
            join_salted(
                with_salt(members, "node"), nodes_to_split, ["bucket"], "left_anti"
            )
        )
        paths = join_salted(with_salt(oversized, "node"), nodes_to_split, ["bucket"])
        paths = paths.select("bucket", "node").join(shingle_sets, "node")
    return reduce(DataFrame.unionByName, leaves, members)


def _find_heterogeneous_nodes(members: DataFrame, threshold: float) -> DataFrame:
    """Return the tree nodes with low mean pairwise similarity, along with their ``salts``.

    Each MinHash value is hashed to a random sign. The squared mean sign at a position estimates the
    probability that two members match there, which equals their mean similarity.
    """
    mean_signs = (
        f"avg(IF(hash({_minhash_at_sql(i)}) < 0, -1, 1))" for i in range(_CROWD_TOKENS)
    )
    similarity = (
        F.expr(" + ".join(f"pow({sign}, 2)" for sign in mean_signs)) / _CROWD_TOKENS
    )
    is_heterogeneous = (similarity < _CROWD_SIMILARITY * threshold).alias("is_mixed")
    nodes = (
        with_salt(members, "node")
        .groupBy("bucket")
        .agg(is_heterogeneous, collect_salts())
    )
    return nodes.filter("is_mixed").drop("is_mixed")


def _split_nodes(paths: DataFrame, threshold: float) -> DataFrame:
    """Assign each member of a node to one child per signature position the node selects."""
    scale = 1 << 20
    selects_two = (
        f"pmod(xxhash64(bucket), {scale}) < {round((1 / threshold - 1) * scale)}"
    )
    branches = paths.selectExpr(
        "*", f"explode(IF({selects_two}, array(1, 2), array(1))) AS choice"
    )
    minhash_sql = _minhash_at_sql(f"pmod(hash(bucket, choice), {NUM_MINHASHES})")
    return branches.withColumn(
        "bucket", F.expr(f"xxhash64(bucket, choice, {minhash_sql})")
    ).drop("choice")


def _minhash_at_sql(position: int | str) -> str:
    return f"substring(tokens, 1 + 2 * {position}, 2)"


def _word_shingles(length: int, texts: pa.Array) -> HashLists:
    return build_shingles(word_hashes(texts, fold_case=True), length)


def _compute_sketches(shingler, texts: pa.Array) -> pa.Array:
    """Compute each shingle set's size, 128-bit digest and MinHash signature (16 bits per value)."""
    shingle_sets = to_sorted_sets(shingler(texts))
    digests = np.ravel(
        [
            segment_sums(*shingle_sets),
            segment_sums(mix64(shingle_sets.values), shingle_sets.counts),
        ],
        order="F",
    )
    signatures = minhash_signatures(shingle_sets, NUM_MINHASHES).astype("<u2")
    return pa.StructArray.from_arrays(
        [
            shingle_sets.counts,
            to_list_array(digests.view(np.int64), np.full(len(texts), 2)),
            [signature.tobytes() for signature in signatures],
        ],
        ["n_shingles", "digest", "tokens"],
    )


def near_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words, threshold
    ).drop("key")


JOBS = (near_dedup,)
