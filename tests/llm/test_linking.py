"""Tests for candidate linking, using synthetic texts in a single bucket."""

import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import pytest

from farehouse.llm import linking
from farehouse.llm.near_dedup import _word_shingles
from farehouse.llm.rare_shingles import build_rare_shingle_buckets
from farehouse.sources.tables import create_small_df
from farehouse.storage.scratch import materialize
from tests.llm.corpus import brute_force_components
from tests.support import collect_sorted

UNIGRAM_SHINGLES = partial(_word_shingles, 1)


def words(prefix, count):
    return [f"{prefix}-{i}" for i in range(count)]


def make_texts_df(spark, word_sets):
    rows = [(node, " ".join(word_set)) for node, word_set in enumerate(word_sets)]
    return materialize(
        create_small_df(spark, rows, {"node": "bigint", "text": "string"})
    )


@pytest.fixture
def outer_rows(monkeypatch):
    """Reduce the block size and record how many texts each call sends to the outer tiles."""
    row_counts = []
    original_outer_tiles = linking._outer_tiles

    def spy_outer_tiles(large_buckets):
        row_counts.append(original_outer_tiles(large_buckets).count())
        return original_outer_tiles(large_buckets)

    monkeypatch.setattr(linking, "TEXTS_PER_BLOCK", 8)
    monkeypatch.setattr(linking, "_outer_tiles", spy_outer_tiles)
    return row_counts


def test_large_sparse_bucket_matches_brute_force_without_comparing_all_pairs(
    spark, outer_rows
):
    rng = random.Random(1)
    template = words("template", 40)
    original = words("original", 40)
    non_duplicates = [template + words(f"stranger{i}", 7) for i in range(400)]
    near_duplicates = [tokens[:-3] for tokens in non_duplicates[:30]]
    # Each variant is a near duplicate of the original, but rarely of another variant.
    variants = [rng.sample(original, 36) + words(f"edit{i}", 4) for i in range(400)]
    chain = [words("chain", 100)[start : start + 18] for start in range(0, 80, 2)]
    dense = [rng.sample(words("dense", 13), 9) for _ in range(40)]
    word_sets = [*non_duplicates, *near_duplicates, *variants, original, *chain, *dense]

    texts = make_texts_df(spark, word_sets)
    members = materialize(
        linking.filter_candidate_buckets(
            texts.selectExpr("0L bucket", "node", "1 share")
        )
    )
    roots = dict(
        collect_sorted(
            linking.cluster_candidates(members, texts, UNIGRAM_SHINGLES, 0.8)
        )
    )
    min_node_by_root = {}
    actual = {
        node: min_node_by_root.setdefault(roots.get(node, node), node)
        for node in range(len(word_sets))
    }
    sets_by_node = dict(enumerate(map(set, word_sets)))
    assert actual == brute_force_components(
        sets_by_node, lambda intersection, union: 5 * intersection >= 4 * union
    )
    # All-pairs tiling would replicate each text more than 100 times.
    assert sum(outer_rows) < 5 * len(word_sets)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_every_similar_pair_shares_a_rare_shingle_bucket(spark, threshold):
    rng = random.Random(2)
    word_sets = [
        set(rng.sample(words("word", 22), rng.randint(1, 22))) for _ in range(200)
    ]
    buckets = [set() for _ in word_sets]
    members = build_rare_shingle_buckets(
        make_texts_df(spark, word_sets), UNIGRAM_SHINGLES, threshold, materialize
    )
    for node, bucket in collect_sorted(members, "node", "bucket"):
        buckets[node].add(bucket)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(word_sets)), 2)
        if len(word_sets[a] & word_sets[b])
        >= threshold * len(word_sets[a] | word_sets[b])
    ]
    assert similar_pairs and all(buckets[a] & buckets[b] for a, b in similar_pairs)
