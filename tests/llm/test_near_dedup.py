import random
from itertools import pairwise

import numpy as np
import pytest

from farehouse.llm import linking, union_find
from farehouse.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    near_dedup,
    trees_for_recall,
)
from tests.llm.corpus import (
    replace_words,
    make_documents_df,
    brute_force_components,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import sort_rows, collect_sorted


def brute_force_near_dedup(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        shingles[doc_id] = {hash(tuple(words[i : i + shingle_size])) for i in starts}
    roots = brute_force_components(
        shingles,
        lambda intersection, union: 100 * intersection >= threshold_pct * union,
    )
    return sorted(
        (key, len(shingles[key]), roots[key], key == roots[key]) for key in shingles
    )


def test_near_dedup_matches_brute_force(spark, corpus_dir):
    assert collect_sorted(near_dedup(spark, corpus_dir)) == brute_force_near_dedup(
        read_rows(corpus_dir), 3, 85
    )


def test_large_clusters_chains_and_threshold_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "TEXTS_PER_BLOCK", 16)
    rng = random.Random(1)
    base_text = generate_text(1, 200)
    chain_words = generate_text(2, 400).split()
    texts = [
        replace_words(base_text, *rng.sample(range(200), rng.randint(0, 6)))
        for _ in range(250)
    ]
    texts += [replace_words(text, 7, 90) for text in texts[:60]]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    # These share most of their words but fall well below the threshold, forcing tree node splits.
    shared_prefix_texts = [
        f"{generate_text(3, 100)} {generate_text(seed, 60)}" for seed in range(300, 600)
    ]
    texts += [
        *shared_prefix_texts,
        *(replace_words(text, 110, 150) for text in shared_prefix_texts[:40]),
    ]
    for seed in range(100, 200):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    actual = find_near_duplicates(make_documents_df(spark, rows)).drop("key")
    assert collect_sorted(actual) == brute_force_near_dedup(rows, 5, 80)


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    text = generate_text(3, 100)
    rows = [
        (4, text),
        (4, text),
        (None, text),
        (9, replace_words(text, 50)),
        (9, "Other words"),
    ]
    rows += [
        (10, "other  WORDS"),
        (None, "no id"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, " "),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted(deduplicated, "doc_id", "text") == sort_rows(
        [(None, "no id"), (1, None), (2, ""), (3, " "), (4, text), (9, "Other words")]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert trees_for_recall(1, 0.999) == 1
    assert trees_for_recall(0.85, 0.9) < trees_for_recall(0.85, 0.999)
    assert trees_for_recall(0.85, 0.999) < trees_for_recall(0.7, 0.999)
    with pytest.raises(ValueError):
        trees_for_recall(0.85, 1)


def test_union_find_merges_chains_and_hubs_across_shards(integers, monkeypatch):
    monkeypatch.setattr(union_find, "LINKS_PER_SHARD", 50)
    chains = [
        list(range(0, 3000, 10)),
        random.Random(2).sample(range(5000, 5300), 300),
        [-1, -2],
    ]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges += [(9000, leaf) for leaf in range(9001, 9400)] + [
        (7, 7),
        (8, None),
        (-2, -1),
    ]
    nodes, roots = np.transpose(
        collect_sorted(union_find.find_roots(integers("src dst", edges)))
    )
    components = sorted(nodes[roots == root].tolist() for root in set(roots))
    assert components == sorted(map(sorted, [*chains, range(9000, 9400)]))
