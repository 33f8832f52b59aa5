import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm.fingerprints import (
    FILTER_BYTES,
    WINDOW_BYTES,
    fingerprint,
    fingerprint_documents,
    fit_entropy_ranks,
    digest_similarity,
    window_entropies,
)
from farehouse.sources.tables import create_small_df
from tests.llm.corpus import replace_words, make_documents_df, generate_text, read_rows
from tests.support import collect_sorted


def test_rolling_entropies_match_per_window_computation():
    data = (
        bytes(WINDOW_BYTES)
        + generate_text(1, 200).encode()
        + b"=" * 40
        + bytes(range(256))
    )
    window_counts = (
        Counter(data[i : i + WINDOW_BYTES]) for i in range(len(data) - WINDOW_BYTES + 1)
    )
    entropies = (
        sum(n * math.log2(WINDOW_BYTES / n) for n in counts.values()) / WINDOW_BYTES
        for counts in window_counts
    )
    expected = [1000 * entropy / math.log2(WINDOW_BYTES) for entropy in entropies]
    assert window_entropies(np.frombuffer(data, np.uint8)) == pytest.approx(
        expected, abs=1.01
    )


def test_identical_texts_have_identical_digests_across_corpus(spark, corpus_dir):
    digest_by_id = dict(collect_sorted(fingerprint_documents(spark, corpus_dir)))
    digest_by_text = {}
    for doc_id, text in read_rows(corpus_dir):
        digest = digest_by_id.pop(doc_id)
        assert digest_by_text.setdefault(text or "", digest) == digest
        assert len(digest) % FILTER_BYTES == 0 and any(digest) == bool(text)
    assert (
        not digest_by_id and max(map(len, digest_by_text.values())) > 50 * FILTER_BYTES
    )


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 600)
    other_text = generate_text(2, 600)
    long_text = generate_text(3, 20_000)
    cases = [
        (text, text, 1, 1),
        (None, "", 1, 1),
        ("short", "short", 1, 1),
        ("short", "other", 0, 0),
        (text, "", 0, 0),
        (text, other_text, 0, 0.05),
        ("short", long_text, 0, 0.05),
        (text, replace_words(text, 100, 400), 0.85, 0.999),
        (text, "a new start " + text, 0.85, 1),
        (text, text[:1700] + other_text[:1700], 0.3, 0.7),
        (long_text, long_text[:55_000] + generate_text(4, 10_000), 0.35, 0.65),
        (long_text, long_text[:-3000] + other_text, 0.9, 0.999),
    ]
    entropy_ranks = fit_entropy_ranks(
        make_documents_df(spark, [(1, text), (1, text), (None, long_text), (2, None)])
    )
    schema = {"a": "string", "b": "string", "least": "double", "most": "double"}
    digests = {name: fingerprint(name, entropy_ranks) for name in "ab"}
    pairs = create_small_df(spark, cases, schema).withColumns(digests)
    scores = pairs.select(
        "least", "most", digest_similarity("a", "b"), digest_similarity("b", "a")
    )
    for min_score, max_score, score_ab, score_ba in scores.collect():
        assert min_score <= score_ab == score_ba <= max_score


def test_handles_empty_input_and_null_digests(spark):
    empty_docs = make_documents_df(spark, [])
    assert empty_docs.select(
        fingerprint("text", fit_entropy_ranks(empty_docs))
    ).isEmpty()
    null_digest = F.lit(None).cast("binary")
    assert (
        spark.range(1).select(digest_similarity(null_digest, F.lit(b""))).first()[0]
        == 1
    )
