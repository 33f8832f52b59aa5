import hashlib
import random

import pytest
from pyspark.sql import functions as F

from farehouse.llm import substring_dedup
from farehouse.llm.substring_dedup import (
    with_deduplicated_passages,
    drop_duplicate_passages,
)
from tests.llm.corpus import make_documents_df, generate_text, read_rows, split_words
from tests.support import sort_rows, collect_sorted


def brute_force_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words = split_words(text)
        passages = [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_starts = (
            start for start, passage in enumerate(passages) if passage in seen
        )
        removed_indices = {
            i for start in duplicate_starts for i in range(start, start + window)
        }
        seen.update(passages)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), remaining_words


def test_job_matches_brute_force_reference(spark, corpus_dir):
    expected = [
        (*counts, hashlib.sha256(" ".join(remaining_words).encode()).hexdigest())
        for *counts, remaining_words in brute_force_substring_dedup(
            read_rows(corpus_dir), 50
        )
    ]
    assert (
        collect_sorted(substring_dedup.substring_dedup(spark, corpus_dir)) == expected
    )


@pytest.mark.parametrize(("window", "first_probe"), [(13, 2), (1, 13)])
def test_handles_tied_and_repeated_probes_with_two_word_vocabulary(
    spark, window, first_probe
):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 70)))) for n in range(60)]
    deduped_df = with_deduplicated_passages(
        make_documents_df(spark, rows), "cut", window, first_probe
    )
    actual = collect_sorted(
        deduped_df, "doc_id", "cut.n_words", "cut.n_removed", "cut.text"
    )
    assert [(*row[:3], split_words(row[3])) for row in actual] == list(
        brute_force_substring_dedup(rows, window)
    )


def test_preserves_whitespace_and_handles_edge_case_rows(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    unchanged_rows = [
        (1, f"{passage} {short_passage} {passage}"),
        (6, f"x {short_passage} y"),
        (7, None),
        (8, ""),
    ]
    unchanged_rows += [(None, passage), unchanged_rows[0], (1, passage)]
    rows_to_dedup = [
        (2, f"a\n\n{passage}\tb  c\n"),
        (3, f"d\n{passage} \n"),
        (3, f"{passage} e"),
        (4, passage),
    ]
    docs_df = make_documents_df(
        spark, [*unchanged_rows, *rows_to_dedup, rows_to_dedup[0]]
    ).withColumn("n_chars", F.lit(-1).cast("bigint"))
    deduped_df = drop_duplicate_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        *unchanged_rows,
        (2, "a\n\nb  c\n"),
        (2, "a\n\nb  c\n"),
        (3, "d"),
        (3, "e"),
    ]
    assert collect_sorted(deduped_df, "doc_id", "text", "n_chars") == sort_rows(
        (doc_id, text, len(text or "")) for doc_id, text in expected
    )


def test_probe_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    probe_lengths = []
    original_survivors = substring_dedup._survivors

    def survivors_spy(candidates, window, lengths):
        probe_lengths.append(lengths[-1])
        return original_survivors(candidates, window, lengths)

    monkeypatch.setattr(substring_dedup, "_survivors", survivors_spy)
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {generate_text(99, 25)} {generate_text(n + 50, 60)}",
        )
        for n in range(10)
    ]
    assert substring_dedup.find_duplicate_windows(
        make_documents_df(spark, rows)
    ).isEmpty()
    assert probe_lengths == [13, 26]


def test_handles_empty_input(spark):
    assert drop_duplicate_passages(make_documents_df(spark, [])).isEmpty()
