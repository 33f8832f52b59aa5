import random

from pyspark.sql import functions as F

from farehouse.llm import linking
from farehouse.llm.documents import WHITESPACE
from farehouse.llm.line_dedup import bands_for_recall, drop_duplicate_lines, line_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_documents_df,
    brute_force_components,
    generate_text,
    write_documents,
)
from tests.support import sort_rows, collect_sorted


def brute_force_line_dedup(rows):
    shingles = {}
    for doc_id, text in rows:
        for line_number, line in enumerate((text or "").split("\n")):
            line = line.strip(WHITESPACE)
            starts = range(max(len(line) - 8, 0) + 1) if line else ()
            shingles[doc_id, line_number] = {line[i : i + 8] for i in starts}
    roots = brute_force_components(
        shingles, lambda intersection, union: 5 * intersection >= 4 * union
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for i, line in enumerate(lines) if roots[doc_id, i] == (doc_id, i)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_dedup_matches_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(linking, "TEXTS_PER_BLOCK", 16)
    rng = random.Random(3)
    base_lines = [generate_text(seed, 50) for seed in range(30)]

    def generate_line():
        base = base_lines[0] if rng.random() < 1 / 3 else rng.choice(base_lines)
        edited = replace_words(base, *rng.sample(range(50), rng.randint(0, 3)))
        return rng.choice(
            [
                edited,
                edited,
                edited,
                f" {base}\r",
                "",
                "Menu",
                generate_text(rng.random(), 9),
            ]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(150)
    ]
    long_line = generate_text(99, 60_000)
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_line,
                replace_words(long_line, 5),
            ]
        )
    )
    expected = sorted(brute_force_line_dedup(rows))
    assert (
        collect_sorted(line_dedup(spark, write_documents(tmp_path, rows))) == expected
    )
    assert expected[-1][1:] == ("", 1, 1)


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (2, "a\n\nb\na"),
        (2, "a\n\nb\na"),
        (None, "b\nc"),
        (3, "b\n\n\nd\n"),
        (1, None),
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    deduplicated = drop_duplicate_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted(deduplicated, "doc_id", "text", "n_chars") == sort_rows(
        [
            (None, "c", 1),
            (1, "", 0),
            (2, "a\n\nb", 4),
            (2, "a\n\nb", 4),
            (3, "\n\nd\n", 4),
        ]
    )


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(make_documents_df(spark, [])).isEmpty()


def test_bands_for_recall_returns_minimum_band_count():
    assert bands_for_recall(0.8, 0.998, band_rows=4) == 12
    assert bands_for_recall(1, 0.998, band_rows=4) == 1
