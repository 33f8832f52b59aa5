import pytest
from pyspark.sql import functions as F

from farehouse.llm import exact_dedup
from farehouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import run_reference_sql, executed_plan, make_documents_df
from tests.support import assert_same_table, sort_rows, collect_sorted

ROWS = [(5, "a b"), (3, "ab"), (7, "a\tb"), (8, "A b"), (1, None), (2, ""), (4, "\n")]
ROWS += [(9, "twice"), (9, "twice"), (None, "twice"), (None, "alone")]
EXPECTED = [
    (None, None, 1, True),
    (None, 9, 3, False),
    (1, 4, 3, False),
    (2, 4, 3, False),
    (3, 5, 3, False),
    (4, 4, 3, True),
    (5, 5, 3, True),
    (7, 5, 3, False),
    (8, 8, 1, True),
    (9, 9, 3, False),
    (9, 9, 3, True),
]


def dedup_decisions(df):
    return collect_sorted(df, "doc_id", "keep_id", "group_size", "kept")


def test_exact_dedup_matches_reference_sql(spark, corpus_dir):
    actual = exact_dedup.exact_dedup(spark, corpus_dir)
    assert_same_table(actual.toArrow(), run_reference_sql("exact_dedup", corpus_dir))


@pytest.mark.parametrize("fan_in", [2, 3])
def test_keeps_one_row_per_group_by_longest_text_then_smallest_id(spark, fan_in):
    assert (
        dedup_decisions(find_exact_duplicates(make_documents_df(spark, ROWS), fan_in))
        == EXPECTED
    )


def test_resolves_hash_collisions_at_every_merge_level(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.xxhash64(text) % 2)
    assert (
        dedup_decisions(find_exact_duplicates(make_documents_df(spark, ROWS), fan_in=2))
        == EXPECTED
    )


def test_tree_merge_uses_sort_aggregate_without_python_udfs_or_shuffling_text(
    spark, corpus_dir
):
    entries = exact_dedup._build_entries(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    plan = executed_plan(exact_dedup.tree_merge(entries, fan_in=2))
    assert plan.count("Exchange") == 1 + 3
    assert "SortAggregate" in plan
    assert not any(name in plan for name in ("HashAggregate", "Python", "Arrow"))
    assert "string" not in entries.schema.simpleString()


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(None, "alone"), (4, "\n"), (5, "a b"), (8, "A b"), (9, "twice")]
    assert collect_sorted(deduplicated, "doc_id", "text", "key") == sort_rows(
        (*row, "key") for row in expected
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
