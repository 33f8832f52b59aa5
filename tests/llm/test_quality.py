import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farehouse.llm.quality import (
    LABELS_SCHEMA,
    FactorisationMachine,
    fit_factorisation_machine,
    fit_from_directory,
    fit_quality_model,
    filter_by_quality_score,
    quality_score,
    quality_scores,
)
from farehouse.llm.quality_features import (
    NUM_FEATURES,
    NUM_HASH_BUCKETS,
    SparseRows,
    extract_text_features,
)
from farehouse.sources.tables import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_rows,
    write_documents,
)
from tests.support import read_input_rows, collect_sorted


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_scores_all_documents_and_predicts_held_out_labels(spark, corpus_dir):
    scores_by_id = {
        row[0]: row[1:] for row in collect_sorted(quality_scores(spark, corpus_dir))
    }
    assert sorted(scores_by_id) == sorted(doc_id for doc_id, _ in read_rows(corpus_dir))
    for doc_id, (held_out, score, predicted) in scores_by_id.items():
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    labels = [
        row
        for row in read_input_rows(corpus_dir, "labels")
        if is_held_out(row["doc_id"])
    ]
    for quality in (0, 1):
        predictions = [
            scores_by_id[row["doc_id"]][2]
            for row in labels
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = write_documents(tmp_path, [(n, generate_text(n, 20)) for n in range(40)])
    models = []
    for held_out_label in (0, 1):
        quality = pa.array(
            [held_out_label if is_held_out(n) else n % 2 for n in range(40)], pa.int32()
        )
        pq.write_table(
            pa.table({"doc_id": range(40), "quality": quality}),
            tmp_path / "labels.parquet",
        )
        models.append(fit_from_directory(spark, data_dir, training_rows=20))
    assert np.array_equal(models[0].parameters, models[1].parameters)


def test_linear_time_score_matches_pairwise_sum():
    model = FactorisationMachine(
        0.3, np.random.default_rng(1).normal(0, 0.2, (5, NUM_FEATURES))
    )
    row = extract_text_features(pa.array([generate_text(1, 30)]))
    terms = (model.parameters[:, row.features] * row.values).T
    margin = (
        0.3 + terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    )
    assert model.probabilities(row) == pytest.approx([1 / (1 + np.exp(-margin))])


def test_feature_interactions_learn_xor():
    features = NUM_HASH_BUCKETS + np.array([0, 2, 0, 3, 1, 2, 1, 3])
    rows = SparseRows(features, np.ones(8), np.full(4, 2))
    xor_labels = np.array([0, 1, 1, 0])
    model = fit_factorisation_machine(rows, xor_labels, rank=4)
    assert model.probabilities(rows) == pytest.approx(xor_labels, abs=0.1)


def test_handles_metadata_invalid_labels_duplicates_and_column_collisions(spark):
    rows = [(n, "same text") for n in range(20)] + [(0, "same text"), (None, None)]
    docs_df = make_documents_df(spark, rows).withColumn(
        "site", F.when(F.col("doc_id") % 2 == 0, "good")
    )
    labels = [(n, 1 - n % 2) for n in range(20)] + [
        (2, 1),
        (3, None),
        (None, 1),
        (5, 7),
        (99, 0),
    ]
    model = fit_quality_model(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA), metadata=["site"]
    )
    filtered_df = filter_by_quality_score(docs_df, model, threshold=0.7)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted(filtered_df, "doc_id", "score") == [
        (n, "score") for n in [0, *range(0, 20, 2)]
    ]


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        collect_sorted(
            make_documents_df(spark, [(1, None), (2, "a")]).select(quality_score(model))
        )
        == [(0.5,)] * 2
    )
    assert filter_by_quality_score(make_documents_df(spark, []), model).isEmpty()
