"""A quality classifier: a factorisation machine (Rendle, 2010) over words, structure and metadata.

Each feature has a weight and a low-rank latent vector, and each pair of features in a text
contributes the dot product of their vectors. The pairwise sum is half the difference between the
squared sum and the sum of squares, so scoring is linear in the number of features. Features are
extracted on the executors; the model is fitted on a bounded sample, has a fixed size, and scores
the corpus without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.chunks import to_list_array, chunked_udf, parent_indices
from farehouse.llm.documents import read_documents, unique_column_name, sanitize_text
from farehouse.llm.quality_features import (
    NUM_FEATURES,
    NUM_HASH_BUCKETS,
    SparseRows,
    extract_text_features,
)
from farehouse.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000

# SQL expressions for metadata features. The default is just the order of magnitude of text size.
METADATA_EXPRS = ("floor(log2(1 + octet_length(coalesce(text, ''))))",)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}

_STEPS = 250
_BATCH_ROWS = 128
_LEARNING_RATE = 0.2
# Word features are numerous and sparse, so they get stronger L2 regularisation than the others.
_WORD_PENALTY, _OTHER_PENALTY = 1e-2, 1e-4


@dataclass(frozen=True)
class FactorisationMachine:
    """A model whose ``parameters`` has one column per feature: its weight, then its latent vector."""

    bias: float
    parameters: np.ndarray
    metadata: tuple[str, ...] = METADATA_EXPRS

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to ``parameters``."""
        probabilities, terms, totals = self._forward(rows)
        row_indices = parent_indices(rows.counts)
        gradients = totals[:, row_indices] - terms
        gradients[0] = 1
        gradients *= rows.values * ((probabilities - labels) / len(labels))[row_indices]
        return np.array(
            [
                np.bincount(rows.features, component, NUM_FEATURES)
                for component in gradients
            ]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        totals = rows.row_sums(terms)
        interactions = (totals[1:] ** 2 - rows.row_sums(terms[1:] ** 2)).sum(axis=0) / 2
        return (
            (1 + np.tanh((self.bias + totals[0] + interactions) / 2)) / 2,
            terms,
            totals,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = MAX_TRAINING_ROWS,
    rank: int = 8,
    metadata: Sequence[str] = METADATA_EXPRS,
) -> FactorisationMachine:
    """Fit on at most ``training_rows`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality``. Labels other than 0 and 1, null ids and ids without a
    document are ignored. Multiple labels for an id are averaged, and if an id has multiple texts,
    only one is used. With no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        training_rows
    )
    inputs = docs.select("doc_id", *_model_input_columns(metadata))
    features_udf = chunked_udf(
        _extract_feature_lists,
        "struct<features: array<smallint>, values: array<float>>",
    )
    sample = inputs.join(F.broadcast(sampled_labels), "doc_id")
    sample = sample.select(
        "doc_id", "label", features_udf(*inputs.columns[1:]).alias("row")
    )
    sample = sample.groupBy("doc_id", "label").agg(F.min("row").alias("row"))
    sample = sample.toArrow().sort_by("doc_id")
    if not sample.num_rows:
        return FactorisationMachine(
            0.0, np.zeros((1 + rank, NUM_FEATURES)), tuple(metadata)
        )
    features, values = sample["row"].combine_chunks().flatten()
    arrays = features.flatten(), values.flatten(), features.value_lengths()
    rows = SparseRows(*(array.to_numpy() for array in arrays))
    return fit_factorisation_machine(
        rows, sample["label"].to_numpy(), rank, tuple(metadata)
    )


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    rank: int,
    metadata: tuple[str, ...] = METADATA_EXPRS,
) -> FactorisationMachine:
    """Minimise the L2-regularised logistic loss with mini-batch AdaGrad and a fixed seed."""
    rng = np.random.default_rng(0)
    prior_log_odds = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    parameters = rng.normal(0, 0.02, (1 + rank, NUM_FEATURES))
    model = FactorisationMachine(prior_log_odds, parameters, metadata)
    penalty = np.where(
        np.arange(NUM_FEATURES) < NUM_HASH_BUCKETS, _WORD_PENALTY, _OTHER_PENALTY
    )
    squared_gradient_sum = np.full(parameters.shape, 1e-3)
    for _ in range(_STEPS):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        gradient = (
            model.gradient(rows.take(batch), labels[batch]) + penalty * parameters
        )
        squared_gradient_sum += gradient**2
        parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return model


def quality_score(model: FactorisationMachine) -> Column:
    """Return the probability that a document is high quality, from its text and metadata features.

    Null text is scored as an empty string, and null metadata is treated like any other value. Rows
    are scored independently, so identical rows get identical scores.
    """
    return chunked_udf(partial(_score_chunk, model), "double")(
        *_model_input_columns(model.metadata)
    )


def filter_by_quality_score(
    docs: DataFrame, model: FactorisationMachine, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose :func:`quality_score` is at least ``threshold``, preserving all columns."""
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, quality_score(model))
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def is_held_out() -> Column:
    """Flag the 20% of ids held out from training. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def fit_from_directory(
    spark: SparkSession, data_dir: str, training_rows: int = MAX_TRAINING_ROWS
) -> FactorisationMachine:
    """Fit a model on the documents and labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels", LABELS_SCHEMA).filter(~is_held_out())
    return fit_quality_model(read_documents(spark, data_dir), labels, training_rows)


def _model_input_columns(metadata: Sequence[str]) -> list[Column]:
    hashes = (F.xxhash64(F.lit(expr), F.expr(expr)) for expr in metadata)
    return [
        sanitize_text(),
        *(column.alias(f"metadata_{index}") for index, column in enumerate(hashes)),
    ]


def _extract_feature_lists(*inputs: pa.Array) -> pa.Array:
    rows = extract_text_features(*inputs)
    list_arrays = to_list_array(rows.features, rows.counts), to_list_array(
        rows.values, rows.counts
    )
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])


def _score_chunk(model: FactorisationMachine, *inputs: pa.Array) -> np.ndarray:
    return model.probabilities(extract_text_features(*inputs))


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = QUALITY_THRESHOLD,
    training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train the quality classifier on the labels and score every document."""
    score = quality_score(fit_from_directory(spark, data_dir, training_rows)).alias(
        "score"
    )
    scored = read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


JOBS = (quality_scores,)
