"""Feature extraction for the quality classifier: hashed words, text statistics and metadata."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farehouse.llm.chunks import counts_to_offsets, parent_indices, concat_ranges
from farehouse.llm.hashing import (
    HashLists,
    build_text_buffer,
    build_shingles,
    span_hashes,
    word_hashes,
    word_spans,
)

# Feature indices fall into three ranges of this size: words, statistics and metadata.
NUM_HASH_BUCKETS = 1 << 13
NUM_FEATURES = 3 * NUM_HASH_BUCKETS

_BINS_PER_STATISTIC = 12
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(128, 256)),
)


class SparseRows(NamedTuple):
    """Sparse rows stored as flat arrays of feature indices and values. No row may be empty."""

    features: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        entry_indices = concat_ranges(
            counts_to_offsets(self.counts)[row_indices], self.counts[row_indices]
        )
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            self.counts[row_indices],
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row along the last axis."""
        return np.add.reduceat(terms, counts_to_offsets(self.counts)[:-1], axis=-1)


def extract_text_features(texts: pa.Array, *metadata: pa.Array) -> SparseRows:
    """Build sparse features from texts and hashed ``metadata``. Word features have unit L2 norm."""
    words = word_hashes(texts, fold_case=True)
    flat_indices = parent_indices(words.counts) * NUM_HASH_BUCKETS + (
        words.values % NUM_HASH_BUCKETS
    ).astype(np.int64)
    flat_indices, term_counts = np.unique(flat_indices, return_counts=True)
    word_rows, word_features = np.divmod(flat_indices, NUM_HASH_BUCKETS)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, word_rows, term_counts)

    # Encode each statistic both as a continuous value and as a one-hot bin.
    statistics = np.sqrt(
        np.clip(_compute_text_statistics(texts, words, max_term_counts), 0, 1)
    )
    stat_features = NUM_HASH_BUCKETS + np.arange(statistics.shape[1]) * (
        _BINS_PER_STATISTIC + 2
    )
    bin_features = (
        stat_features + 1 + (statistics * _BINS_PER_STATISTIC).astype(np.int64)
    )
    indicators = np.column_stack(
        [
            bin_features,
            *(
                2 * NUM_HASH_BUCKETS + column.to_numpy() % NUM_HASH_BUCKETS
                for column in metadata
            ),
        ]
    )
    other_features = np.hstack(
        [np.broadcast_to(stat_features, statistics.shape), indicators]
    )
    other_values = np.hstack(
        [statistics, np.full(indicators.shape, indicators.shape[1] ** -0.5)]
    )

    row_indices = np.concatenate(
        [word_rows, np.repeat(np.arange(len(texts)), other_features.shape[1])]
    )
    features = np.concatenate([word_features, other_features.ravel()])
    values = np.concatenate(
        [np.sqrt(term_counts / words.counts[word_rows]), other_values.ravel()]
    )
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        features[order].astype(np.int16),
        values[order].astype(np.float32),
        np.bincount(row_indices),
    )


def _compute_text_statistics(
    texts: pa.Array, words: HashLists, max_term_counts: np.ndarray
) -> np.ndarray:
    """Return one row of ratios and lengths per text, scaled to lie mostly between 0 and 1."""
    data, starts, sizes = build_text_buffer(texts, padding=b"\n" * 8)
    line_starts, line_ends = word_spans(data, separators=b"\n")
    n_lines = np.diff(np.searchsorted(line_starts, starts), append=len(line_starts))
    lines = HashLists(span_hashes(data, line_starts, line_ends - line_starts), n_lines)
    byte_arrays = (
        np.frombuffer(data, np.uint8, size, start) for start, size in zip(starts, sizes)
    )
    byte_counts = np.array([np.bincount(text, minlength=256) for text in byte_arrays])
    n_words = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            *(
                byte_counts[:, list(byte_class)].sum(axis=1) / np.maximum(sizes, 1)
                for byte_class in _BYTE_CLASSES
            ),
            *map(_duplicate_fraction, (words, build_shingles(words, 3), lines)),
            max_term_counts / n_words,
            sizes / n_words / 20,
            n_words / np.maximum(n_lines, 1) / 200,
            np.log2(n_words) / 20,
        ]
    )


def _duplicate_fraction(items: HashLists) -> np.ndarray:
    """Return the fraction of each text's items that duplicate an earlier one."""
    keys = np.sort(
        parent_indices(items.counts) << 40
        | (items.values >> np.uint64(24)).astype(np.int64)
    )
    duplicate_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(items.counts)
    )
    return duplicate_counts / np.maximum(items.counts, 1)
