"""Similarity digests from statistically improbable features (Roussev, 2010).

Entropy is computed over a sliding window of bytes. The rarer a window's entropy is in the corpus,
the less likely the window is to appear in another text by chance. A window is selected as a feature
if it is the rarest in enough of the neighbourhoods that contain it. Selection depends only on
nearby bytes, so an edit does not affect features elsewhere. Features are inserted into a sequence
of Bloom filters, and digests are compared by their filters' bit overlap, corrected for chance.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.chunks import (
    chunked_udf,
    map_chunks,
    counts_to_offsets,
    concat_ranges,
)
from farehouse.llm.documents import read_documents, sanitize_text
from farehouse.llm.hashing import build_text_buffer, span_hashes, sliding_argmin

WINDOW_BYTES = 32
NEIGHBOURHOOD_SIZE = 64
MIN_POPULARITY = 16

FILTER_BYTES = 256
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5

# Entropy is scaled to 0-1000, where 1000 is a window's maximum. Windows below the minimum are
# repeated characters or separator lines: rare, but too similar across texts to be useful features.
_ENTROPIES, _LEAST_ENTROPY = 1001, 200
_FILTER_BITS = 8 * FILTER_BYTES


def fit_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy values by frequency across all windows in the corpus; the rarest has rank 0.

    Digests are comparable only if built with the same ranks. Ties, including all values when the
    input is empty, are broken by ascending entropy.
    """
    partial_counts = map_chunks(
        docs.select(sanitize_text()), _count_entropies, "entropy int, windows bigint"
    )
    histogram = np.zeros(_ENTROPIES)
    for entropy, count in partial_counts.groupBy("entropy").sum("windows").collect():
        histogram[entropy] = count
    histogram[:_LEAST_ENTROPY] = np.inf
    return np.argsort(np.argsort(histogram, kind="stable"))


def fingerprint(text: Column | str, rarity: np.ndarray) -> Column:
    """Compute a binary similarity digest, using 256 bytes for roughly every 6 KB of text.

    Null or empty text produces an empty digest. Text shorter than one window is treated as a single
    feature. Identical texts produce identical digests.
    """
    return chunked_udf(partial(_compute_digests, rarity), "binary")(
        F.coalesce(text, F.lit(""))
    )


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of features shared by two digests, from 0 to 1.

    The score is symmetric and is 1 for equal digests, even empty ones. Null is treated as empty.
    """
    return chunked_udf(_batch_similarity, "double")(left, right)


class _Windows:
    """Sliding windows over a batch of texts, padded so that no neighbourhood spans two texts."""

    def __init__(self, texts: pa.Array):
        padding = bytes(WINDOW_BYTES + NEIGHBOURHOOD_SIZE)
        data, starts, sizes = build_text_buffer(texts, padding)
        self.data = padding + data
        self.text_starts = starts + len(padding)
        counts = np.where(sizes >= WINDOW_BYTES, sizes - WINDOW_BYTES + 1, sizes > 0)
        self.starts = concat_ranges(self.text_starts, counts)
        self.entropies = window_entropies(np.frombuffer(self.data, np.uint8))[
            self.starts
        ]


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Compute the entropy of each sliding window. The first window must be one repeated byte.

    Each step updates only the counts of the outgoing and incoming bytes. The running sum uses
    integer arithmetic, so a window's result does not depend on the preceding data.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[:-distance] == data[distance:]).view(np.uint8)
        matches_after[:-distance] += is_equal
        matches_before[distance:] += is_equal
    counts = np.arange(1, WINDOW_BYTES + 1)
    scale = (_ENTROPIES - 1) << 10
    deficits = np.rint(
        scale * counts * np.log2(counts) / (WINDOW_BYTES * math.log2(WINDOW_BYTES))
    )
    deficit_deltas = np.diff(deficits, prepend=0).astype(np.int32)
    entropy_deltas = deficit_deltas.take(
        matches_after[:-WINDOW_BYTES]
    ) - deficit_deltas.take(matches_before[WINDOW_BYTES:])
    return np.cumulative_sum(entropy_deltas, dtype=np.int32, include_initial=True) >> 10


def _count_entropies(rows: pa.RecordBatch) -> dict:
    histogram = np.bincount(_Windows(rows["text"]).entropies)
    return {"entropy": np.flatnonzero(histogram), "windows": histogram[histogram > 0]}


def _compute_digests(rarity: np.ndarray, texts: pa.Array) -> list[bytes]:
    windows = _Windows(texts)
    ranks = np.full(len(windows.data), _ENTROPIES, np.uint16)
    ranks[windows.starts] = rarity.astype(np.uint16).take(windows.entropies)
    feature_starts = np.flatnonzero(
        np.bincount(sliding_argmin(ranks, NEIGHBOURHOOD_SIZE)) >= MIN_POPULARITY
    )
    text_indices = np.searchsorted(windows.text_starts, feature_starts, "right") - 1
    features = span_hashes(
        windows.data, feature_starts, np.full(len(feature_starts), WINDOW_BYTES)
    )
    unique_indices = np.sort(
        np.unique(features + text_indices.astype(np.uint64), return_index=True)[1]
    )
    features = features[unique_indices]
    counts = np.bincount(text_indices[unique_indices], minlength=len(texts))

    filter_offsets = counts_to_offsets(-(-counts // FEATURES_PER_FILTER))
    filter_indices = (
        concat_ranges(filter_offsets[:-1] * FEATURES_PER_FILTER, counts)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        features, bit_indices = np.divmod(features, _FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    return [
        digest.tobytes()
        for digest in np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])
    ]


def _batch_similarity(left: pa.Array, right: pa.Array) -> list[float]:
    return [
        _pair_similarity(a or b"", b or b"")
        for a, b in zip(left.to_pylist(), right.to_pylist())
    ]


def _pair_similarity(left: bytes, right: bytes) -> float:
    """Score two digests by each Bloom filter's maximum overlap with any filter in the other."""
    if left == right or not left or not right:
        return float(left == right)
    left_filters, right_filters = (
        [
            int.from_bytes(digest[offset : offset + FILTER_BYTES])
            for offset in range(0, len(digest), FILTER_BYTES)
        ]
        for digest in (left, right)
    )
    left_best = []
    right_best = [0.0] * len(right_filters)
    for left_filter in left_filters:
        overlaps = [
            _bloom_filter_overlap(left_filter, right_filter)
            for right_filter in right_filters
        ]
        left_best.append(max(overlaps))
        right_best = list(map(max, right_best, overlaps))
    return math.fsum(left_best + right_best) / sum(
        bloom.bit_count() for bloom in left_filters + right_filters
    )


def _bloom_filter_overlap(left: int, right: int) -> float:
    """Count the bits set in both filters, rescaled so that chance overlap scores zero."""
    min_bits, max_bits = sorted((left.bit_count(), right.bit_count()))
    expected = min_bits * max_bits / _FILTER_BITS
    cutoff = min(expected + 2 * math.sqrt(expected), min_bits - 1)
    return min_bits * (
        max((left & right).bit_count() - cutoff, 0) / (min_bits - cutoff)
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a similarity digest for each document."""
    docs = read_documents(spark, data_dir)
    return docs.select(
        "doc_id", fingerprint("text", fit_entropy_ranks(docs)).alias("fingerprint")
    )


JOBS = (fingerprint_documents,)
