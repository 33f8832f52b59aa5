"""Vectorized hashing of words, sliding windows and sets over batches of texts.

All hashes depend only on the input bytes, so they are stable across tasks, machines and runs.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farehouse.llm.chunks import is_run_start, counts_to_offsets, concat_ranges
from farehouse.llm.documents import WHITESPACE

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TextBuffer(NamedTuple):
    """A batch of UTF-8 texts in one contiguous buffer, each followed by padding."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray


class HashLists(NamedTuple):
    """One list of 64-bit hashes per text, stored as a flat array with per-text counts."""

    values: np.ndarray
    counts: np.ndarray


Shingler = Callable[[pa.Array], HashLists]


def build_text_buffer(column: pa.Array, padding: bytes = b" " * 8) -> TextBuffer:
    """Concatenate texts. ``padding`` needs at least 8 bytes, the :func:`span_hashes` read size."""
    texts = column.cast(pa.large_binary()).to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return TextBuffer(
        padding.join(texts) + padding,
        counts_to_offsets(sizes + len(padding))[:-1],
        sizes,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each list of hashes, wrapping on overflow."""
    prefix_sums = np.cumulative_sum(values, include_initial=True)
    return np.diff(prefix_sums[counts_to_offsets(counts)])


def span_hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span of a padded buffer."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    block_counts = (sizes + 7) >> 3
    block_offsets = concat_ranges(np.zeros_like(block_counts), block_counts) << 3
    bytes_left = (np.repeat(sizes, block_counts) - block_offsets).astype(np.uint64)
    blocks = uint64_view[np.repeat(starts, block_counts) + block_offsets] << (
        64 - 8 * np.minimum(bytes_left, 8)
    )
    return segment_sums(mix64(blocks + bytes_left * _GOLDEN_GAMMA), block_counts)


def word_spans(data: bytes, separators: bytes = WHITESPACE.encode()) -> np.ndarray:
    """Return the start and end offsets of separator-delimited words as a two-row array."""
    table = bytearray(b"\1" * 256)
    for byte in separators:
        table[byte] = 0
    in_word = np.frombuffer(b"\0" + data.translate(table) + b"\0", bool)
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T


def word_hashes(
    column: pa.Array, fold_case: bool, separators: bytes = WHITESPACE.encode()
) -> HashLists:
    """Hash each text's words. ``fold_case`` lowercases A-Z; ``separators`` must include a space."""
    texts = build_text_buffer(column)
    data = texts.data.lower() if fold_case else texts.data
    starts, ends = word_spans(data, separators)
    counts = np.diff(np.searchsorted(starts, texts.starts), append=len(starts))
    return HashLists(span_hashes(data, starts, ends - starts), counts)


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values."""
    multiplier = int(_GOLDEN_GAMMA)
    for step in _doubling_steps(window_size):
        multiplier = multiplier * int(_MIX_MULTIPLIERS[0]) % 2**64 | 3
        values, right = values[:-step] * np.uint64(multiplier), values[step:]
        values += right
    return mix64(values)


def sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum of each sliding window. Values must fit in 32 bits."""
    packed = values.astype(np.uint64) << np.uint64(32) | np.arange(
        len(values), dtype=np.uint64
    )
    for step in _doubling_steps(window_size):
        packed = np.minimum(packed[:-step], packed[step:])
    return (packed & np.uint64(0xFFFFFFFF)).view(np.int64)


def build_shingles(tokens: HashLists, size: int) -> HashLists:
    """Hash each text's ``size``-token shingles. A shorter text has one; an empty text has none."""
    counts = np.where(
        tokens.counts >= size, tokens.counts - size + 1, tokens.counts > 0
    )
    starts = counts_to_offsets(tokens.counts)[:-1]
    hashes = window_hashes(np.pad(tokens.values, (0, size - 1)), size)

    is_short = (tokens.counts > 0) & (tokens.counts < size)
    positions = concat_ranges(
        np.zeros(is_short.sum(), np.int64), tokens.counts[is_short]
    )
    short_text_tokens = tokens.values[
        positions + np.repeat(starts[is_short], tokens.counts[is_short])
    ]
    hashes[starts[is_short]] = segment_sums(
        mix64(mix64(short_text_tokens) + positions.view(np.uint64)),
        tokens.counts[is_short],
    )

    is_shingle = np.ones(len(hashes), bool)
    is_shingle[concat_ranges(starts + counts, tokens.counts - counts)] = False
    return HashLists(hashes[is_shingle], counts)


def to_sorted_sets(lists: HashLists) -> HashLists:
    """Sort each hash list in ascending order and remove duplicates."""
    sorted_lists = (
        np.sort(hashes)
        for hashes in np.split(lists.values, counts_to_offsets(lists.counts)[1:-1])
    )
    deduped_lists = [hashes[is_run_start(hashes)] for hashes in sorted_lists]
    return HashLists(
        np.concatenate(deduped_lists),
        np.array([len(hashes) for hashes in deduped_lists]),
    )


def minhash_signatures(sets: HashLists, n_hashes: int) -> np.ndarray:
    """Return one MinHash signature of ``n_hashes`` values per set, all zeros for an empty set."""
    multipliers = mix64(np.arange(n_hashes, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    values = sets.values.astype(np.uint32)
    is_nonempty = sets.counts > 0
    starts = counts_to_offsets(sets.counts)[:-1][is_nonempty]
    signatures = np.zeros((len(is_nonempty), n_hashes), np.uint32)
    # Each hash function multiplies the previous values in place, which keeps them in the CPU cache.
    for i, multiplier in enumerate(multipliers):
        values *= multiplier
        signatures[is_nonempty, i] = np.minimum.reduceat(values, starts)
    return signatures


def _doubling_steps(window_size: int) -> Iterator[int]:
    """Yield the offsets for merging window pairs up to ``window_size``; the last may overlap."""
    covered = 1
    while covered < window_size:
        yield min(covered, window_size - covered)
        covered *= 2
