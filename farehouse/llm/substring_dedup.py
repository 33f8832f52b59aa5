"""Remove passages duplicated from earlier documents, doubling the probe length at each level.

A window of words can only be a duplicate if every n-gram within it is. Each window is therefore
first tested with a short n-gram, its probe. Only duplicated probes are doubled in length and tested
again, until no candidates remain or the probe covers the whole window. Longer duplicates are chains
of duplicate windows and need no extra level.

A window's initial probe is its minimiser, the n-gram with the smallest hash. Identical windows
select the same one, so no duplicate is missed; neighbouring windows usually share it, so the level
that scans the whole corpus shuffles one hash per twenty words.

Each level is a single aggregation that prunes probes that cannot have come from another document.
Windows that are never pruned are duplicates. A passage found in a third of all documents is thus
reduced map-side to one row per task before the shuffle, and is never used as a join key.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.chunks import (
    to_list_array,
    chunked_udf,
    is_run_start,
    map_chunks,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from farehouse.llm.documents import (
    attach,
    document_key,
    read_documents,
    unique_column_name,
    sanitize_text,
    with_text,
    workspace,
)
from farehouse.llm.hashing import window_hashes, sliding_argmin, word_hashes, word_spans
from farehouse.storage.scratch import materialize

WINDOW_WORDS = 50
INITIAL_PROBE_LENGTH = 13

# Runs of consecutive windows, stored as flattened (start word index, window count) pairs.
_RUNS_SCHEMA = "array<int>"
_DEDUP_RESULT_SCHEMA = "struct<text: string, n_words: bigint, n_removed: bigint>"


def find_duplicate_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    initial_probe_length: int = INITIAL_PROBE_LENGTH,
) -> DataFrame:
    """Return ``key`` and ``runs`` for each document with windows also found under a smaller id."""
    if min(window, initial_probe_length) < 1:
        raise ValueError("windows and probes need at least one word")
    lengths = [min(initial_probe_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))

    candidates = docs.filter("doc_id IS NOT NULL").select(
        document_key(), sanitize_text(), F.lit(None).cast(_RUNS_SCHEMA).alias("runs")
    )
    with workspace(docs.sparkSession) as store:
        for level in range(1, len(lengths) + 1):
            candidates = store(_survivors(candidates, window, lengths[:level]))
            if candidates.isEmpty():
                break
        return materialize(candidates.select("key", "runs").distinct())


def with_deduplicated_passages(
    docs: DataFrame,
    output: str = "cut",
    window: int = WINDOW_WORDS,
    initial_probe_length: int = INITIAL_PROBE_LENGTH,
) -> DataFrame:
    """Add or replace ``output``, a struct column of ``text``, ``n_words`` and ``n_removed``.

    A word is removed if it lies within ``window`` consecutive words that also appear in the original
    text of a document with a smaller id. Words are split on ASCII whitespace and compared verbatim,
    using 96-bit window hashes. Retained text keeps its whitespace. Null, empty and short texts are
    unchanged. Rows with the same id are not deduplicated against each other, and rows with a null
    id neither lose words nor cause removals elsewhere. Empty input returns no rows.
    """
    runs_col = unique_column_name(docs, f"{output}_runs")
    docs_with_runs = attach(
        docs,
        find_duplicate_windows(docs, window, initial_probe_length),
        "runs",
        runs_col,
    )
    remove_runs_udf = chunked_udf(
        partial(_remove_runs_from_texts, window), _DEDUP_RESULT_SCHEMA
    )
    return docs_with_runs.withColumn(
        output, remove_runs_udf(F.make_valid_utf8("text"), runs_col)
    ).drop(runs_col)


def drop_duplicate_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Rewrite ``text`` using :func:`with_deduplicated_passages`; drop rows that lose every word."""
    result_col = unique_column_name(docs, "cut")
    result = F.col(result_col)
    docs = with_deduplicated_passages(docs, result_col, window)
    docs = docs.filter(
        (result["n_removed"] == 0) | (result["n_removed"] < result["n_words"])
    )
    return with_text(docs, result["text"]).drop(result_col)


def _survivors(candidates: DataFrame, window: int, lengths: Sequence[int]) -> DataFrame:
    """Return the candidates that still have windows after pruning at probe length ``lengths[-1]``."""
    probes = map_chunks(
        candidates.select("key.doc_id", "text", "runs"),
        partial(_explode_probes, window, lengths),
        "doc_id bigint, probe bigint, checksum int",
    )
    doc_id_ranges = probes.groupBy("probe", "checksum").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    if lengths[-1] < window:
        # Don't prune a duplicated probe's first document yet: later ones must match against it.
        doc_id_ranges = doc_id_ranges.filter("doc_id = last_id")
    pruned_probes = doc_id_ranges.groupBy("doc_id").agg(
        F.collect_list("probe").alias("cleared")
    )

    remaining_runs_udf = chunked_udf(
        partial(_remaining_candidate_runs, window, lengths), _RUNS_SCHEMA
    )
    return (
        candidates.withColumn("doc_id", F.col("key.doc_id"))
        .join(pruned_probes.hint("shuffle_hash"), "doc_id", "left")
        .select(
            "key", "text", remaining_runs_udf("text", "runs", "cleared").alias("runs")
        )
        .filter(F.size("runs") > 0)
    )


class _Probes:
    """The candidate windows in a batch of texts, and each window's probe at one level."""

    def __init__(
        self, window: int, lengths: Sequence[int], texts: pa.Array, runs: pa.Array
    ):
        self.words, n_words = word_hashes(texts, fold_case=False)
        self.first_word = counts_to_offsets(n_words)[:-1]
        if len(lengths) == 1:
            text_indices = np.arange(len(texts))
            run_starts = 0
            run_lengths = np.maximum(n_words - window + 1, 0)
        else:
            text_indices = parent_indices(runs.value_lengths().to_numpy() // 2)
            run_starts, run_lengths = runs.flatten().to_numpy().reshape(-1, 2).T
        self.text = np.repeat(text_indices, run_lengths)
        self.start = concat_ranges(
            self.first_word[text_indices] + run_starts, run_lengths
        )

        initial_hashes = window_hashes(self.words, lengths[0])
        self.at = sliding_argmin(
            initial_hashes >> np.uint64(32), window - lengths[0] + 1
        )[self.start]
        for prev_length, next_length in pairwise(lengths):
            left_extended = np.maximum(self.start, self.at + prev_length - next_length)
            self.at = np.where(
                self.at + next_length <= self.start + window, self.at, left_extended
            )
        level_hashes = (
            initial_hashes
            if len(lengths) == 1
            else window_hashes(self.words, lengths[-1])
        )
        self.hash = level_hashes[self.at].view(np.int64)


def _explode_probes(window: int, lengths: Sequence[int], rows: pa.RecordBatch) -> dict:
    probes = _Probes(window, lengths, rows["text"], rows["runs"])
    is_new_probe = is_run_start(probes.at)
    prefix_sums = np.cumulative_sum(probes.words, include_initial=True)
    checksums = (
        prefix_sums[probes.at[is_new_probe] + lengths[-1]]
        - prefix_sums[probes.at[is_new_probe]]
    )
    return {
        "doc_id": rows["doc_id"].take(probes.text[is_new_probe]),
        "probe": probes.hash[is_new_probe],
        "checksum": checksums.astype(np.int32),
    }


def _remaining_candidate_runs(
    window: int,
    lengths: Sequence[int],
    texts: pa.Array,
    runs: pa.Array,
    cleared: pa.Array,
) -> pa.Array:
    probes = _Probes(window, lengths, texts, runs)
    pruned_text_indices = parent_indices(
        cleared.value_lengths().fill_null(0).to_numpy()
    )
    is_new_probe = is_run_start(probes.at)
    is_pruned = np.isin(
        (probes.hash + probes.text)[is_new_probe],
        cleared.flatten().to_numpy() + pruned_text_indices,
    )
    is_candidate = ~is_pruned[np.cumsum(is_new_probe) - 1]

    text_indices = probes.text[is_candidate]
    starts = probes.start[is_candidate]
    run_offsets = np.flatnonzero(
        is_run_start(starts - np.arange(len(starts))) | is_run_start(text_indices)
    )
    run_pairs = [
        starts[run_offsets] - probes.first_word[text_indices[run_offsets]],
        np.diff(run_offsets, append=len(starts)),
    ]
    runs_per_text = np.bincount(text_indices[run_offsets], minlength=len(texts))
    return to_list_array(
        np.ravel(run_pairs, order="F").astype(np.int32), 2 * runs_per_text
    )


def _remove_runs_from_texts(
    window: int, texts: pa.Array, runs: pa.Array
) -> list[tuple]:
    texts = texts.cast(pa.large_binary()).to_pylist()
    return [
        _remove_runs(text, text_runs or (), window)
        for text, text_runs in zip(texts, runs.to_pylist())
    ]


def _remove_runs(
    text: bytes | None, runs: Sequence[int], window: int
) -> tuple[bytes | None, int, int]:
    starts, ends = word_spans(text or b"")
    if not runs:
        return text, len(starts), 0
    starts = np.append(starts, len(text))
    parts = []
    next_byte = 0
    next_word = 0
    n_removed = 0
    for run_start, run_length in zip(runs[::2], runs[1::2]):
        end_word = run_start + run_length + window - 1
        parts.append(text[next_byte : starts[run_start]])
        n_removed += end_word - max(run_start, next_word)
        next_byte, next_word = starts[end_word], end_word
    deduplicated_text = b"".join(parts) + text[next_byte:]
    return (
        deduplicated_text.rstrip() if next_word == len(ends) else deduplicated_text,
        len(ends),
        n_removed,
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, window: int = WINDOW_WORDS
) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    deduplicated = with_deduplicated_passages(
        read_documents(spark, data_dir), window=window
    )
    # Skip single spaces: they make up nearly all separators and need no replacement.
    normalised_text = F.trim(
        F.regexp_replace(sanitize_text("cut.text"), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


JOBS = (substring_dedup,)
