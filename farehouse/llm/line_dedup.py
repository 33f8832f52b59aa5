"""Exact and near-duplicate line removal across a corpus using MinHash LSH.

Identical lines are deduplicated first. Each distinct line gets a MinHash signature of its character
shingles, split into bands; lines that share a band are candidate pairs. Candidates are verified by
exact Jaccard similarity, distributed union-find groups the matches into connected components, and
the first occurrence in the corpus is kept for each component.

Documents are joined to the line numbers to keep rather than the lines to drop, so a very frequent
line never becomes a skewed join key.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.chunks import map_chunks
from farehouse.llm.documents import (
    WHITESPACE,
    attach,
    document_key,
    read_documents,
    unique_column_name,
    sanitize_text,
    with_text,
    workspace,
)
from farehouse.llm.hashing import (
    HashLists,
    Shingler,
    minhash_signatures,
    mix64,
    build_shingles,
)
from farehouse.llm.linking import (
    block_weight,
    cluster_candidates,
    filter_candidate_buckets,
)
from farehouse.storage.scratch import Materializer, materialize, scratch_tables

# Bucket a few bands per pass to keep the shuffle smaller than the input text.
BANDS_PER_PASS = 4


def find_first_line_occurrences(
    docs: DataFrame,
    shingle_chars: int = 8,
    threshold: float = 0.8,
    recall: float = 0.998,
    band_rows: int = 4,
) -> DataFrame:
    """Return, per document ``key``, the ``numbers`` of lines that occur first in their component.

    ``recall`` is the probability that a pair exactly at the threshold shares a band of ``band_rows``
    hashes. More rows per band produce fewer false positives but require more bands.
    """
    num_bands = bands_for_recall(threshold, recall, band_rows)
    shingler = partial(_character_shingles, shingle_chars)
    with workspace(docs.sparkSession) as store:
        lines = store(_distinct_lines(docs))
        candidates = _build_lsh_buckets(lines, shingler, num_bands, band_rows, store)
        texts = lines.join(
            candidates.select("node").hint("shuffle_hash"), "node", "left_semi"
        )
        roots = cluster_candidates(
            candidates, store(texts.select("node", "text")), shingler, threshold
        )
        components = lines.join(roots, "node", "left").groupBy(
            F.coalesce("root", "node")
        )
        first_occurrences = components.agg(F.min("first").alias("first")).select(
            "first.*"
        )
        return materialize(
            first_occurrences.groupBy("key").agg(
                F.collect_list("number").alias("numbers")
            )
        )


def with_deduplicated_lines(
    docs: DataFrame, output: str = "cut", **settings: float
) -> DataFrame:
    """Add or replace the struct ``output``: deduplicated ``text``, ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared after trimming ASCII whitespace; a line shorter than
    a shingle counts as one shingle. Each component keeps the line with the lowest document id
    (nulls last), then the lowest line number, so duplicates within a document are removed too.
    Blank lines are always kept, so null or empty text yields an empty text with one line. Duplicate
    rows get the same result, and empty input returns no rows. ``settings`` are passed to
    :func:`find_first_line_occurrences`.
    """
    numbers_col, lines_col = (
        unique_column_name(docs, f"{output}_{suffix}")
        for suffix in ("numbers", "lines")
    )
    docs = attach(
        docs, find_first_line_occurrences(docs, **settings), "numbers", numbers_col
    )
    docs = docs.withColumn(lines_col, _split_lines())
    blank_numbers = F.array_compact(
        F.transform(lines_col, lambda line, i: F.when(_is_blank(line), i))
    )
    retained_numbers = F.sort_array(
        F.concat(F.coalesce(numbers_col, F.array().cast("array<int>")), blank_numbers)
    )
    docs = docs.withColumn(numbers_col, retained_numbers)
    result = F.struct(
        F.array_join(
            F.transform(numbers_col, lambda i: F.get(lines_col, i)), "\n"
        ).alias("text"),
        F.size(lines_col).cast("bigint").alias("n_lines"),
        (F.size(lines_col) - F.size(numbers_col)).cast("bigint").alias("n_removed"),
    )
    return docs.withColumn(output, result).drop(numbers_col, lines_col)


def drop_duplicate_lines(docs: DataFrame, **settings: float) -> DataFrame:
    """Replace each document's text with the result of :func:`with_deduplicated_lines`."""
    temp_col = unique_column_name(docs, "cut")
    return with_text(
        with_deduplicated_lines(docs, temp_col, **settings), F.col(temp_col)["text"]
    ).drop(temp_col)


def bands_for_recall(threshold: float, recall: float, band_rows: int) -> int:
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall below 1"
        )
    miss_prob = 1 - threshold**band_rows
    return math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1


def _split_lines() -> Column:
    return F.split(sanitize_text(), "\n")


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(WHITESPACE)) == ""


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line's ``text``, ``node`` id and ``first`` occurrence."""
    lines = docs.select(document_key(), _split_lines().alias("lines"))
    lines = lines.select("key", F.posexplode_outer("lines").alias("number", "line"))
    distinct = lines.groupBy(F.btrim("line", F.lit(WHITESPACE)).alias("text"))
    distinct = distinct.agg(F.min(F.struct("key", "number")).alias("first"))
    return distinct.withColumn("node", F.monotonically_increasing_id()).filter(
        "text != ''"
    )


def _build_lsh_buckets(
    lines: DataFrame,
    shingler: Shingler,
    num_bands: int,
    band_rows: int,
    store: Materializer,
) -> DataFrame:
    names = [f"band_{i}" for i in range(num_bands)]
    band_hashes = map_chunks(
        lines.select("node", block_weight(F.octet_length("text")), "text"),
        partial(_compute_band_hashes, shingler, names, band_rows),
        ", ".join(["node bigint", "share int", *(f"{name} bigint" for name in names)]),
    )
    with scratch_tables() as store_temp:
        band_hashes = store_temp(band_hashes)
        candidate_dfs = []
        for start in range(0, num_bands, BANDS_PER_PASS):
            bucket = F.explode(F.array(*names[start : start + BANDS_PER_PASS])).alias(
                "bucket"
            )
            candidate_dfs.append(
                store(
                    filter_candidate_buckets(
                        band_hashes.select(bucket, "node", "share")
                    )
                )
            )
    return reduce(DataFrame.unionByName, candidate_dfs)


def _character_shingles(length: int, lines: pa.Array) -> HashLists:
    code_points = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le"), "<u4")
    counts = pc.utf8_length(lines).to_numpy().astype(np.int64)
    return build_shingles(HashLists(code_points, counts), length)


def _compute_band_hashes(
    shingler: Shingler, names: list[str], band_rows: int, rows: pa.RecordBatch
) -> dict:
    signatures = minhash_signatures(shingler(rows["text"]), len(names) * band_rows)
    buckets = mix64(np.arange(len(names), dtype=np.uint64))
    for hashes in np.split(signatures, band_rows, axis=1):
        buckets = mix64(buckets + hashes)
    buckets_by_band = dict(zip(names, buckets.view(np.int64).T))
    return {"node": rows["node"], "share": rows["share"], **buckets_by_band}


def line_dedup(
    spark: SparkSession, data_dir: str, shingle_chars: int = 8, threshold: float = 0.8
) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    docs = read_documents(spark, data_dir)
    deduplicated = with_deduplicated_lines(
        docs, shingle_chars=shingle_chars, threshold=threshold
    )
    return deduplicated.select("doc_id", "cut.*")


JOBS = (line_dedup,)
