"""Exact deduplication by tree-merging sorted digest runs, using only built-in Spark functions.

Each partition sorts its text digests into a deduplicated run. Partitions are numbered in base
``fan_in``, and at each level those that differ in one digit exchange runs: each entry is shuffled
to the partition whose digit matches that of its digest. The target partition merges the sorted
runs and keeps the best-ranked identifier for each text. For a single digest, this forms a binomial
tree rooted at the partition given by its digits. Every partition is the root for some digests, so
load is balanced, and no merge receives more than ``fan_in`` entries per text, regardless of skew.

Runs are sorted by a fast 64-bit digest. To guard against hash collisions, each level merges entries
with equal digests only if their SHA-256 and length also match. The text itself is never shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.documents import (
    WHITESPACE,
    document_key,
    filter_documents_by_key,
    read_documents,
    sanitize_text,
)
from farehouse.operators.salting import join_salted, with_salt
from farehouse.storage.scratch import materialize

FAN_IN = 8

_ENTRY_COLUMNS = ("digest", "sha256", "n_bytes")


def find_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Group documents whose text is identical, ignoring ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (computed with
    whitespace removed) and ``key`` for each input row. Exactly one row per group is kept: the one
    with the most code points, with ties broken by smallest id (nulls last), then arbitrarily among
    duplicate rows. Null, empty and blank texts form one group. Empty input returns no rows.
    """
    entries = materialize(_build_entries(docs))
    duplicate_groups = tree_merge(entries, fan_in).filter("group_size > 1")
    best_rank = F.coalesce("best", "rank")
    return join_salted(entries, duplicate_groups, _ENTRY_COLUMNS, "left").select(
        "rank.key.doc_id",
        best_rank["key"]["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (best_rank["row"] == F.col("rank.row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "rank.key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all input columns."""
    return filter_documents_by_key(docs, find_exact_duplicates(docs).filter("kept"))


def tree_merge(entries: DataFrame, fan_in: int) -> DataFrame:
    """Return one row per distinct text: ``best`` rank, ``group_size`` and ``salts`` bitmask."""
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    min_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels, n_partitions = [], 1
    while n_partitions < min_partitions:
        level_fan_in = min(fan_in, -(-min_partitions // n_partitions))
        levels.append((n_partitions, level_fan_in))
        n_partitions *= level_fan_in

    runs = _merge_runs(
        entries.selectExpr(
            f"spark_partition_id() % {n_partitions} AS holder",
            *_ENTRY_COLUMNS,
            "rank AS best",
            "1L AS group_size",
            "shiftleft(1L, salt) AS salts",
        )
    )
    for stride, level_fan_in in levels:
        source_digit, target_digit = (
            f"(pmod({col_name}, {n_partitions}) DIV {stride} % {level_fan_in})"
            for col_name in ("holder", "digest")
        )
        routed_runs = runs.withColumn(
            "holder",
            F.expr(f"int(holder + ({target_digit} - {source_digit}) * {stride})"),
        )
        runs = _merge_runs(routed_runs.repartitionById(n_partitions, "holder"))
    return runs.drop("holder")


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each partition's entries into one run. ``min`` on a struct uses sort aggregation."""
    return runs.groupBy(*_ENTRY_COLUMNS, "holder").agg(
        F.min("best").alias("best"),
        F.sum("group_size").alias("group_size"),
        F.bit_or("salts").alias("salts"),
    )


def _build_entries(docs: DataFrame) -> DataFrame:
    texts = docs.select(document_key(), sanitize_text())
    normalized_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITESPACE[::-1], "text"
    )
    texts = texts.select(
        "key", (-F.length("text")).alias("brevity"), normalized_text.alias("bare")
    )
    entries = texts.select(
        _digest(F.col("bare")).alias("digest"),
        F.unhex(F.sha2("bare", 256)).alias("sha256"),
        F.octet_length("bare").alias("n_bytes"),
        F.struct("brevity", "key", F.monotonically_increasing_id().alias("row")).alias(
            "rank"
        ),
    )
    return with_salt(entries, "rank.row")


def _digest(text: Column) -> Column:
    return F.xxhash64(text)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("key")


JOBS = (exact_dedup,)
