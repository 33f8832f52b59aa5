"""Build training sequences from raw documents: quality filter, three dedup stages, and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. In every stage, null text is treated as empty,
null IDs sort last, other columns may hold any value, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.documents import read_documents, workspace
from farehouse.llm.exact_dedup import drop_exact_duplicates
from farehouse.llm.near_dedup import drop_near_duplicates
from farehouse.llm.packing import build_packing_manifest
from farehouse.llm.quality import fit_from_directory, filter_by_quality_score
from farehouse.llm.substring_dedup import drop_duplicate_passages
from farehouse.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier fit on the labels in ``sf_dir``. Duplicates get the same result."""
    return filter_by_quality_score(docs, fit_from_directory(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a lower ID.

    Rows that lose all their words are dropped, and ``n_chars`` is updated to match the text. Rows
    that share an ID, including a null ID, are not deduplicated against each other.
    """
    return drop_duplicate_passages(docs, window=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, even duplicate or empty ones, to a 2048-token sequence."""
    return build_packing_manifest(docs, capacity=2048)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    with workspace(spark) as materializer:
        for _, stage in STAGES[:-1]:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
