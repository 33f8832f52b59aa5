"""Read the documents table and join per-document results back to it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.sizing import repartition_if_small
from farehouse.sources.tables import read_table
from farehouse.storage.scratch import Materializer, scratch_tables

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

WHITESPACE = " \t\n\v\f\r"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents", DOCUMENTS_SCHEMA)
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def document_key() -> Column:
    """Build a non-null join key that sorts by ``doc_id`` and distinguishes texts sharing an ID."""
    key = F.struct(
        F.isnull("doc_id"), "doc_id", F.xxhash64(F.coalesce("text", F.lit("")))
    )
    # Match the type of a materialized key, or joins would add an implicit cast and another shuffle.
    return key.cast("struct<no_id: boolean, doc_id: bigint, text_hash: bigint>").alias(
        "key"
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per :func:`document_key` in the ``key`` column of ``keys_df``."""
    key = unique_column_name(docs, "key")
    deduped_df = docs.withColumn(key, document_key()).dropDuplicates([key])
    return deduped_df.join(
        keys_df.select(F.col("key").alias(key)), key, "left_semi"
    ).drop(key)


def attach(docs: DataFrame, results_df: DataFrame, column: str, name: str) -> DataFrame:
    """Left join ``column`` as ``name`` from ``results_df``, which must be unique on ``key``."""
    key = unique_column_name(docs, "key")
    lookup_df = results_df.select(F.col("key").alias(key), F.col(column).alias(name))
    # Use a shuffle hash join built on the narrow side to avoid sorting the document text.
    keyed_df = docs.withColumn(key, document_key())
    return keyed_df.join(lookup_df.hint("shuffle_hash"), key, "left").drop(key)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length(sanitize_text()).cast("bigint"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Provide scratch tables for a multi-step job, cleaning up shuffle files after each step.

    Spark otherwise keeps shuffle files until garbage collection, so peak disk usage would be the
    total across all steps rather than that of the largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_tables() as materializer:
            yield materializer
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
