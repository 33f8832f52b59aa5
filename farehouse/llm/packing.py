"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Spark computes a histogram of piece lengths, which has at most ``capacity`` rows. The packing plan
built from it assigns a slot to the nth piece of each length, so Spark only needs to rank the pieces
within each length and join them to their placements.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.byte_pairs import BytePairEncoder
from farehouse.llm.chunks import (
    map_chunks,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from farehouse.llm.documents import read_documents, sanitize_text
from farehouse.llm.packing_plan import NUM_SIZE_GROUPS, SequenceBatch, plan_packing
from farehouse.llm.vocabularies import read_vocabulary
from farehouse.operators.ranking import with_running_total
from farehouse.sources.tables import create_small_df
from farehouse.storage.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    encoder: BytePairEncoder,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). A
    document and its EOS token ``end_id`` form one piece if they fit; otherwise every piece after
    the first is full. Null or empty text yields only the EOS token. Rows are processed
    independently, so null and duplicate document ids pass through. Empty input returns no rows.
    """
    tokenize = partial(_tokenize_chunk, encoder, capacity, end_id)
    return map_chunks(docs.select("doc_id", sanitize_text()), tokenize, _PIECES_SCHEMA)


def pack_sequences(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    groups: int = NUM_SIZE_GROUPS,
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and filled contiguously. Every row, including duplicates, gets its
    own slot; rows of equal length are interchangeable. Raises ``ValueError`` if a length is null or
    outside the range 1 to ``capacity``. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        "length",
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("number"),
    )
    pieces = materialize(pieces).withColumn("one", F.lit(1))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # There are at most a few batches per length, so the capacity bounds the broadcast size.
    placements = _iter_placements(plan_packing(histogram, capacity, groups))
    placements = create_small_df(
        pieces.sparkSession, placements, dict.fromkeys(_PLACEMENT_COLUMNS, "bigint")
    )
    ranked = with_running_total(pieces, ["length"], ["number"], "one", F.col("part"))
    joined = ranked.withColumnRenamed("weight_before", "rank").join(
        F.broadcast(placements), "length"
    )
    return joined.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` in order and piece ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select("sequence_id", token_ids, "pieces.offset").toDF(
        "sequence_id", "ids", "offsets"
    )


def build_packing_manifest(
    docs: DataFrame,
    tokenizer_file: str = TOKENIZER_FILE,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the packed document pieces, with token ids replaced by an ``ids_crc32`` checksum."""
    pieces = tokenize_and_split(
        docs, BytePairEncoder(read_vocabulary(tokenizer_file)), capacity
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def _tokenize_chunk(
    encoder: BytePairEncoder, capacity: int, end_id: int, rows: pa.RecordBatch
) -> dict:
    token_ids = [
        np.append(encoder.encode(text), np.uint32(end_id))
        for text in rows["text"].to_pylist()
    ]
    doc_lengths = np.array([len(ids) for ids in token_ids])
    piece_counts = -(-doc_lengths // capacity)
    row_idx = parent_indices(piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    pieces = np.split(
        np.concatenate(token_ids).astype("<u4"), counts_to_offsets(lengths)[1:-1]
    )
    return {
        "doc_id": rows["doc_id"].take(row_idx),
        "piece": piece_idx,
        "start": ends - lengths,
        "length": lengths,
        "ids": [piece.tobytes() for piece in pieces],
    }


def _iter_placements(plan: list[SequenceBatch]) -> Iterator[tuple[int, ...]]:
    """Yield a placement for each run of each batch, with the rank range of its pieces."""
    next_rank, sequence_id = Counter(), 0
    for batch in plan:
        offset = 0
        for length, copies in batch.runs:
            first_rank = next_rank[length]
            next_rank[length] += batch.sequences * copies
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += length * copies
        sequence_id += batch.sequences


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = TOKENIZER_FILE,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all document pieces into as few training sequences as possible."""
    return build_packing_manifest(
        read_documents(spark, data_dir), tokenizer_file, capacity
    )


JOBS = (pack_documents,)
