"""Decompress gzip source files into lines.

Spark cannot decompress a binary column, so that one step runs in Python. Splitting and casting
the fields is left to Spark.
"""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import FEEDS
from farehouse.functions.csv_lines import split_csv_line
from farehouse.schemas import ARCHIVES_SCHEMA
from farehouse.sources.tables import read_table

UNKNOWN_FEED = "unknown_feed"
DAMAGED = "damaged"

CHUNK_BYTES = 1 << 20

_CHUNK_SCHEMA = pa.schema(
    [
        ("delivery_id", pa.int64()),
        ("source_file", pa.string()),
        ("feed", pa.string()),
        ("refusal", pa.string()),
        ("header", pa.string()),
        ("text", pa.string()),
    ]
)
_CHUNK_DDL = (
    "delivery_id bigint, source_file string, feed string, refusal string, header string, "
    "text string"
)


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``feed_archives`` table, which holds one gzipped Latin-1 CSV file per row."""
    return read_table(spark, data_dir, "feed_archives", ARCHIVES_SCHEMA)


def unpack_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Decompress archives into one row per chunk, with lowercase header ``names`` and ``lines``.

    A rejected archive yields one row, with the reason in ``refusal`` and no names or lines.
    A task holds about ``chunk_bytes`` of decompressed text at a time, regardless of archive size.
    """

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks, buffer_size = [], 0
        for archive in (row for batch in batches for row in batch.to_pylist()):
            for chunk in _iter_chunks(
                archive.pop("file_bytes"), archive["feed"], chunk_bytes
            ):
                chunks.append(archive | chunk)
                buffer_size += sum(map(len, chunk.values()))
                if buffer_size >= chunk_bytes:
                    yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)
                    chunks, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)

    archives_with_feed = archives.select(
        *ARCHIVES_SCHEMA, F.substring_index("source_file", "_", 1).alias("feed")
    )
    return archives_with_feed.mapInArrow(decompress_batches, _CHUNK_DDL).select(
        "delivery_id",
        "source_file",
        "feed",
        "refusal",
        split_csv_line("header").alias("names"),
        F.array_remove(F.split("text", "\n"), "").alias("lines"),
    )


def _iter_chunks(
    compressed: bytes, feed: str, chunk_bytes: int
) -> Iterator[dict[str, str]]:
    if feed not in FEEDS:
        yield {"refusal": UNKNOWN_FEED}
    elif not _is_intact(compressed):
        yield {"refusal": DAMAGED}
    else:
        with gzip.open(
            io.BytesIO(compressed), "rt", encoding="latin-1", newline="\n"
        ) as file:
            header = file.readline().removesuffix("\n").removesuffix("\r").lower()
            has_more = True
            while has_more:
                text = file.read(chunk_bytes) + file.readline()
                has_more = len(text) >= chunk_bytes
                yield {"header": header, "text": text.replace("\r\n", "\n")}


def _is_intact(compressed: bytes) -> bool:
    """Check an archive's integrity. This needs a full read, as the gzip checksum is at the end."""
    try:
        with gzip.open(io.BytesIO(compressed)) as file:
            while file.read(CHUNK_BYTES):
                pass
    except (OSError, EOFError, zlib.error):
        return False
    return bool(compressed)
