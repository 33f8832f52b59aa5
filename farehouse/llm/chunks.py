"""Helpers for running NumPy code on text inside Spark tasks, in chunks of bounded byte size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 256 << 10


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of rows. It returns a column mapping with any number of rows."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch[by]):
                yield pa.RecordBatch.from_pydict(func(batch[chunk]), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def chunked_udf(func: Callable[..., object], return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that runs per chunk. The first input column must be text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(col[chunk] for col in columns))
            for chunk in iter_chunk_slices(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    # Mark as nondeterministic, or the optimizer may re-evaluate the UDF for a filter on its result.
    return F.arrow_udf(run, return_type).asNondeterministic()


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most ``CHUNK_BYTES``, not counting the last text in each slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = counts_to_offsets(sizes)[:-1] // CHUNK_BYTES
    boundaries = [*np.flatnonzero(is_run_start(chunk_ids)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(counts)), counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
