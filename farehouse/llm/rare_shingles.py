"""Exact blocking for large groups of texts that overlap heavily but miss the similarity threshold.

Shingles are ordered by document frequency, rarest first. Two matching texts have a first common
shingle in that order, and their entire overlap lies in the suffix starting there. A text therefore
only needs to be bucketed under shingles whose suffix is long enough. Shingles shared by the whole
group sort last and generate very few candidate pairs. These are the prefix and positional filters
of Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.chunks import map_chunks, parent_indices
from farehouse.llm.hashing import Shingler, to_sorted_sets
from farehouse.operators.salting import with_group_aggregates
from farehouse.storage.scratch import Materializer


def build_rare_shingle_buckets(
    texts: DataFrame, shingler: Shingler, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Bucket each ``node`` of ``texts`` so every pair meeting ``threshold`` shares a ``bucket``.

    Each row includes the ``size`` of the node's shingle set and its ``commonness``: the average
    number of other texts that contain each of its shingles.
    """
    shingles = map_chunks(
        texts.select("node", "text"),
        partial(_explode_shingles, shingler),
        "bucket bigint, node bigint, size bigint",
    )
    other_text_count = (F.count("*") - 1).alias("others")
    shared_shingles = with_group_aggregates(
        shingles, "bucket", "node", other_text_count, having="others > 0"
    )

    node_window = Window.partitionBy("node")
    ranked = shared_shingles.select(
        "*",
        F.row_number()
        .over(node_window.orderBy(F.desc("others"), "bucket"))
        .alias("to_come"),
        (F.sum("others").over(node_window) / F.col("size")).alias("commonness"),
    )
    numerator, denominator = threshold.as_integer_ratio()
    # The largest set size that could still meet the threshold if the entire suffix overlapped.
    max_size_expr = (
        f"to_come * {numerator + denominator}L DIV {numerator} - size AS reach"
    )
    prefixes = ranked.filter(f"to_come * {denominator}L >= size * {numerator}")
    prefixes = store(
        prefixes.selectExpr("bucket", "node", "size", "commonness", max_size_expr)
    )

    size_bounds = F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    return (
        with_group_aggregates(prefixes, "bucket", "node", *size_bounds)
        .filter("smallest <= reach AND size <= farthest")
        .select("bucket", "node", "size", "commonness")
    )


def _explode_shingles(shingler: Shingler, rows: pa.RecordBatch) -> dict:
    hashes, sizes = to_sorted_sets(shingler(rows["text"]))
    row_indices = parent_indices(sizes)
    return {
        "bucket": hashes.view(np.int64),
        "node": rows["node"].take(row_indices),
        "size": sizes[row_indices],
    }
