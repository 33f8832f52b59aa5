"""Tests for diffing and writing large tables, including optimizations that reduce shuffle size."""

import hashlib
import random

import pytest

from farehouse.functions.packing import pack_strings, unpack_strings
from farehouse.sources.tables import create_small_df
from farehouse.storage.tables import publish
from tests.support import collect_sorted
from tests.task_metrics import task_totals


def test_packing_halves_digest_size_and_is_lossless(spark):
    digest = hashlib.md5(b"trip").hexdigest()
    values = [
        digest,
        digest.upper(),
        f"{digest}\n",
        digest[1:],
        "61" * 16,
        "a" * 16,
        "",
        "é",
        None,
    ]
    packed_df = pack_strings(
        create_small_df(spark, zip(values), {"x": "string"}), ["x"]
    )
    assert (
        packed_df.distinct().count() == len(values) and len(packed_df.first().x) == 17
    )
    assert [row.x for row in unpack_strings(packed_df, ["x"]).collect()] == values


def test_partitioned_write_does_not_spill(spark, namespace):
    input_df = spark.range(0, 1000, 1, 1).selectExpr("id", "INT(id % 12) AS month")
    with task_totals(spark) as totals:
        published_df = publish(input_df, "by_month", namespace, ["month"])
    assert totals["buffered"] == 0 < totals["written"]
    assert (
        collect_sorted(published_df) == collect_sorted(input_df)
        and len(published_df.inputFiles()) == 12
    )
