"""Tests comparing the generic operators with brute-force results on random, skewed data.

Size thresholds are lowered to exercise the code paths used for large datasets.
"""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.operators import (
    conflicts,
    joins,
    merge,
    ranking,
    sampling,
    sizing,
    timelines,
)
from farehouse.operators.quantiles import exact_quantiles
from farehouse.operators.series import fill_gaps
from farehouse.storage.scratch import materialize
from tests.support import assert_same_rows, sort_rows, collect_sorted


@pytest.fixture
def chance():
    return random.Random(3)


def skewed_key(rng):
    return rng.choices([1, 2, None], [8, 1, 1])[0]


def test_only_small_materialized_tables_are_broadcast(spark, monkeypatch):
    materialized_df = materialize(spark.range(1000))
    computed_df = spark.range(10)
    assert sizing.broadcast_if_small(materialized_df) is not materialized_df
    assert sizing.broadcast_if_small(computed_df) is computed_df
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 100)
    assert sizing.broadcast_if_small(materialized_df) is materialized_df


def test_only_small_scans_are_repartitioned(spark, tmp_path, monkeypatch):
    def count_partitions(num_rows):
        path = str(tmp_path / f"{num_rows} rows, 100%")
        spark.range(0, num_rows, 1, 1).write.parquet(path)
        return sizing.repartition_if_small(
            spark.read.parquet(path)
        ).rdd.getNumPartitions()

    monkeypatch.setattr(sizing, "PARSING_BYTES_PER_TASK", 1)
    monkeypatch.setattr(sizing, "LEAST_SPLIT_BYTES", 2_000)
    assert count_partitions(10) == spark.sparkContext.defaultParallelism
    assert count_partitions(200_000) == 1


def test_null_safe_full_join_matches_null_keys(integers):
    left_df = integers("key a", [(None, 1), (1, 2)])
    right_df = integers("key b", [(None, 3), (2, 4)])
    joined_df = joins.join_null_safe(left_df, right_df, ["key"], "full")
    assert collect_sorted(joined_df) == [(None, 1, 3), (1, 2, None), (2, None, 4)]


@pytest.mark.parametrize(("hot_key", "its_match"), [("NULL", 0), ("-1", None)])
def test_hot_key_is_spread_across_partitions_when_lookup_is_large(
    spark, configure, monkeypatch, hot_key, its_match
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 20_000)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1_000)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    skewed_df = spark.range(0, 8_000, 1, 16).selectExpr(
        "id", f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = materialize(
        spark.range(6_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    )
    joined_df = joins.with_lookup_match(skewed_df, lookup_df, ["key"])
    _, values, partition_ids = zip(
        *collect_sorted(joined_df.select("id", "match.value", F.spark_partition_id()))
    )

    assert values[0::2] == (its_match,) * 4_000
    assert values[1::2] == (*range(1, 6_000, 2), *[None] * 1_000)
    assert len(set(partition_ids[0::2])) > 4


@pytest.mark.parametrize("broadcast_bytes", [0, sizing.BROADCAST_BYTES])
def test_single_merge_matches_sequential_batch_merges(
    integers, chance, configure, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        (chance.choice([7, chance.randrange(60)]), chance.randrange(4))
        for _ in range(200)
    ]
    seen_keys, expected = set(range(0, 60, 5)), []
    existing_df = integers("id", [(key,) for key in [*seen_keys, None]])
    for batch in range(4):
        keys = [key for key, row_batch in rows if row_batch == batch]
        expected += [(key, batch, key not in seen_keys) for key in keys]
        seen_keys |= set(keys)
    marked_df = merge.mark_inserts(
        integers("id batch", rows), existing_df, "id", "batch"
    )
    assert_same_rows(collect_sorted(marked_df), expected)


def test_row_numbers_are_consecutive_across_range_partitions(
    integers, chance, configure, monkeypatch
):
    monkeypatch.setattr(ranking, "COPIES_PER_TASK", 7)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [
        (skewed_key(chance), chance.choice([5, None, chance.randrange(99)]))
        for _ in range(400)
    ]
    expected = [
        (*row, row_number)
        for _, group in itertools.groupby(sort_rows(rows), key=lambda row: row[0])
        for row_number, row in enumerate(group)
    ]
    numbered_df = ranking.with_row_number(
        integers("key value", rows), ["key"], [F.asc("value")]
    )
    assert collect_sorted(numbered_df) == expected


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_exact_quantiles_match_numpy(integers, chance, method):
    rows = [
        (skewed_key(chance), chance.choice([0, chance.randint(-50, 900)]))
        for _ in range(500)
    ]
    rows.append((3, 42))
    quantiles = {"least": 0, "median": 0.5, "high": 0.95, "most": 1}
    histogram_df = integers("key value", rows).groupBy("key", "value").count()
    result_df = exact_quantiles(
        histogram_df, ["key"], "value", quantiles, interpolate=method == "linear"
    )
    groups = {key: [float(value) for k, value in rows if k == key] for key, _ in rows}
    expected = [
        (
            key,
            len(values),
            *np.quantile(values, list(quantiles.values()), method=method),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(collect_sorted(result_df), expected)


def test_gaps_are_filled_with_zeros(integers):
    series_df = integers("key step n", [(None, 2, 5), (None, 4, None), (1, 3, 7)])
    filled_rows = [(None, 2, 5), (None, 3, 0), (None, 4, 0), (1, 3, 7)]
    assert collect_sorted(fill_gaps(series_df, ["key"], "step")) == filled_rows
    padding_rows = [(None, 1, 0), (1, 1, 0), (1, 2, 0), (1, 4, 0)]
    assert_same_rows(
        collect_sorted(fill_gaps(series_df, ["key"], "step", 1, 4)),
        filled_rows + padding_rows,
    )


def test_stratified_sample_has_exact_size_and_ignores_input_order(
    integers, chance, monkeypatch
):
    monkeypatch.setattr(sampling, "ROWS_PER_BUCKET", 50)
    rows = [(1, value) for value in range(10_000)] + [(None, 1)] * 101 + [(2, None)]

    def collect_sample(rows, seed):
        return collect_sorted(
            sampling.stratified_sample(integers("key value", rows), ["key"], 0.07, seed)
        )

    sampled_rows = collect_sample(rows, seed=1)
    sample_sizes = Counter((key, weight) for key, _, weight in sampled_rows)
    assert sample_sizes == {(1, 10_000 / 700): 700, (None, 101 / 8): 8, (2, 1.0): 1}
    assert len({value for key, value, _ in sampled_rows if key == 1}) == 700
    assert collect_sample(chance.sample(rows, len(rows)), seed=1) == sampled_rows
    assert collect_sample(rows, seed=2) != sampled_rows


def test_duplicate_rows_are_sampled_individually(integers):
    df = integers(
        "key value", [(1, value if value % 2 else 0) for value in range(8_000)]
    )
    sampled_rows = collect_sorted(
        sampling.stratified_sample(df, ["key"], 0.05, seed=1), "value"
    )
    assert 160 < sampled_rows.count((0,)) < 240


def test_conflicts_are_all_pairs_with_same_key_and_different_ids(
    integers, chance, monkeypatch
):
    monkeypatch.setattr(conflicts, "IDS_PER_TILE", 4)
    rows = [
        (skewed_key(chance), chance.choice([None, *range(20)]), n % 2)
        for n in range(60)
    ]
    rows += [(8, 1, 0)] + [(9, 1, value) for value in range(30)]
    expected = [
        (key, id_a, value_a, id_b, value_b)
        for (key, id_a, value_a), (other_key, id_b, value_b) in itertools.product(
            rows, rows
        )
        if key == other_key and id_a != id_b and None not in (id_a, id_b)
    ]
    pairs_df = conflicts.find_conflicting_pairs(
        integers("key id value", rows), ["key"], "id"
    )
    assert_same_rows(
        collect_sorted(pairs_df, "key", "id_a", "value_a", "id_b", "value_b"), expected
    )


def test_open_interval_counts_match_brute_force(integers, chance):
    starts = [chance.randint(-50, 150) for _ in range(60)]
    intervals = [(1, start, start + chance.randint(1, 25)) for start in starts]
    result_df = timelines.count_open_intervals(
        integers("key start end", intervals), ["key"], slot_length=10
    )
    counts_by_instant = dict(collect_sorted(result_df, "instant", "open"))
    open_count = 0
    for instant in range(-60, 190):
        open_count = counts_by_instant.get(instant, open_count if instant % 10 else 0)
        assert open_count == sum(start <= instant < end for _, start, end in intervals)


def test_forward_asof_join_matches_first_strictly_later_event(integers, chance):
    events = [
        (skewed_key(chance), chance.randint(-99, 99), int(n % 8 == 0))
        for n in range(400)
    ]
    expected = []
    for (key, instant, _), event_count in Counter(
        event for event in events if not event[2]
    ).items():
        waits = [t - instant for k, t, is_target in events if is_target and k == key]
        min_wait = min((wait for wait in waits if 0 < wait <= 6), default=None)
        expected.append((key, instant, event_count, min_wait))
    events_df = integers("key instant flag", events).selectExpr(
        "*", "flag = 1 AS is_awaited"
    )
    assert_same_rows(
        collect_sorted(timelines.asof_join_forward(events_df, ["key"], longest=6)),
        expected,
    )
