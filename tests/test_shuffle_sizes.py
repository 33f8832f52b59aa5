"""Tests that staging and merging shuffle full rows only for duplicate keys. Trips are synthetic."""

import pytest
from farehouse.operators import sizing
from farehouse.operators.merge import mark_inserts
from farehouse.plans.warehouse.staging import stage_green_trips
from farehouse.schemas import HISTORY_SCHEMA
from tests.support import sort_rows, collect_sorted
from tests.task_metrics import task_totals


def test_green_staging_shuffles_only_keys_for_unique_trips(spark, tmp_path):
    column_exprs = {
        "unique_row_id": "sha2(STRING(id), 512)",
        "vendorid": "'1'",
        "pickup_datetime": "TIMESTAMP_NTZ '2020-01-01' + INTERVAL 1 MINUTE * (id % 19900)",
    }
    columns = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) {name}"
        for name, data_type in HISTORY_SCHEMA.items()
    )
    spark.range(20_000).selectExpr(*columns).write.parquet(
        str(tmp_path / "green_history.parquet")
    )
    with task_totals(spark) as metrics:
        assert (
            len(
                collect_sorted(stage_green_trips(spark, str(tmp_path)), "unique_row_id")
            )
            == 19_900
        )
    assert 0 < metrics["shuffled"] < 20_000 * 40


@pytest.mark.parametrize("mostly_stored", [False, True])
@pytest.mark.parametrize("broadcast_bytes", [0, sizing.BROADCAST_BYTES])
def test_mark_inserts_is_consistent_across_replay_and_broadcast_modes(
    integers, monkeypatch, mostly_stored, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    expected = [(1, 1, False), (2, 1, True), (2, 1, True), (2, 2, False), (3, 2, True)]
    expected.append((None, 2, True))
    batches_df = integers("id batch", [row[:2] for row in expected])
    existing_df = integers("id", [(1,), (4,), (None,)])
    assert collect_sorted(
        mark_inserts(batches_df, existing_df, "id", "batch", mostly_stored)
    ) == sort_rows(expected)
