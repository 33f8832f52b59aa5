import datetime
import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from farehouse.storage.lease import Lease, WriterConflict
from farehouse.storage.location import Location
from farehouse.storage.scratch import materialize, scratch_tables, get_checkpoint_folder
from farehouse.storage.tables import AppendTable, Namespace, Table, publish
from tests.support import collect_sorted


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "IF(id < 90, id, raise_error('stopped')) AS id"
    )


def test_overwrite_replaces_data_and_preserves_reader_snapshot(spark, namespace):
    snapshot_df = publish(spark.range(2), "numbers", namespace)
    publish(spark.range(5, 6), "numbers", namespace)
    assert collect_sorted(spark.sql("SELECT * FROM dev.numbers")) == [(5,)]
    assert collect_sorted(snapshot_df) == [(0,), (1,)]


def test_failed_overwrite_leaves_table_unchanged(spark, namespace):
    publish(spark.range(2), "numbers", namespace)
    with pytest.raises(PySparkException, match="stopped"):
        publish(make_failing_df(spark), "numbers", namespace)
    assert collect_sorted(Table(namespace, "numbers").read()) == [(0,), (1,)]
    assert collect_sorted(namespace.read("numbers")) == [(0,), (1,)]


def test_overwrite_allows_schema_change(spark, namespace):
    snapshot_df = publish(spark.range(1), "numbers", namespace)
    publish(spark.sql("SELECT 'one' AS word"), "numbers", namespace)
    assert collect_sorted(namespace.read("numbers")) == [("one",)]
    assert collect_sorted(snapshot_df) == [(0,)]


def test_reopened_namespace_discovers_existing_tables(spark, tmp_path):
    publish(spark.range(3), "numbers", Namespace(spark, "prod", tmp_path))
    spark.sql("DROP TABLE prod.numbers")
    assert Namespace(spark, "prod", tmp_path).read("numbers").count() == 3


def test_attach_does_not_replace_managed_table(spark, tmp_path):
    namespace = Namespace(spark, "shared", tmp_path)
    spark.range(3).write.saveAsTable("shared.theirs")
    with pytest.raises(ValueError, match="no external table"):
        namespace.attach("theirs", namespace.folder / "ours", "word string")
    assert namespace.read("theirs").count() == 3


def test_supports_special_characters_in_paths(spark, tmp_path):
    namespace = Namespace(spark, "awkward", tmp_path / "it's 100% café")
    for row_count in (1, 2):
        assert (
            publish(spark.range(row_count), "numbers", namespace).count() == row_count
        )
        assert namespace.read("numbers").count() == row_count


def test_rejects_invalid_namespace_name(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace"):
        Namespace(spark, "../prod", tmp_path)


def test_replaces_only_listed_partitions(spark, namespace):
    days = [datetime.date(2020, 1, day) for day in (1, 2)]
    table = Table(namespace, "by_day")
    rows = [(1, days[0]), (2, days[1]), (3, None)]
    table.replace(spark.createDataFrame(rows, "n int, day date"), ["day"])
    replacement_df = spark.createDataFrame([(30, None)], "n int, day date")
    table.replace_partitions(replacement_df, ["day"], [(days[1],), (None,)])
    assert collect_sorted(namespace.read("by_day")) == [(1, days[0]), (30, None)]


def test_append_is_atomic(spark, namespace):
    table = AppendTable(namespace, "loads")
    table.create({"id": "bigint"})
    table.append(spark.range(2), 0)
    with pytest.raises(PySparkException, match="stopped"):
        table.append(make_failing_df(spark), 1)
    with pytest.raises(FileExistsError):
        table.append(spark.range(9), 0)
    assert collect_sorted(namespace.read("loads")) == [(0, 0), (1, 0)]


def test_append_each_assigns_load_ids_in_numeric_order(spark, namespace):
    table = AppendTable(namespace, "loads")
    table.restart_from(spark.range(1))
    load_ids = table.append_each(
        spark.range(9, 11).selectExpr("id", "id AS part"), "part"
    )
    assert load_ids == {9: 1, 10: 2}
    assert collect_sorted(table.read()) == [(0, 0), (9, 1), (10, 2)]


def test_lease_rejects_other_writers_until_released(spark, tmp_path):
    folder = Location(spark, tmp_path)
    with Lease(folder, seconds=2) as lease:
        with pytest.raises(WriterConflict), Lease(folder, seconds=2):
            pass
        lease.confirm()
    with Lease(folder, seconds=2):
        assert len(folder.children()) == 1


def test_stale_lease_expires_without_being_deleted(spark, tmp_path):
    (tmp_path / "killed").touch()
    start_time = time.monotonic()
    with Lease(Location(spark, tmp_path), seconds=1):
        assert time.monotonic() - start_time > 0.9
    assert os.listdir(tmp_path) == ["killed"]


def test_writer_with_expired_lease_cannot_publish(spark, namespace, monkeypatch):
    table = Table(namespace, "numbers")
    with table.sole_writer():
        time_after_expiry = time.monotonic() + 2 * namespace.lease_seconds
        mock_clock = SimpleNamespace(monotonic=lambda: time_after_expiry)
        monkeypatch.setattr("farehouse.storage.lease.time", mock_clock)
        with pytest.raises(WriterConflict):
            table.replace(spark.range(1))
    assert not table.exists()


def test_materialize_writes_to_checkpoint_folder(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_local_mode_defaults_to_temporary_checkpoint_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    folders = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    folder = get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert Path(folder.path).parent == tmp_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cleanup_removes_only_scratch_tables(spark, tmp_path):
    with scratch_tables() as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        materialized_df = materialize(scratch_df)
    assert not any(file.exists() for file in Location.files_of(scratch_df))
    assert materialized_df.count() == 3
    Location(spark, tmp_path).remove_temporary_folder()
    assert tmp_path.exists()
