"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farehouse.storage.location import Location
from farehouse.storage.parquet import write_parquet

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farehouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty shared directory that is deleted when the Spark application exits."""
    scratch_dir = get_checkpoint_folder(spark) / f"farehouse-{uuid.uuid4().hex}"
    scratch_dir.make_temporary_folder()
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so they are computed only once.

    This truncates the lineage like ``checkpoint``. Because the result is Parquet, it also has
    size statistics and supports column pruning.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose tables are deleted when the block exits.

    Results used after the block must not depend on those tables, so materialize them separately.
    """
    scratch_dirs: list[Location] = []

    def materialize_scoped(rows: DataFrame) -> DataFrame:
        scratch_dir = create_scratch_folder(rows.sparkSession)
        scratch_dirs.append(scratch_dir)
        return _write_and_read_back(rows, scratch_dir)

    try:
        yield materialize_scoped
    finally:
        for scratch_dir in scratch_dirs:
            scratch_dir.remove_temporary_folder()


def _write_and_read_back(rows: DataFrame, scratch_dir: Location) -> DataFrame:
    path = str(scratch_dir / "rows")
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
