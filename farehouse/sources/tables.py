"""Parquet table readers, and small DataFrames built from in-memory settings or results."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farehouse.feeds import Feed
from farehouse.schemas import HISTORY_SCHEMA, to_ddl
from farehouse.storage.location import Location
from farehouse.storage.tables import current_version, read_version, version_glob


def find_table(spark: SparkSession, data_dir: str, name: str) -> Location | None:
    """Return ``<name>.parquet`` if it exists, otherwise the current published version, or None."""
    folder = Location(spark, data_dir)
    export_path = folder / f"{name}.parquet"
    return export_path if export_path.exists() else current_version(folder / name)


def locate_table(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Like :func:`find_table`, but raise if the table does not exist."""
    location = find_table(spark, data_dir, name)
    if location is None:
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return location


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    reader = spark.read.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    return reader.parquet(version_glob(locate_table(spark, data_dir, name)).path)


def read_published(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a published table from the namespace directory ``data_dir``; None if absent."""
    version = current_version(Location(spark, data_dir) / name)
    return None if version is None else read_version(version)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: Mapping[str, str],
    files_per_batch: int,
) -> DataFrame:
    """Read a table as a stream that processes each file once."""
    table = locate_table(spark, data_dir, name)
    # The streaming file source rejects a single-file path but accepts a glob matching that file.
    path = (
        version_glob(table) if table.is_folder() else table.parent / f"{{{table.name}}}"
    )
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(path.path)


def history_name(feed: Feed) -> str:
    return f"{feed.name}_history"


def read_history(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all trips loaded so far for a feed."""
    return read_table(spark, data_dir, history_name(feed), HISTORY_SCHEMA)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and reads need no Python worker."""
    rows = list(rows)
    values = {name: [row[i] for row in rows] for i, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(values), to_ddl(schema))
