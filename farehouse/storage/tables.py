"""Versioned Parquet tables, published by renaming a fully written directory.

Rows are written to a staging directory and then moved into place, so a job that fails at any
point leaves every table consistent::

    <root>/<namespace>/<table>/v000002/             the current version, plain Parquet
    <root>/<namespace>/<table>/v000002/load_id=7/   one append
    <root>/<namespace>/<table>/v000002/_inherited   the partitions shared with older versions
    <root>/<namespace>/<table>/_pending/            unpublished writes

This module never deletes data written by an earlier run.
"""

from __future__ import annotations

import atexit
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from farehouse.functions.cells import literal_sql
from farehouse.schemas import to_ddl
from farehouse.storage.lease import LEASE_SECONDS, Lease
from farehouse.storage.location import Location
from farehouse.storage.parquet import write_parquet
from farehouse.storage.scratch import create_scratch_folder

LOAD_ID = "load_id"

# Metadata key for the load ID high-water mark, which prevents reusing the ID of a removed load.
_LAST_LOAD_KEY = "last_load"

_NAME_PATTERN = "[a-z][a-z0-9_]*"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Namespace:
    """A database in the session catalog, such as dev or prod, with its directory under ``root``.

    It is created if absent. The directory is the source of truth, so a later session re-registers
    the tables even with an in-memory catalog. Views are then recreated when their job next runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: object,
        lease_seconds: float = LEASE_SECONDS,
    ):
        if not re.fullmatch(_NAME_PATTERN, name):
            raise ValueError(
                f"a namespace is named by lower-case letters, digits and _: {name!r}"
            )
        self.spark = spark
        self.name = name
        self.folder = Location(spark, root).absolute() / name
        self.lease_seconds = lease_seconds
        location = literal_sql(self.folder.path)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {location}")
        spark.sql(f"ALTER DATABASE `{name}` SET LOCATION {location}")
        for folder in self.folder.children():
            if current_version(folder) is not None:
                Table(self, folder.name).register()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Create an empty temporary namespace scoped to the Spark application."""
        namespace = cls(
            spark, f"scratch_{uuid.uuid4().hex[:12]}", create_scratch_folder(spark)
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_database, spark, namespace.name)
        return namespace

    @classmethod
    def open_at(cls, folder: Location) -> Namespace | None:
        """Return the namespace registered at ``folder`` in this session's catalog, or None."""
        folder, catalog = folder.absolute(), folder.spark.catalog
        if not (
            re.fullmatch(_NAME_PATTERN, folder.name)
            and catalog.databaseExists(folder.name)
        ):
            return None
        db_dir = Location(
            folder.spark, catalog.getDatabase(folder.name).locationUri
        ).absolute()
        if db_dir.path != folder.path:
            return None
        return cls(folder.spark, folder.name, folder.parent)

    def beside(self, suffix: str) -> Namespace:
        """Return the sibling namespace ``<name>_<suffix>`` under the same root."""
        return Namespace(
            self.spark, f"{self.name}_{suffix}", self.folder.parent, self.lease_seconds
        )

    def qualified(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this namespace."""
        return f"`{self.name}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the catalog, as any SQL user would."""
        return self.spark.table(self.qualified(name))

    def create_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def attach(
        self, name: str, data_path: Location, schema: str, **options: str
    ) -> None:
        """Register existing Parquet data as an external table, without copying it."""
        table = self.qualified(name)
        location = literal_sql(data_path.absolute().path)
        options_sql = ", ".join(
            f"{key} {literal_sql(value)}" for key, value in options.items()
        )
        ddl = f"({schema}) USING parquet" + (
            options_sql and f" OPTIONS ({options_sql})"
        )
        comment = f"shape {zlib.crc32(ddl.encode()):08x}"
        if self.spark.catalog.tableExists(table):
            existing = self.spark.catalog.getTable(table)
            if existing.tableType != "EXTERNAL":
                raise ValueError(f"{table} exists already and is no external table")
            if existing.description == comment:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
                return
            # The table is external, so this drops the old definition but keeps the data files.
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} {ddl} COMMENT '{comment}' LOCATION {location}"
        )


class Table:
    """A versioned table. Each rebuild adds a version, so in-flight reads are unaffected."""

    def __init__(self, namespace: Namespace, name: str):
        self.spark = namespace.spark
        self.namespace = namespace
        self.name = name
        self.folder = namespace.folder / name
        self._lease: Lease | None = None

    def exists(self) -> bool:
        return current_version(self.folder) is not None

    @property
    def version(self) -> Location:
        """The directory of the current version."""
        version = current_version(self.folder)
        if version is None:
            raise FileNotFoundError(f"no table has been published in {self.folder}")
        return version

    def read(self) -> DataFrame:
        """Read a snapshot of the table, unaffected by later appends and rebuilds."""
        return read_version(self.version)

    def partitions(self, depth: int = 1) -> list[str]:
        """List the current, immutable partition directories, such as ``v000001/load_id=7``."""
        version = self.version
        paths = [version.name]
        for _ in range(depth):
            paths = [
                f"{path}/{child.name}"
                for path in paths
                for child in (self.folder / path).children()
            ]
        return _inherited(version) + paths

    def register(self) -> str:
        """Register the current version in the catalog and return the qualified table name."""
        version = self.version
        schema = (version / "_schema").first_line()
        self.namespace.attach(
            self.name, version_glob(version), schema, **_scan_options(self.folder)
        )
        return self.namespace.qualified(self.name)

    @contextmanager
    def sole_writer(self) -> Iterator[None]:
        """Hold the write lease to block concurrent writers during a read-modify-write.

        Reentrant: when blocks are nested, the outermost holds the lease.
        """
        if self._lease is not None:
            yield
            return
        with Lease(
            self.folder / "_writers", self.namespace.lease_seconds
        ) as self._lease:
            try:
                yield
            finally:
                self._lease = None

    def create(self, schema: Mapping[str, str]) -> None:
        """Publish an empty table with the given schema."""
        self.publish_version(new_pending_folder(self.folder), schema)

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **metadata: object
    ) -> None:
        """Overwrite the table by publishing ``rows`` and ``metadata`` as a new version."""
        self.publish_version(
            self.stage(rows, partition_by), _columns(rows, partition_by), **metadata
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        partitions: Iterable[Sequence[object]],
        **metadata: object,
    ) -> None:
        """Replace the listed partitions with ``rows``, which must belong to those or to new ones.

        This atomically publishes a new version, which references the other partitions in place and
        inherits any metadata not overridden. Partition values must be words, numbers, dates or None.
        """
        replaced = {
            "/".join(
                f"{name}={_NULL_PARTITION if value is None else value}"
                for name, value in zip(partition_by, values, strict=True)
            )
            for values in partitions
        }
        staging_dir = self.stage(rows, partition_by)
        current = self.partitions(len(partition_by))
        inherited = [path for path in current if path.partition("/")[2] not in replaced]
        (staging_dir / "_inherited").write_text(json.dumps(inherited))
        old_metadata = {
            file.name: self.note(file.name)
            for file in (self.version / "_notes").children()
        }
        self.publish_version(
            staging_dir, _columns(rows, partition_by), **(old_metadata | metadata)
        )

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> Location:
        """Write ``rows`` to a staging directory that is not visible to readers."""
        staging_dir = new_pending_folder(self.folder)
        write_parquet(rows, staging_dir.path, partition_by)
        return staging_dir

    def note(self, name: str) -> object:
        """Return a metadata value of the current version, or None if it is not set."""
        return read_metadata(self.version, name)

    def keep_note(self, name: str, value: object) -> None:
        _write_metadata(self.version, name, value)

    def publish_version(
        self, staging_dir: Location, schema: Mapping[str, str], **metadata: object
    ) -> None:
        """Commit a staging directory as the current version. A missing one gives an empty table."""
        (staging_dir / "_schema").write_text(to_ddl(schema))
        for name, value in metadata.items():
            _write_metadata(staging_dir, name, value)
        self._confirm_lease()
        staging_dir.move_to(next_version(self.folder))
        self.register()

    def _confirm_lease(self) -> None:
        if self._lease is not None:
            self._lease.confirm()


class AppendTable(Table):
    """A table partitioned by load ID, where each load is appended atomically."""

    def create(
        self,
        schema: Mapping[str, str],
        subpartition_schema: Mapping[str, str] | None = None,
    ) -> None:
        """Publish an empty table, with each load further partitioned by ``subpartition_schema``."""
        super().create({**schema, LOAD_ID: "bigint", **(subpartition_schema or {})})

    def restart_from(
        self, rows: DataFrame, load_id: int = 0, partition_by: Sequence[str] = ()
    ) -> None:
        """Publish a new version that contains ``rows`` as its only load."""
        load_df = rows.selectExpr("*", f"{load_id:d}L AS {LOAD_ID}")
        self.replace(load_df, [LOAD_ID, *partition_by])

    def last_load(self) -> int:
        """Return the highest load ID used, including removed loads, or -1 if there is none."""
        saved_id = self.note(_LAST_LOAD_KEY)
        return max(
            [
                -1 if saved_id is None else saved_id,
                *map(_partition_number, self.partitions()),
            ]
        )

    def append(
        self, rows: DataFrame, load_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``rows`` under the given load ID."""
        self._publish_load(self.stage(rows, partition_by), load_id)
        self.register()

    def replace_loads(
        self, rows: DataFrame, load_ids: Iterable[int], **metadata: object
    ) -> None:
        """Atomically replace the given loads with ``rows``, which must include ``load_id``."""
        metadata[_LAST_LOAD_KEY] = self.last_load()
        self.replace_partitions(rows, [LOAD_ID], zip(load_ids), **metadata)

    def append_each(self, rows: DataFrame, split_by: str) -> dict[int, int]:
        """Append one load per value of an integer column, in ascending order, from a single write.

        Return a mapping from each value to its load ID. The column itself is not stored.
        """
        start_id = self.last_load() + 1
        parts = sorted(self.stage(rows, [split_by]).children(), key=_partition_number)
        for load_id, part in enumerate(parts, start_id):
            self._publish_load(part, load_id)
        self.register()
        return {
            _partition_number(part): load_id
            for load_id, part in enumerate(parts, start_id)
        }

    def _publish_load(self, staging_dir: Location, load_id: int) -> None:
        self._confirm_lease()
        staging_dir.move_to(self.version / f"{LOAD_ID}={load_id}")


def current_version(table_dir: Location) -> Location | None:
    """Return the latest version in a table directory, or None if there is none."""
    versions = [
        child for child in table_dir.children() if re.fullmatch("v[0-9]+", child.name)
    ]
    return max(versions, key=lambda version: int(version.name[1:]), default=None)


def next_version(table_dir: Location) -> Location:
    """Return the path for the table's next version."""
    current = current_version(table_dir)
    return table_dir / f"v{1 if current is None else int(current.name[1:]) + 1:06d}"


def read_version(version: Location) -> DataFrame:
    """Read a table version using its stored schema."""
    reader = version.spark.read.schema((version / "_schema").first_line())
    return reader.options(**_scan_options(version.parent)).parquet(
        version_glob(version).path
    )


def version_glob(version: Location) -> Location:
    """Return a path or glob that covers a version and its inherited partitions."""
    inherited = _inherited(version)
    return (
        version.parent / f"{{{','.join([*inherited, version.name])}}}"
        if inherited
        else version
    )


def version_signature(version: Location) -> str:
    """Return a fingerprint that identifies a version, even if its path has been reused."""
    return (version / "_schema").stamp()


def read_metadata(version: Location, name: str) -> object:
    """Return a metadata value stored with a version, or None if it is not set."""
    return _read_json(version / "_notes" / name)


def new_pending_folder(base_dir: Location) -> Location:
    """Return a unique staging path under ``base_dir`` for uncommitted output."""
    return base_dir / "_pending" / uuid.uuid4().hex


def swap_in(source: Location, target: Location, base_dir: Location) -> None:
    """Archive ``target`` under ``base_dir``, then move ``source``, if it exists, into its place."""
    if target.exists():
        target.move_to(base_dir / "_superseded" / uuid.uuid4().hex / target.name)
    if source.exists():
        source.move_to(target)


def publish(
    rows: DataFrame,
    name: str,
    namespace: Namespace | None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Rebuild a table, in a scratch namespace if none is given, and read it back."""
    table = Table(namespace or Namespace.scratch(rows.sparkSession), name)
    table.replace(rows, partition_by)
    return table.read().selectExpr(*rows.columns)


def publish_tables(
    rows: DataFrame,
    destination: Column,
    table_columns: Mapping[str, Sequence[str]],
    namespace: Namespace,
) -> dict[str, DataFrame]:
    """Rebuild several tables in a single pass over ``rows``, and read them back.

    ``destination`` gives each row's target table, and ``table_columns`` lists each table's columns.
    """
    staging_dir = new_pending_folder(namespace.folder)
    dtypes = dict(rows.dtypes)
    routed_df = rows.withColumn("destination", destination)
    write_parquet(routed_df, staging_dir.path, ["destination"])
    published = {}
    for name, columns in table_columns.items():
        table = Table(namespace, name)
        table.publish_version(
            staging_dir / f"destination={name}", {c: dtypes[c] for c in columns}
        )
        published[name] = table.read()
    return published


def _drop_scratch_database(spark: SparkSession, name: str) -> None:
    """Drop this run's scratch database from a persistent catalog if the session is still active."""
    if spark.sparkContext._jsc is not None:
        spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")


def _columns(rows: DataFrame, partition_by: Sequence[str]) -> dict[str, str]:
    """Map column names to types in scan order, with partition columns last."""
    dtypes = dict(rows.dtypes)
    names = [name for name in dtypes if name not in partition_by] + list(partition_by)
    return {name: dtypes[name] for name in names}


def _scan_options(table_dir: Location) -> dict[str, str]:
    """Return read options that enable partition discovery and pruning across versions."""
    return {"basePath": table_dir.path, "ignoreInvalidPartitionPaths": "true"}


def _inherited(version: Location) -> list[str]:
    return _read_json(version / "_inherited") or []


def _write_metadata(version: Location, name: str, value: object) -> None:
    (version / "_notes" / name).write_text(json.dumps(value))


def _read_json(file: Location) -> object:
    return json.loads((file.exists() and file.first_line()) or "null")


def _partition_number(folder: Location | str) -> int:
    return int(str(folder).rpartition("=")[2])
