"""Exactly-once table sinks for Structured Streaming."""

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import month_index_sql
from farehouse.storage.location import Location
from farehouse.storage.tables import LOAD_ID, AppendTable, Namespace

FILES_PER_BATCH = 1_000
LOADS_BEFORE_FOLDING = 32

TOMBSTONE_COLUMN = "is_removed"


class BatchTable(AppendTable):
    """A table that stores each micro-batch of one stream, using the batch ID as the load ID.

    Each load is partitioned by a ``<column>_month`` column for every timestamp column in
    ``by_month_of``, so later batches can prune partitions outside their time ranges.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        columns: Mapping[str, str],
        by_month_of: Sequence[str] = (),
    ):
        super().__init__(namespace, name)
        self._months = {
            f"{column}_month": F.expr(month_index_sql(column)) for column in by_month_of
        }
        if not self.exists():
            self.create(columns, dict.fromkeys(self._months, "int"))

    def follow(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        output_mode: str = "append",
    ) -> None:
        """Apply ``transform`` to each available micro-batch and append the result."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            last_load_id = self.last_load()
            if batch_id > last_load_id:
                self.append(
                    self._laid_out(transform(batch)), batch_id, list(self._months)
                )
            elif batch_id == last_load_id:
                # Already written before a restart. The batch must still run to update the state store.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"{self.name} is ahead of the checkpoint of its stream"
                )

        process_available_batches(stream, self, write_batch, output_mode)

    def rows(self, predicate: str = "true") -> DataFrame:
        """Return the rows matching ``predicate``, which may reference the month partition columns."""
        return self.read().filter(predicate).drop(LOAD_ID, *self._months)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if not self._months:
            return df
        return df.withColumns(self._months).hint("rebalance", *self._months)


class UpsertTable(BatchTable):
    """A table that exposes the latest row per key, for streams that update their results.

    Each batch appends only its changed rows to ``<name>_changes``, and the view ``<name>``
    selects the latest row per key. A row with ``is_removed`` set is a tombstone that deletes its
    key. Changes are periodically compacted into one load to keep read cost proportional to table size.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        by_month_of: Sequence[str] = (),
    ):
        super().__init__(
            namespace,
            f"{name}_changes",
            {**columns, TOMBSTONE_COLUMN: "boolean"},
            by_month_of,
        )
        self._columns = list(columns)
        self._keys = keys
        namespace.create_view(name, self._latest_sql(self.register()))

    def append(
        self, df: DataFrame, load_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        if len(self.partitions()) >= LOADS_BEFORE_FOLDING:
            compacted = self._laid_out(
                self.rows().withColumn(TOMBSTONE_COLUMN, F.lit(False))
            )
            self.restart_from(compacted, self.last_load(), partition_by)
        super().append(df, load_id, partition_by)

    def rows(self, predicate: str = "true") -> DataFrame:
        """Return the latest row per key among changes matching ``predicate``, excluding deleted keys.

        If one change to a key matches the predicate, all later changes to that key must match too.
        """
        return self.spark.sql(
            self._latest_sql("{changes}"), changes=self.read().filter(predicate)
        )

    def _latest_sql(self, changes: str) -> str:
        keys = ", ".join(self._keys)
        values = ", ".join(name for name in self._columns if name not in self._keys)
        columns = (
            name if name in self._keys else f"latest.{name}" for name in self._columns
        )
        return f"""
            SELECT {", ".join(columns)}
            FROM (
                SELECT {keys}, max_by(struct({values}, {TOMBSTONE_COLUMN}), {LOAD_ID}) AS latest
                FROM {changes}
                GROUP BY {keys}
            )
            WHERE latest.{TOMBSTONE_COLUMN} IS NOT TRUE"""


class TimeRange(NamedTuple):
    """Timestamp bounds as SQL literals, with their month indexes. All are None for null timestamps."""

    first: str | None
    first_month: int | None
    last: str | None
    last_month: int | None


def collect_time_ranges(
    batch: DataFrame, time: str, margin_minutes: int = 0
) -> list[TimeRange]:
    """Return the range of column ``time`` for each month in the batch, padded by ``margin_minutes``."""
    margin = f"INTERVAL {margin_minutes:d} MINUTES"
    bounds = (f"min({time}) - {margin}", f"max({time}) + {margin}")
    agg_exprs = (
        sql
        for bound in bounds
        for sql in (
            f"'TIMESTAMP_NTZ ' || quote(STRING({bound}))",
            month_index_sql(bound),
        )
    )
    ranges = batch.groupBy(F.expr(month_index_sql(time))).agg(*map(F.expr, agg_exprs))
    return [TimeRange(*row[1:]) for row in ranges.collect()]


def keep_current(
    aggregate: DataFrame, namespace: Namespace, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert the groups updated by each batch of a streaming aggregate, and return all groups."""
    table = UpsertTable(namespace, name, dict(aggregate.dtypes), keys)
    # Without the rebalance, every state store partition would write a small file in every batch.
    table.follow(aggregate, lambda updates: updates.hint("rebalance"), "update")
    return table.rows()


def name_for_source(namespace: Namespace, name: str, source: Location) -> str:
    """Return ``name`` for the stream's original source path, or a hash-suffixed name for any other.

    Rewriting a table moves it to a new directory. Resuming from the old checkpoint would
    double-count rewritten rows and retain deleted ones, so the stream must start from scratch.
    """
    marker_file = namespace.folder / "_sources" / name
    path = source.absolute().path
    original_path = marker_file.first_line() if marker_file.exists() else None
    if original_path is None:
        marker_file.write_text(path)
    return (
        name
        if original_path in (None, path)
        else f"{name}_{sha256(path.encode()).hexdigest()[:12]}"
    )


def process_available_batches(
    stream: DataFrame,
    table: AppendTable,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run ``write_batch`` on all available micro-batches, with exclusive write access to ``table``.

    The checkpoint is stored in the table's directory, so both are retained or deleted together.
    """
    with table.sole_writer():
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", (table.folder / "_checkpoint").path)
            .trigger(availableNow=True)
            .foreachBatch(write_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
