"""Per-feed history tables and the transformations that conform trips to their schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.feeds import Feed
from farehouse.functions.cells import parse_double_sql
from farehouse.functions.keys import (
    fingerprint_day_sql,
    fingerprint_sql,
    format_number_sql,
)
from farehouse.operators.joins import semi_join
from farehouse.operators.merge import apply_corrections, find_corrections, mark_inserts
from farehouse.operators.sizing import fits_broadcast, repartition_if_small
from farehouse.schemas import HISTORY_SCHEMA, NUMERIC_CODES, TRIP_SCHEMA
from farehouse.session import run_concurrently
from farehouse.sources.tables import find_table, history_name, read_history
from farehouse.storage.scratch import materialize
from farehouse.storage.tables import LOAD_ID, AppendTable, Namespace

KEY_COLUMN = "unique_row_id"

# Stored with each trip: the only day a merge has to scan for its fingerprint, or null if unknown.
# Files are sorted by time, so Parquet can skip the pages of other days.
KEY_DAY = "fingerprint_day"

# The month of a row's source file, such as 202008. Files are merged in period order.
PERIOD = "period"
# The period as stored with each trip; null for imported rows.
FILE_PERIOD = "file_period"

# Columns that a resent trip may update, in the order used to compare conflicting corrections.
CORRECTABLE_COLUMNS = ("total_amount", "tip_amount")

_MERGED_FILES_KEY = "merged_files"


def to_landing(cleaned_df: DataFrame, feed: Feed) -> DataFrame:
    """Add a fingerprint and file name to cleaned trips, and parse their numeric codes.

    The input must have a ``period`` column. Missing trip columns become null. Columns outside the
    history schema are passed through at the end.
    """
    input_columns = cleaned_df.columns
    null_exprs = (
        f"CAST(NULL AS {TRIP_SCHEMA[name]}) AS {name}"
        for name in TRIP_SCHEMA
        if name not in input_columns
    )
    return cleaned_df.selectExpr("*", *null_exprs).selectExpr(
        f"{fingerprint_sql()} AS {KEY_COLUMN}",
        f"concat('{feed.name}_', {PERIOD} % 100, 'data') AS filename",
        *(
            f"{parse_double_sql(name)} AS {name}" if name in NUMERIC_CODES else name
            for name in TRIP_SCHEMA
        ),
        *(name for name in input_columns if name not in HISTORY_SCHEMA),
    )


def to_history(landing_df: DataFrame) -> DataFrame:
    """Convert numeric codes back to normalized strings, so that '1.0' is stored as '1'."""
    return landing_df.withColumns(
        {name: F.expr(format_number_sql(name)) for name in NUMERIC_CODES}
    )


class MergeResult(NamedTuple):
    """A merge's source rows with their ``inserted`` flag, and the load ID for each period."""

    rows: DataFrame
    loads: dict[int, int]


class HistoryTable(AppendTable):
    """A table of all trips for one feed, with one load per merged file.

    Loading is idempotent and needs no state beyond the stored fingerprints: replaying a file,
    after a crash or by mistake, inserts nothing. A merge scans only the days covered by the
    incoming trips, so its cost does not grow with the age of the table.
    """

    def __init__(self, namespace: Namespace, feed: Feed):
        super().__init__(namespace, history_name(feed))
        self.feed = feed

    @classmethod
    def open(
        cls, namespace: Namespace, feed: Feed, data_dir: str | None = None
    ) -> HistoryTable:
        """Open a history table. If missing, create it and import any history in ``data_dir``."""
        history = cls(namespace, feed)
        if not history.exists():
            with history.sole_writer():
                history._create_once(data_dir)
        return history

    def trips(self) -> DataFrame:
        return self.read().selectExpr(*HISTORY_SCHEMA)

    def trips_after(self, load_id: int) -> DataFrame:
        """Return the trips loaded after ``load_id``, without scanning earlier loads."""
        return self.read().filter(f"{LOAD_ID} > {load_id}").selectExpr(*HISTORY_SCHEMA)

    def merged_files(self) -> dict[str, str]:
        """Return the checksum of each merged raw file, keyed by file name."""
        return self.note(_MERGED_FILES_KEY) or {}

    def record_files(self, checksums: Mapping[str, str]) -> None:
        self.keep_note(_MERGED_FILES_KEY, self.merged_files() | checksums)

    def possible_matches(self, landing_df: DataFrame) -> DataFrame:
        """Return the stored rows that could share a fingerprint with a landing row."""
        stored_df = self.read()
        if not self.partitions():
            return stored_df
        # Safe to collect: the result is bounded by the number of calendar days.
        days = {
            day
            for (day,) in landing_df.selectExpr(fingerprint_day_sql())
            .distinct()
            .collect()
        }
        days_sql = ", ".join(map(str, days - {None})) or "-1"
        is_candidate_day = F.expr(f"{KEY_DAY} IS NULL OR {KEY_DAY} IN ({days_sql})")
        if None not in days:
            return stored_df.filter(is_candidate_day)
        undated_keys_df = (
            landing_df.filter(f"{fingerprint_day_sql()} IS NULL")
            .select(KEY_COLUMN)
            .distinct()
        )
        return stored_df.filter(is_candidate_day).unionByName(
            semi_join(stored_df.filter(~is_candidate_day), undated_keys_df)
        )

    def merge(self, landing_df: DataFrame) -> MergeResult:
        """Append landing rows with new fingerprints, as if the files were merged sequentially."""
        with self.sole_writer():
            marked_df = mark_inserts(
                landing_df, self.possible_matches(landing_df), KEY_COLUMN, PERIOD
            )
            return MergeResult(
                marked_df, self.append_each(_build_inserts(marked_df), PERIOD)
            )

    def upsert(self, landing_df: DataFrame, periods: Sequence[int]) -> None:
        """Upsert the files for ``periods``, applying the latest tip and total to each trip.

        Inserts and updates are committed atomically. Only loads with changed rows are rewritten,
        so a replay writes nothing.
        """
        with self.sole_writer():
            candidates_df = self.possible_matches(landing_df)
            merged_periods = {
                self.feed.month_of(name).period for name in self.merged_files()
            }
            mostly_stored = 2 * len(merged_periods.intersection(periods)) > len(periods)
            marked_df, corrections_df = run_concurrently(
                self.spark,
                [
                    partial(
                        mark_inserts,
                        landing_df,
                        candidates_df,
                        KEY_COLUMN,
                        PERIOD,
                        mostly_stored,
                    ),
                    partial(
                        find_corrections,
                        landing_df,
                        candidates_df,
                        KEY_COLUMN,
                        PERIOD,
                        CORRECTABLE_COLUMNS,
                    ),
                ],
            )
            correct_rows = partial(
                apply_corrections, corrections=corrections_df, key=KEY_COLUMN
            )
            inserts_df = correct_rows(_build_inserts(marked_df)).drop("corrected")
            affected_load_ids = _collect_load_ids(
                correct_rows(candidates_df).filter("corrected")
            )
            if not affected_load_ids:
                self.append_each(inserts_df, PERIOD)
                return
            updated_df = correct_rows(
                self.read().filter(F.col(LOAD_ID).isin(affected_load_ids))
            ).drop("corrected")
            if not fits_broadcast(corrections_df):
                # Restore the sort order lost in the shuffle join.
                updated_df = updated_df.sortWithinPartitions(LOAD_ID, KEY_DAY)
            self.replace_loads(
                updated_df.unionByName(self._as_new_loads(inserts_df, periods)),
                affected_load_ids,
            )

    def withdraw(
        self,
        file_name: str,
        period: int,
        remaining_df: DataFrame,
        periods: Sequence[int],
    ) -> None:
        """Atomically delete a file's rows and insert rows previously skipped as their duplicates.

        ``remaining_df`` holds the landing rows of the other merged files, which cover ``periods``.
        """
        with self.sole_writer():
            merged_checksums = self.merged_files()
            was_merged = merged_checksums.pop(file_name, None) is not None
            withdrawn_df = self.read().filter(F.col(FILE_PERIOD) == period)
            if affected_load_ids := _collect_load_ids(withdrawn_df):
                replacements_df = materialize(
                    semi_join(remaining_df, withdrawn_df.select(KEY_COLUMN).distinct())
                )
                inserts_df = self._as_new_loads(
                    _build_inserts(
                        mark_inserts(replacements_df, None, KEY_COLUMN, PERIOD)
                    ),
                    periods,
                )
                self.replace_loads(
                    inserts_df,
                    affected_load_ids,
                    **{_MERGED_FILES_KEY: merged_checksums},
                )
            elif was_merged:
                self.keep_note(_MERGED_FILES_KEY, merged_checksums)

    def _as_new_loads(self, inserts_df: DataFrame, periods: Sequence[int]) -> DataFrame:
        load_offset = F.array_position(
            F.lit(sorted(periods)).cast("array<int>"), F.col(PERIOD)
        )
        return inserts_df.withColumn(LOAD_ID, self.last_load() + load_offset).drop(
            PERIOD
        )

    def _create_once(self, data_dir: str | None) -> None:
        if self.exists():
            return
        if data_dir is None or find_table(self.spark, data_dir, self.name) is None:
            self.create({**HISTORY_SCHEMA, KEY_DAY: "bigint", FILE_PERIOD: "int"})
            return
        # Imported rows may have been edited, so set the day only if the fingerprint still matches.
        key_day_sql = f"IF({KEY_COLUMN} = {fingerprint_sql()}, {fingerprint_day_sql()}, NULL) AS {KEY_DAY}"
        # Give each configured month its own load, so that it can be rewritten independently.
        periods_sql = ", ".join(str(month.period) for month in self.feed.calendar())
        pickup_period_sql = "year(pickup_datetime) * 100 + month(pickup_datetime)"
        imported_df = read_history(self.spark, data_dir, self.feed).selectExpr(
            "*",
            f"ifnull(array_position(array({periods_sql}), {pickup_period_sql}), 0) AS {LOAD_ID}",
        )
        imported_df = repartition_if_small(imported_df, LOAD_ID).selectExpr(
            "*", key_day_sql, f"INT(NULL) AS {FILE_PERIOD}"
        )
        self.replace(imported_df.sortWithinPartitions(LOAD_ID, KEY_DAY), [LOAD_ID])


def _build_inserts(marked_df: DataFrame) -> DataFrame:
    sorted_df = marked_df.filter("inserted").sortWithinPartitions(
        PERIOD, "pickup_datetime"
    )
    key_day_sql = f"{fingerprint_day_sql()} AS {KEY_DAY}"
    return to_history(sorted_df).selectExpr(
        *HISTORY_SCHEMA, key_day_sql, f"{PERIOD} AS {FILE_PERIOD}", PERIOD
    )


def _collect_load_ids(stored_df: DataFrame) -> list[int]:
    return [load_id for (load_id,) in stored_df.select(LOAD_ID).distinct().collect()]
