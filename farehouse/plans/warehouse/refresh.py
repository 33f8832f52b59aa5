"""Update the revenue mart from source files, by full rebuild or incremental refresh."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.clock import month_start
from farehouse.functions.measures import cast_decimals_to_double, row_count
from farehouse.operators.joins import join_null_safe
from farehouse.plans.ingest.history import HistoryTable
from farehouse.plans.ingest.load import backfill_feed
from farehouse.plans.warehouse.build import Warehouse
from farehouse.plans.warehouse.fact import (
    PARTITION_COLUMNS,
    PARTITION_MONTH,
    build_partitioned_fact,
    with_partition_month,
)
from farehouse.plans.warehouse.mart import (
    MART_COLUMNS,
    MART_KEY,
    MART_REVENUE,
    sliced_mart,
)
from farehouse.plans.warehouse.staging import (
    SERVICES,
    STAGED_FEEDS,
    union_services,
    stage_green_low_shuffle,
    stage_yellow,
    with_service_type,
)
from farehouse.plans.warehouse.zones import (
    ZONE_MODEL,
    build_zones,
    find_changed_locations,
    join_zones,
)
from farehouse.schemas import TIMESTAMP
from farehouse.session import run_concurrently
from farehouse.sources.zone_list import REVISED_ZONE_LOOKUP, ZONE_LOOKUP, read_zone_list
from farehouse.storage.scratch import materialize
from farehouse.storage.tables import Namespace, Table

# (service type, first day of the month as a string)
PartitionKey = tuple[str, str | None]

_COVERED, _UNSETTLED = "covered", "unsettled"


class LoadedWarehouse(Warehouse):
    """A warehouse built on the history tables in its own namespace.

    The fact and mart track processed loads in their metadata, and the zone dimension records the
    zones they were built with. A refresh marks its partitions as pending until all three tables
    are published, so the next run redoes any work an interrupted run left unfinished.
    """

    def __init__(self, namespace: Namespace, data_dir: str):
        super().__init__(namespace)
        self.spark = namespace.spark
        self.data_dir = data_dir
        self.histories = run_concurrently(
            self.spark,
            [
                partial(HistoryTable.open, namespace, feed, data_dir)
                for feed in SERVICES
            ],
        )

    def load_deliveries(self) -> None:
        """Merge the pending green and yellow files in ``data_dir`` into the history tables."""
        load = partial(
            backfill_feed, self.spark, self.data_dir, namespace=self.namespace
        )
        run_concurrently(self.spark, [partial(load, feed) for feed in SERVICES])

    def is_built(self) -> bool:
        """Return whether the fact and mart both exist with the load metadata this class writes."""
        return all(
            table.exists() and table.note(_COVERED) for table in (self.fact, self.mart)
        )

    def rebuild_from_histories(self) -> None:
        with self.fact.sole_writer():
            loads = self._current_loads()
            self.rebuild(
                *self._history_names(), read_zone_list(self.spark, self.data_dir)
            )
            for table in (self.fact, self.mart):
                table.keep_note(_COVERED, loads)

    def catch_up(self) -> None:
        """Apply loads, corrections and deletions made by other jobs, using the stored zone list."""
        if self.mart.note(_COVERED) != self._current_loads():
            self.refresh(Table(self.namespace, ZONE_LOOKUP).read())

    def refresh(self, zone_list: DataFrame) -> DataFrame:
        """Recompute the partitions whose trips or locations changed, and return the mart diff.

        Each partition is recomputed in full, because a new green trip can replace a stored one
        during deduplication. Both have the same pickup time, so no other partition is affected.
        """
        with self.fact.sole_writer():
            loads = self._current_loads()
            self.publish_staging(*self._history_names())
            zones = build_zones(zone_list)
            old_zones = Table(self.namespace, ZONE_MODEL).read()
            changed_locations = materialize(find_changed_locations(old_zones, zones))
            stale_partitions = self._stale_slices(loads, changed_locations)
            is_stale = _partition_predicate(stale_partitions, PARTITION_MONTH)
            before = self.mart.read().filter(is_stale)
            if stale_partitions:
                fact = self._fact_of(stale_partitions, zones)
                self.fact.replace_partitions(
                    fact,
                    PARTITION_COLUMNS,
                    stale_partitions,
                    **{_UNSETTLED: stale_partitions},
                )
                mart = sliced_mart(self.fact.read().filter(is_stale))
                self.mart.replace_partitions(mart, PARTITION_COLUMNS, stale_partitions)
            if not _have_same_rows(zones, old_zones):
                self.publish_zones(zone_list)
            self.mart.keep_note(_COVERED, loads)
            self.fact.keep_note(_UNSETTLED, [])
            relabelled_counts = _count_relabelled_trips(
                self.fact.read().filter(is_stale), changed_locations
            )
            return diff_marts(
                before, self.mart.read().filter(is_stale), relabelled_counts
            )

    def _fact_of(
        self, partitions: Sequence[PartitionKey], zones: DataFrame
    ) -> DataFrame:
        # Filter to the partitions before staging to avoid deduplicating other months.
        green, yellow = (
            with_service_type(history.trips(), history.feed).filter(
                _partition_predicate(partitions, "pickup_datetime")
            )
            for history in self.histories
        )
        return build_partitioned_fact(
            stage_green_low_shuffle(green), stage_yellow(yellow), zones
        )

    def _history_names(self) -> list[str]:
        return [history.register() for history in self.histories]

    def _current_loads(self) -> dict[str, list[str]]:
        return {history.name: history.partitions() for history in self.histories}

    def _stale_slices(
        self, loads: dict[str, list[str]], changed_locations: DataFrame
    ) -> list[PartitionKey]:
        """Return the partitions to recompute, at most two per month.

        A partition is stale if it gained or lost trips, has trips at a changed location, or is
        still pending from an interrupted refresh.
        """
        processed_loads = self.mart.note(_COVERED)
        trip_dfs = []
        for history in self.histories:
            if changed_loads := set(loads[history.name]) ^ set(
                processed_loads[history.name]
            ):
                paths = ((history.folder / load).path for load in changed_loads)
                pickup_times = self.spark.read.schema(
                    f"pickup_datetime {TIMESTAMP}"
                ).parquet(*paths)
                trip_dfs.append(with_service_type(pickup_times, history.feed))
        if not changed_locations.isEmpty():
            trip_dfs.append(
                _filter_affected_trips(
                    union_services(*map(self.model, STAGED_FEEDS)), changed_locations
                )
            )
        partitions = list(self.fact.note(_UNSETTLED) or ())
        if trip_dfs:
            keys_df = reduce(
                DataFrame.union,
                (
                    with_partition_month(df).select(*PARTITION_COLUMNS)
                    for df in trip_dfs
                ),
            )
            keys_df = keys_df.distinct().selectExpr(
                "service_type", f"STRING({PARTITION_MONTH})"
            )
            partitions += keys_df.collect()
        return list(set(map(tuple, partitions)))


def diff_marts(
    before: DataFrame, after: DataFrame, relabelled_counts: DataFrame
) -> DataFrame:
    """Return mart rows that were added, removed, changed in count or revenue, or only relabelled."""
    before, after = (
        mart.selectExpr(
            *MART_KEY,
            f"total_monthly_trips AS trips_{side}",
            f"{MART_REVENUE} AS revenue_{side}",
        )
        for side, mart in (("before", before), ("after", after))
    )
    change_kind_sql = """CASE
        WHEN trips_before IS NULL THEN 'added'
        WHEN trips_after IS NULL THEN 'removed'
        WHEN trips_before != trips_after OR NOT revenue_before <=> revenue_after THEN 'changed'
        WHEN relabelled_trips > 0 THEN 'relabelled'
    END"""
    after = join_null_safe(after, relabelled_counts, MART_KEY, "left")
    return cast_decimals_to_double(
        join_null_safe(before, after, MART_KEY, "full")
        .selectExpr(
            *MART_KEY,
            f"{change_kind_sql} AS change_kind",
            "coalesce(trips_before, 0) AS trips_before",
            "coalesce(trips_after, 0) AS trips_after",
            "revenue_before",
            "revenue_after",
            "coalesce(relabelled_trips, 0) AS relabelled_trips",
        )
        .filter("change_kind IS NOT NULL")
    )


def feeds_to_revenue_mart(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run the full pipeline: load the raw taxi files, rebuild the revenue mart and run the checks.

    Check results are written to the ``quality_report`` table. Every stage either adds only missing
    data or overwrites its output, so an interrupted run can be resumed by rerunning it.
    """
    warehouse = LoadedWarehouse(namespace or Namespace.scratch(spark), data_dir)
    warehouse.load_deliveries()
    warehouse.rebuild_from_histories()
    warehouse.test(fail_on_error=fail_on_error)
    return cast_decimals_to_double(warehouse.mart.read().selectExpr(*MART_COLUMNS))


def refresh_revenue_mart(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Load pending source files, rewrite only the affected months and return the mart diff.

    If the namespace has no warehouse, one is built from the history tables before the load.
    """
    warehouse = LoadedWarehouse(namespace or Namespace.scratch(spark), data_dir)
    if not warehouse.is_built():
        warehouse.rebuild_from_histories()
    warehouse.load_deliveries()
    return warehouse.refresh(read_zone_list(spark, data_dir)).drop("relabelled_trips")


def refresh_after_zone_change(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    new_list: str = REVISED_ZONE_LOOKUP,
) -> DataFrame:
    """Apply a new zone list to the warehouse, rewriting only the affected months.

    Trips are added once both their locations are known and removed when either becomes unknown.
    Returns the changed mart rows, each with a count of retained trips whose borough or zone name
    changed. If the namespace has no warehouse, one is first built with the old zone list in
    ``data_dir``.
    """
    warehouse = LoadedWarehouse(namespace or Namespace.scratch(spark), data_dir)
    if not warehouse.is_built():
        warehouse.rebuild_from_histories()
    warehouse.catch_up()
    return warehouse.refresh(read_zone_list(spark, data_dir, new_list))


def _filter_affected_trips(trips: DataFrame, changed_locations: DataFrame) -> DataFrame:
    """Keep trips with a changed pickup or dropoff location, adding ``<prefix>_was_known`` flags."""
    for prefix in ("pickup", "dropoff"):
        trips = join_zones(
            trips,
            f"{prefix}_locationid",
            changed_locations,
            {"was_known": f"{prefix}_was_known"},
            "left",
        )
    return trips.filter("pickup_was_known IS NOT NULL OR dropoff_was_known IS NOT NULL")


def _count_relabelled_trips(fact: DataFrame, changed_locations: DataFrame) -> DataFrame:
    """Count retained trips per mart row whose pickup or dropoff borough or zone name changed."""
    fact = fact.limit(0) if changed_locations.isEmpty() else fact
    relabelled = _filter_affected_trips(fact, changed_locations).filter(
        "(pickup_was_known AND dropoff_was_known) IS NOT FALSE"
    )
    grouped = relabelled.groupBy(
        "pickup_zone", month_start("pickup_datetime"), "service_type"
    )
    return grouped.agg(row_count()).toDF(*MART_KEY, "relabelled_trips")


def _have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    return left.exceptAll(right).union(right.exceptAll(left)).isEmpty()


def _partition_predicate(
    partitions: Sequence[PartitionKey], time_column: str
) -> Column:
    """Build a filter for the given partitions, using time ranges to allow predicate pushdown."""

    def in_month_sql(month: str | None) -> str:
        if month is None:
            return f"{time_column} IS NULL"
        return f"{time_column} >= DATE '{month}' AND {time_column} < add_months(DATE '{month}', 1)"

    conditions = (
        f"service_type = '{service}' AND {in_month_sql(month)}"
        for service, month in partitions
    )
    return F.expr(" OR ".join(conditions) or "false")


JOBS = (feeds_to_revenue_mart, refresh_revenue_mart, refresh_after_zone_change)
