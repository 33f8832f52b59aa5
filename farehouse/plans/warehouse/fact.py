"""The trip fact table: staged trips of both services that start and end in known zones."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import GREEN, YELLOW
from farehouse.plans.warehouse.staging import (
    AMOUNT_COLUMNS,
    union_services,
    read_staged,
    stage_green,
    stage_green_low_shuffle,
)
from farehouse.plans.warehouse.zones import filter_known_zones, join_zones, read_zones
from farehouse.schemas import HISTORY_SCHEMA
from farehouse.sources.tables import (
    find_table,
    history_name,
    read_history,
    read_published,
)
from farehouse.sources.zone_list import ZONE_LOOKUP
from farehouse.storage.location import Location
from farehouse.storage.tables import (
    Namespace,
    current_version,
    publish,
    version_signature,
)

FACT_MODEL = "trip_fact"

# Trip identifiers, metadata, locations and timestamps.
MOVEMENT_COLUMNS = (
    "tripid",
    "unique_row_id",
    "filename",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
)

FACT_COLUMNS = (
    *MOVEMENT_COLUMNS,
    "passenger_count",
    "trip_distance",
    "trip_type",
    *AMOUNT_COLUMNS,
    "payment_type",
    "payment_type_description",
    "service_type",
)

ROUTE_KEY = ("pickup_locationid", "dropoff_locationid")

# Date range of the loaded taxi feeds. Trips outside it come from incorrectly set clocks.
FIRST_DAY = datetime.date(min(GREEN.years + YELLOW.years), 1, 1)
LAST_DAY = datetime.date(max(GREEN.years + YELLOW.years), 12, 31)

# The fact and mart tables are partitioned by service and pickup month.
PARTITION_MONTH = "slice_month"
PARTITION_COLUMNS = ("service_type", PARTITION_MONTH)


def build_fact(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff borough and zone, dropping trips with an unknown location."""
    for prefix in ("pickup", "dropoff"):
        aliases = {"borough": f"{prefix}_borough", "zone": f"{prefix}_zone"}
        trips = join_zones(
            trips, f"{prefix}_locationid", filter_known_zones(zones), aliases
        )
    return trips.selectExpr(*FACT_COLUMNS)


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published fact table if ``data_dir`` is a warehouse, otherwise derive it lazily."""
    return _read_fact(spark, data_dir, unread=())


def read_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact without passenger, distance and payment columns, which is cheaper to derive.

    Green staging breaks ties by all columns in order, so Spark cannot prune any of them. Omitting
    these is safe because they sort last and only break ties between otherwise identical rows.
    """
    columns = list(HISTORY_SCHEMA)
    pruned_columns = columns[columns.index("passenger_count") :]
    return _read_fact(spark, data_dir, pruned_columns).selectExpr(
        *MOVEMENT_COLUMNS, "service_type"
    )


def fact_signature(spark: SparkSession, data_dir: str) -> list[str]:
    """Return a signature that changes whenever :func:`read_fact` may return different rows.

    Only the file system is accessed.
    """
    folder = Location(spark, data_dir)
    if (published := current_version(folder / FACT_MODEL)) is not None:
        return [version_signature(published)]
    table_names = history_name(GREEN), history_name(YELLOW), ZONE_LOOKUP
    sources = [
        folder / f"{ZONE_LOOKUP}.csv",
        *(find_table(spark, data_dir, name) for name in table_names),
    ]
    return [
        source.stamp() for source in sources if source is not None and source.exists()
    ]


def with_partition_month(
    df: DataFrame, time_column: str = "pickup_datetime"
) -> DataFrame:
    return df.withColumn(
        PARTITION_MONTH, F.expr(f"trunc(CAST({time_column} AS DATE), 'month')")
    )


def build_partitioned_fact(
    green: DataFrame, yellow: DataFrame, zones: DataFrame
) -> DataFrame:
    """Build the fact from both staging models, including its partition columns.

    History tables are stored by month and staging preserves that layout, so a partitioned write
    produces few files without a shuffle.
    """
    return with_partition_month(build_fact(union_services(green, yellow), zones))


def trip_fact(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Rebuild the trip fact table, partitioned by service and pickup month."""
    green = stage_green_low_shuffle(read_history(spark, data_dir, GREEN))
    yellow = read_staged(spark, data_dir, YELLOW)
    fact = build_partitioned_fact(green, yellow, read_zones(spark, data_dir))
    return publish(fact, FACT_MODEL, namespace, PARTITION_COLUMNS).drop(PARTITION_MONTH)


def _read_fact(spark: SparkSession, data_dir: str, unread: Sequence[str]) -> DataFrame:
    published = read_published(spark, data_dir, FACT_MODEL)
    if published is not None:
        return published.drop(PARTITION_MONTH)
    columns = (
        f"CAST(NULL AS {data_type}) AS {name}" if name in unread else name
        for name, data_type in HISTORY_SCHEMA.items()
    )
    green = stage_green(read_history(spark, data_dir, GREEN).selectExpr(*columns))
    yellow = read_staged(spark, data_dir, YELLOW)
    return build_fact(union_services(green, yellow), read_zones(spark, data_dir))


JOBS = (trip_fact,)
