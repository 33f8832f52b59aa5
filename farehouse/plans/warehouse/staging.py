"""Staging models: add keys and payment labels to stored taxi trips and cast to exact types.

The two models are written as SQL so that one definition serves as both a catalog view and a
DataFrame transformation. For-hire trips have no meter or fare data and are not staged.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import GREEN, YELLOW, Feed
from farehouse.functions.casts import (
    decimal_amount_sql,
    payment_label_sql,
    floor_to_int_sql,
)
from farehouse.functions.keys import trip_id_sql
from farehouse.operators.sieve import passes_sql, sieve_sql, word_sql
from farehouse.operators.sizing import codegen_barrier_sql
from farehouse.schemas import HISTORY_SCHEMA, to_ddl
from farehouse.sources.tables import history_name, locate_table, read_history
from farehouse.storage.location import Location
from farehouse.storage.tables import Namespace, Table, version_glob

GREEN_MODEL = "stage_green_trips"
YELLOW_MODEL = "stage_yellow_trips"

# The ``service_type`` of each staged feed.
SERVICES = {GREEN: "Green", YELLOW: "Yellow"}
STAGED_FEEDS = {GREEN_MODEL: GREEN, YELLOW_MODEL: YELLOW}

YELLOW_YEAR = 2020

AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)

# The timestamp comes first because Spark sorts fastest with a high-cardinality leading column.
_GREEN_DEDUP_KEY = ("pickup_datetime", "vendorid")

_AMOUNTS_PER_METHOD = 5


def green_staging_sql(history: str, row_limit: int | None = None) -> str:
    """Build SQL to stage green trips that have a vendor, deduplicated by vendor and pickup time.

    Most keys are unique. A scan of the keys finds candidate duplicates, and only those rows are
    shuffled and then rebalanced by month. All other rows keep the history table's partitioning.
    """
    key_hash = f"xxhash64({', '.join(_GREEN_DEDUP_KEY)})"
    columns = ", ".join(HISTORY_SCHEMA)
    trips = (
        f"(SELECT *, {key_hash} AS key_hash FROM {history} WHERE vendorid IS NOT NULL)"
    )
    duplicate_hashes = (
        f"(SELECT key_hash FROM {trips} GROUP BY key_hash HAVING count(*) > 1)"
    )
    joined = f"""
        SELECT /*+ BROADCAST(sieve) */ {columns}
        FROM {trips}
        LEFT JOIN ({sieve_sql(duplicate_hashes, "key_hash")}) AS sieve ON {word_sql("key_hash")} = _word"""
    maybe_duplicate = passes_sql("key_hash")
    deduplicated = f"""(
        {joined} WHERE NOT {maybe_duplicate}
        UNION ALL
        SELECT {columns}
        FROM (
            SELECT /*+ REBALANCE(month) */ *, trunc(DATE(pickup_datetime), 'month') AS month
            FROM {_deduplicate_sql(f"({joined} WHERE {maybe_duplicate})")}
        )
    )"""
    return _cast_columns_sql(deduplicated, "true", row_limit)


def yellow_staging_sql(
    history: str, year: int = YELLOW_YEAR, row_limit: int | None = None
) -> str:
    """Build SQL to stage yellow trips that have a vendor and a pickup in ``year``.

    The year is filtered as a timestamp range to allow Parquet predicate pushdown.
    """
    start, end = (
        f"TIMESTAMP_NTZ '{bound:04d}-01-01 00:00:00'" for bound in (year, year + 1)
    )
    in_year = f"pickup_datetime >= {start} AND pickup_datetime < {end}"
    return _cast_columns_sql(history, f"vendorid IS NOT NULL AND {in_year}", row_limit)


def stage_green(history: DataFrame) -> DataFrame:
    """Return the rows of :func:`green_staging_sql` in one scan that allows time filter pushdown."""
    query = _cast_columns_sql(_deduplicate_sql("{history}"), "true", None)
    return history.sparkSession.sql(query, history=history)


def stage_green_low_shuffle(history: DataFrame) -> DataFrame:
    """Stage green trips for full-row reads, shuffling few rows and keeping months clustered."""
    return history.sparkSession.sql(green_staging_sql("{history}"), history=history)


def stage_yellow(history: DataFrame, year: int = YELLOW_YEAR) -> DataFrame:
    return history.sparkSession.sql(
        yellow_staging_sql("{history}", year), history=history
    )


def read_staged(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read and stage the green or yellow history table in ``data_dir``."""
    stage = {GREEN: stage_green, YELLOW: stage_yellow}[feed]
    return stage(read_history(spark, data_dir, feed))


def with_service_type(staged: DataFrame, feed: Feed) -> DataFrame:
    return staged.withColumn("service_type", F.lit(SERVICES[feed]))


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Union the staged green and yellow trips, tagged with their ``service_type``."""
    return with_service_type(green, GREEN).unionByName(
        with_service_type(yellow, YELLOW)
    )


def attach_history(namespace: Namespace, data_dir: str, feed: Feed) -> str:
    """Register the history table that a namespace's views read from, and return its catalog name.

    Prefer the namespace's own table, then that of the namespace in ``data_dir``, since every load
    and upsert keeps those up to date. If neither exists, register the history files in ``data_dir``
    under the same name, to be replaced by the first load.
    """
    spark, name = namespace.spark, history_name(feed)
    for candidate in (namespace, Namespace.open_at(Location(spark, data_dir))):
        if candidate is not None and (table := Table(candidate, name)).exists():
            return table.register()
    source_glob = version_glob(locate_table(spark, data_dir, name))
    namespace.attach(
        name, source_glob, to_ddl(HISTORY_SCHEMA), recursiveFileLookup="true"
    )
    return namespace.qualified(name)


def stage_green_trips(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the green staging view: typed, keyed and deduplicated by vendor and pickup time."""
    namespace = namespace or Namespace.scratch(spark)
    history = attach_history(namespace, data_dir, GREEN)
    namespace.create_view(GREEN_MODEL, green_staging_sql(history))
    return namespace.read(GREEN_MODEL)


def stage_yellow_trips(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    year: int = YELLOW_YEAR,
) -> DataFrame:
    """Publish the yellow staging view for one year: typed and keyed, but not deduplicated."""
    namespace = namespace or Namespace.scratch(spark)
    history = attach_history(namespace, data_dir, YELLOW)
    namespace.create_view(YELLOW_MODEL, yellow_staging_sql(history, year))
    return namespace.read(YELLOW_MODEL)


def _deduplicate_sql(trips: str) -> str:
    """Build SQL to keep the first trip per vendor and pickup time, ordered by all other columns.

    The ordering makes the result deterministic. Spark also applies the rank filter before the
    shuffle, so skewed keys are not a problem.
    """
    key = ", ".join(_GREEN_DEDUP_KEY)
    tie_breakers = ", ".join(
        name for name in HISTORY_SCHEMA if name not in _GREEN_DEDUP_KEY
    )
    return f"""(
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {tie_breakers}) AS place
            FROM {trips}
            WHERE vendorid IS NOT NULL
        )
        WHERE place = 1
    )"""


def _cast_columns_sql(source: str, condition: str, row_limit: int | None) -> str:
    """Build SQL to filter and cast rows. ``row_limit`` keeps those with the lowest fingerprints."""
    filtered = f"SELECT * FROM {source} WHERE {condition}"
    if row_limit is not None:
        filtered += f" ORDER BY ALL NULLS LAST LIMIT {row_limit:d}"
    decimal_columns = ("trip_distance", *AMOUNT_COLUMNS)
    columns = {
        "tripid": trip_id_sql(),
        "unique_row_id": "unique_row_id",
        "filename": "filename",
        "vendorid": floor_to_int_sql("vendorid"),
        "ratecodeid": floor_to_int_sql("ratecodeid"),
        "pickup_locationid": floor_to_int_sql("pickup_location_id"),
        "dropoff_locationid": floor_to_int_sql("dropoff_location_id"),
        "pickup_datetime": "pickup_datetime",
        "dropoff_datetime": "dropoff_datetime",
        "store_and_fwd_flag": "store_and_fwd_flag",
        "passenger_count": floor_to_int_sql("passenger_count", from_text=False),
        "trip_distance": "trip_distance",
        "trip_type": floor_to_int_sql("trip_type"),
        **{name: name for name in AMOUNT_COLUMNS},
        "payment_type": floor_to_int_sql("payment_type"),
    }
    typed = f"SELECT {', '.join(f'{expr} AS {name}' for name, expr in columns.items())} FROM ({filtered})"
    for batch in batched(decimal_columns, _AMOUNTS_PER_METHOD):
        projection = (
            f"{decimal_amount_sql(name)} AS {name}" if name in batch else name
            for name in columns
        )
        typed = f"SELECT {', '.join(projection)} FROM ({codegen_barrier_sql(typed)})"
    payment_label = f"{payment_label_sql('payment_type')} AS payment_type_description"
    return f"SELECT *, {payment_label} FROM ({typed})"


JOBS = (stage_green_trips, stage_yellow_trips)
