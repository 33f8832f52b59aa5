"""Extract delivery archives, each of which has its own column layout."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farehouse.feeds import FEEDS, Feed
from farehouse.functions.cells import parse_value_sql
from farehouse.functions.csv_lines import (
    get_fields_at,
    find_column_indices,
    split_csv_line,
)
from farehouse.schemas import TRIP_SCHEMA
from farehouse.session import run_concurrently
from farehouse.sources.archives import read_archives, unpack_archives
from farehouse.storage.scratch import materialize
from farehouse.storage.tables import Namespace, publish


def clean_archives(unpacked: DataFrame) -> DataFrame:
    """Parse each unpacked line into a cleaned trip with its ``delivery_id`` and ``feed``.

    Header names are resolved to indices once per chunk of lines, before the chunk is exploded.
    """
    lineage_cols = ("delivery_id", "feed")
    parse_exprs = (
        f"{parse_value_sql(f'get(trip, {index})', data_type)} AS {name}"
        for index, (name, data_type) in enumerate(TRIP_SCHEMA.items())
    )
    return (
        unpacked.withColumn("places", find_column_indices("names", _raw_names_sql()))
        .selectExpr(*lineage_cols, "places", "explode(lines) AS line")
        .withColumn("cells", split_csv_line("line"))
        .withColumn("trip", get_fields_at("cells", "places"))
        .selectExpr(*lineage_cols, *parse_exprs)
    )


def extract_feed_archives(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Extract the delivery archives of all feeds into one cleaned table, regardless of layout.

    The trips are published as ``archive_trips``, partitioned by feed. A delivery that is corrupt
    or matches no known feed is rejected entirely and recorded in ``refused_deliveries``.
    """
    namespace = namespace or Namespace.scratch(spark)
    unpacked = materialize(unpack_archives(read_archives(spark, data_dir)))
    rejected = unpacked.filter("refusal IS NOT NULL").select(
        "delivery_id", "source_file", "refusal"
    )
    trips, _ = run_concurrently(
        spark,
        [
            partial(
                publish, clean_archives(unpacked), "archive_trips", namespace, ["feed"]
            ),
            partial(publish, rejected, "refused_deliveries", namespace),
        ],
    )
    return trips


def _raw_names_sql() -> str:
    """Build SQL for each trip column's raw header name in the row's feed, or null if absent."""

    def format_raw_names(feed: Feed) -> str:
        literals = {name: f"'{raw_name}'" for raw_name, name in feed.trip_names.items()}
        return ", ".join(literals.get(name, "NULL") for name in TRIP_SCHEMA)

    cases = (
        f"WHEN '{name}' THEN array({format_raw_names(feed)})"
        for name, feed in FEEDS.items()
    )
    return f"CASE feed {' '.join(cases)} END"


JOBS = (extract_feed_archives,)
