"""Streaming aggregations. State holds one row per group, bounded by zones and time periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import GREEN, YELLOW, Feed
from farehouse.functions.cells import parse_floored_number
from farehouse.functions.measures import cast_decimals_to_double
from farehouse.plans.ingest.extract import clean_trips
from farehouse.plans.warehouse.fact import build_fact
from farehouse.plans.warehouse.mart import MART_KEY, build_mart
from farehouse.plans.warehouse.staging import stage_yellow, with_service_type
from farehouse.plans.warehouse.zones import filter_known_zones, join_zones, read_zones
from farehouse.schemas import HISTORY_SCHEMA
from farehouse.sources.deliveries import stream_delivered_lines
from farehouse.sources.tables import history_name, locate_table, stream_table
from farehouse.storage.tables import Namespace
from farehouse.streaming.sinks import FILES_PER_BATCH, keep_current, name_for_source


def stream_zone_revenue(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep ``yellow_zone_revenue`` in sync with the mart's yellow rows as the history grows.

    After a correction, withdrawal or compaction, the history is re-aggregated into a separate table.
    The view switches to that table once it has caught up, and later loads update it incrementally.
    """
    namespace = namespace or Namespace.scratch(spark)
    name = "yellow_zone_revenue"
    sink_name = name_for_source(
        namespace, name, locate_table(spark, data_dir, history_name(YELLOW))
    )
    history_df = stream_table(
        spark, data_dir, history_name(YELLOW), HISTORY_SCHEMA, files_per_batch
    )
    fact_df = build_fact(
        with_service_type(stage_yellow(history_df), YELLOW), read_zones(spark, data_dir)
    )
    mart_df = keep_current(build_mart(fact_df), namespace, sink_name, MART_KEY)
    if sink_name != name:
        namespace.create_view(name, f"SELECT * FROM {namespace.qualified(sink_name)}")
    return cast_decimals_to_double(mart_df)


def stream_borough_demand_windows(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``borough_demand``: pickups per borough in 1-hour windows sliding every 15 minutes."""

    def stream_pickups(feed: Feed) -> DataFrame:
        return clean_trips(
            stream_delivered_lines(spark, data_dir, feed, files_per_batch), feed
        ).select(
            F.lit(feed.name).alias("feed"),
            "pickup_datetime",
            parse_floored_number("pickup_location_id").alias("location"),
        )

    trips_df = stream_pickups(GREEN).unionByName(stream_pickups(YELLOW))
    zones_df = filter_known_zones(read_zones(spark, data_dir))
    demand_df = (
        join_zones(trips_df, "location", zones_df, {"borough": "pickup_borough"})
        .groupBy("pickup_borough", F.window("pickup_datetime", "1 hour", "15 minutes"))
        .agg(
            *(
                F.expr(f"count_if(feed = '{f.name}') AS {f.name}_trips")
                for f in (GREEN, YELLOW)
            )
        )
        .selectExpr(
            "pickup_borough",
            "window.start AS window_start",
            "green_trips",
            "yellow_trips",
        )
    )
    namespace = namespace or Namespace.scratch(spark)
    return keep_current(
        demand_df, namespace, "borough_demand", ("pickup_borough", "window_start")
    )


JOBS = (stream_zone_revenue, stream_borough_demand_windows)
