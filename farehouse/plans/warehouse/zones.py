"""The zone dimension and its lookup helpers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions.measures import row_count
from farehouse.operators.sizing import broadcast_if_small
from farehouse.sources.zone_list import read_zone_list
from farehouse.storage.tables import Namespace, publish

ZONE_MODEL = "zone_dimension"


def build_zones(zone_list: DataFrame) -> DataFrame:
    """Cast location IDs to integers and rename the Boro service zone to Green, after its cabs.

    A non-integer or duplicate ID fails any job that reads the result, because joining on it would
    drop or duplicate trips.
    """
    cast_id_sql = """coalesce(
        try_cast(locationid AS INT),
        raise_error(concat('locationid must be a whole number, got ', coalesce(locationid, 'null')))
    )"""
    unique_id_sql = "IF(listed = 1, locationid, raise_error(concat('location listed twice: ', locationid)))"
    return (
        zone_list.withColumn("locationid", F.expr(cast_id_sql))
        .withColumn("listed", row_count().over(Window.partitionBy("locationid")))
        .selectExpr(
            f"{unique_id_sql} AS locationid",
            "borough",
            "zone",
            "replace(service_zone, 'Boro', 'Green') AS service_zone",
        )
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension from the zone list in ``data_dir``."""
    return build_zones(read_zone_list(spark, data_dir))


def filter_known_zones(zones: DataFrame) -> DataFrame:
    """Keep the locations with a known borough."""
    return zones.filter("borough != 'Unknown'")


def find_changed_locations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return known locations that were added, removed or relabelled, with a ``was_known`` flag."""
    before, after = (
        filter_known_zones(zones).selectExpr(
            "locationid", f"struct(borough, zone) AS {side}"
        )
        for side, zones in (("before", before), ("after", after))
    )
    changed = before.join(after, "locationid", "full").filter("NOT before <=> after")
    return changed.selectExpr("locationid", "before IS NOT NULL AS was_known")


def join_zones(
    df: DataFrame,
    join_key: str,
    zones: DataFrame,
    aliases: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``zones`` on ``join_key``, adding zone columns under the given aliases."""
    columns = (f"{column} AS {alias}" for column, alias in aliases.items())
    lookup = broadcast_if_small(zones.selectExpr("locationid AS _location", *columns))
    return df.join(lookup, F.expr(f"{join_key} = _location"), how).drop("_location")


def flag_listed_location(
    df: DataFrame, join_key: str, zones: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the location in ``join_key`` exists in ``zones``."""
    joined = join_zones(df, join_key, zones, {"locationid": flag_column}, "left")
    return joined.withColumn(flag_column, F.isnotnull(flag_column))


def flag_known_locations(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_known`` and ``dropoff_known``. The fact includes trips where both are true."""
    for prefix in ("pickup", "dropoff"):
        staged = flag_listed_location(
            staged, f"{prefix}_locationid", filter_known_zones(zones), f"{prefix}_known"
        )
    return staged


def zone_dimension(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Load the zone list and publish it as the zone dimension, unknown locations included."""
    return publish(read_zones(spark, data_dir), ZONE_MODEL, namespace)


JOBS = (zone_dimension,)
