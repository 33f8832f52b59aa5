"""Reader for the zone lookup, with all columns as strings."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.schemas import ZONE_LIST_SCHEMA
from farehouse.sources.csv_files import read_by_header
from farehouse.sources.tables import locate_table, read_table
from farehouse.storage.location import Location

ZONE_LOOKUP = "zone_lookup"
REVISED_ZONE_LOOKUP = "zone_lookup_revised"


def read_zone_list(
    spark: SparkSession, data_dir: str, name: str = ZONE_LOOKUP
) -> DataFrame:
    """Read ``<name>.csv`` if it exists, falling back to the table of the same name.

    Only empty fields are treated as null: NA and N/A are valid names in this dataset.
    """
    file = Location(spark, data_dir) / f"{name}.csv"
    columns = list(ZONE_LIST_SCHEMA)
    if file.exists():
        return read_by_header(spark, [file], columns, required=columns).drop(
            "file_path"
        )
    if name == ZONE_LOOKUP:
        return read_table(spark, data_dir, name, ZONE_LIST_SCHEMA)
    # Other lookup tables may store their IDs as numeric types.
    zones_df = spark.read.parquet(locate_table(spark, data_dir, name).path)
    return zones_df.selectExpr(*(f"STRING({column}) AS {column}" for column in columns))
