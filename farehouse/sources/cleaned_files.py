"""Read cleaned CSV files as unparsed lines so that the strict load can report validation errors."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.feeds import FEEDS
from farehouse.operators.ranking import with_running_total
from farehouse.operators.sizing import broadcast_if_small
from farehouse.schemas import CLEANED_FILES_SCHEMA, CLEANED_LINES_SCHEMA
from farehouse.sources.csv_files import list_matching_files, extract_file_name
from farehouse.sources.tables import find_table, read_table, create_small_df
from farehouse.storage.scratch import materialize

# A cleaned file's name without its extension. The capture groups are feed, year and month.
CLEANED_STEM_PATTERN = f"({'|'.join(FEEDS)})_([0-9]{{4}})_(1[0-2]|[1-9])"


class CleanedFiles(NamedTuple):
    """CSV headers (one row per ``part`` file) and lines (one row per record)."""

    headers: DataFrame
    lines: DataFrame


def read_cleaned_files(spark: SparkSession, data_dir: str) -> CleanedFiles:
    """Read the ``cleaned_files`` and ``cleaned_lines`` tables, falling back to the CSV files.

    A file is ``<feed>_<year>_<month>.csv``, or a directory of part files with or without that
    extension, as written by extraction. Each part has its own header. Records are numbered in read
    order, and may span multiple lines if a quoted field contains line breaks.
    """
    if find_table(spark, data_dir, "cleaned_lines") is not None:
        return _as_single_part(
            read_table(spark, data_dir, "cleaned_files", CLEANED_FILES_SCHEMA),
            read_table(spark, data_dir, "cleaned_lines", CLEANED_LINES_SCHEMA),
        )

    pattern = f"{CLEANED_STEM_PATTERN}(?:[.]csv)?"
    files = list_matching_files(spark, data_dir, pattern)
    if len({file.name.removesuffix(".csv") for file in files}) < len(files):
        raise ValueError(
            f"{data_dir} holds a month both with and without the extension .csv"
        )
    if not files:
        return _as_single_part(
            *(
                create_small_df(spark, [], schema)
                for schema in (CLEANED_FILES_SCHEMA, CLEANED_LINES_SCHEMA)
            )
        )

    lines = spark.read.text([file.path for file in files], lineSep="\n").selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_id",
        "make_valid_utf8(value) AS line_text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd_quotes""",
    )
    lines = materialize(lines)
    file_name = F.concat(
        F.substring_index(extract_file_name("part", pattern), ".", 1), F.lit(".csv")
    )
    first_line = F.expr("min_by(line_text, line_id) FILTER (WHERE block = 0)")
    parts = lines.groupBy("part").agg(
        file_name.alias("file_name"),
        F.expr("min(line_id) FILTER (WHERE block = 0) AS header_id"),
        F.rtrim(first_line, F.lit("\r")).alias("header_text"),
        F.expr("any(odd_quotes = 1) AS has_breaks"),
    )
    parts = materialize(parts)
    # A file with CR-only line endings is read as one header. Keep it as a record so it is rejected.
    lines = lines.join(broadcast_if_small(parts), "part").filter(
        r"line_id != header_id OR contains(header_text, '\r')"
    )
    records = lines.filter("NOT has_breaks").select("part", *CLEANED_LINES_SCHEMA)
    records = records.unionByName(_merge_multiline_records(lines.filter("has_breaks")))
    records = records.withColumn("line_text", F.rtrim("line_text", F.lit("\r")))
    return CleanedFiles(
        parts.select("part", *CLEANED_FILES_SCHEMA), records.filter("line_text != ''")
    )


def _as_single_part(headers: DataFrame, lines: DataFrame) -> CleanedFiles:
    return CleanedFiles(
        *(df.withColumn("part", F.col("file_name")) for df in (headers, lines))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines from one unpaired quote to the next into a single record.

    Quotes are counted in parallel across file blocks. A line whose quote is never closed is left
    unmerged, so the load rejects it and therefore its file.
    """
    with_counts = with_running_total(
        lines, ["part"], ["line_id"], "odd_quotes", F.col("block")
    )
    with_counts = with_counts.withColumn("record", F.expr("weight_before DIV 2"))
    is_multiline = F.expr(
        "(odd_quotes = 1 OR weight_before % 2 = 1) AND record < group_weight DIV 2"
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("block", "line_id", "line_text"))
    )
    merged = (
        with_counts.filter(is_multiline)
        .groupBy("part", "file_name", "record")
        .agg(
            sorted_lines[0]["line_id"].alias("line_id"),
            F.array_join(sorted_lines["line_text"], "\n").alias("line_text"),
        )
        .drop("record")
    )
    return (
        with_counts.filter(~is_multiline)
        .select("part", *CLEANED_LINES_SCHEMA)
        .unionByName(merged)
    )
