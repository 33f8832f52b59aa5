"""CSV reader that maps columns by header name.

Spark applies a schema by position, which silently swaps the columns of a reordered file. This
module reads each header first, then scans files with the same header together.

A large "file" may be a directory of part files that all start with the same header. Gzip is not
splittable, so part files are the way to read a large month in parallel.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farehouse.schemas import STRING
from farehouse.sources.tables import create_small_df
from farehouse.storage.location import Location

# Standard CSV: quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def list_matching_files(
    spark: SparkSession, data_dir: str, pattern: str
) -> list[Location]:
    """List the files in a directory whose names fully match a regular expression."""
    folder = Location(spark, data_dir)
    if not folder.is_folder():
        raise FileNotFoundError(f"{data_dir} is no folder")
    return [entry for entry in folder.children() if re.fullmatch(pattern, entry.name)]


def extract_file_name(path_col: str, pattern: str) -> Column:
    """Extract the file name, or the directory name for part files, from a path column."""
    return F.regexp_extract(path_col, f"/({pattern})(?:/[^/]+)?$", 1)


def read_header_line(file: Location, encoding: str = "UTF-8") -> str | None:
    """Return the first line of a file or its part files, or None if there are no lines."""
    parts = file.entries() if file.is_folder() else [file]
    lines = (part.first_line(encoding) for part in parts)
    return next(
        (line.removeprefix("\ufeff") for line in lines if line is not None), None
    )


def read_by_header(
    spark: SparkSession,
    files: Iterable[Location],
    columns: Sequence[str],
    encoding: str = "UTF-8",
    required: Sequence[str] = (),
) -> DataFrame:
    """Read ``columns`` as strings, along with each row's ``file_path``.

    Header matching ignores case and order, and uses the first occurrence of a duplicate name.
    Extra columns are dropped. Missing columns are null, or raise an error if ``required``.
    """
    paths_by_header = defaultdict(list)
    for file in files:
        header = read_header_line(file, encoding)
        if header == "":
            raise ValueError(f"{file} does not start with a header")
        names = () if header is None else tuple(next(csv.reader([header.lower()])))
        if missing_columns := [name for name in required if name not in names]:
            raise ValueError(f"{file} lacks the columns {', '.join(missing_columns)}")
        if names:
            paths_by_header[names].append(file.path)
    if not paths_by_header:
        return create_small_df(
            spark, [], dict.fromkeys(["file_path", *columns], STRING)
        )
    dfs = (
        _scan(spark, paths, names, columns, encoding)
        for names, paths in paths_by_header.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def _scan(
    spark: SparkSession,
    paths: list[str],
    header: Sequence[str],
    columns: Sequence[str],
    encoding: str,
) -> DataFrame:
    # If the header is usable as a schema, Spark validates every part file against it.
    is_valid_header = len(set(header)) == len(header) and all(header)
    fields = header if is_valid_header else [f"cell_{i}" for i in range(len(header))]
    schema = StructType([StructField(name, StringType()) for name in fields])
    raw_df = spark.read.csv(
        paths,
        schema,
        encoding=encoding,
        multiLine=True,
        enforceSchema=not is_valid_header,
        **CSV_OPTIONS,
    )
    select_exprs = (
        f"{fields[header.index(name)] if name in header else 'CAST(NULL AS STRING)'} AS {name}"
        for name in columns
    )
    return raw_df.selectExpr("_metadata.file_path", *select_exprs)
