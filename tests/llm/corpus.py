"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.definitions import build_query
from farehouse.sources.tables import create_small_df

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Zwei  Wörter",
    "  leading and trailing \n",
    "no break space\x1cand\x85more",
    "nul \0 and emoji 🚕 and 漢字 and é",
    "▁ marks ▁▁ <s> </s> <unk> <|endoftext|> it's",
    "x" * 5000,
]

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMNS = (
    """key KEY_ cut cut_runs cut_lines cut_numbers score node salt rank row piece length
    offset kept digest host runs share n_words sequence_id""".split()
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text with almost no repeated word trigrams."""
    rng = random.Random(seed)
    syllables = (
        "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu é ñ".split()
    )
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    return " ".join(
        f"edit{sum(positions)}x{i}" if i in positions else word
        for i, word in enumerate(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""
    docs = create_small_df(
        spark, rows, {"doc_id": "bigint", "text": "string"}
    ).repartition(3)
    extra_columns = {name: F.lit(name) for name in [*COLLIDING_COLUMNS, "a.b"]}
    return docs.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("k"), F.lit(None).cast("int"))}
    )


def write_documents(output_dir: Path, rows: Sequence[Row]) -> str:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(["web"] * len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    return str(output_dir)


def read_rows(data_dir: str) -> list[Row]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return pa.table(connection.sql(build_query(query_name)))


def brute_force_components(sets: dict, is_linked: Callable[[int, int], bool]) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs.

    ``is_linked`` receives the sizes of a pair's intersection and union.
    """
    components = {key: {key} for key in sets}
    for a, b in combinations(sets, 2):
        min_size, max_size = sorted((len(sets[a]), len(sets[b])))
        if (
            min_size
            and is_linked(min_size, max_size)
            and components[a] is not components[b]
        ):
            intersection_size = len(sets[a] & sets[b])
            if is_linked(intersection_size, min_size + max_size - intersection_size):
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
    return {key: min(component) for key, component in components.items()}


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
