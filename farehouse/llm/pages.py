"""Extract the main text of web pages using per-host wrapper induction.

Text nodes are counted by label path across all pages of the same host and of the same layout. A
text found on nearly all pages that share its context is a boilerplate candidate, and the smallest
page containing it serves as its template. Those pages are aligned with the template and vote on
whether they have the text at the same position. Texts with near-unanimous agreement are constant;
slots that vary are content. Menus, adverts and comments also vary, so they are distinguished from
the article by their markup, their links and their position outside the article region.

Pages are joined only to relevant templates, as trees of digests and through salted joins, so a very
large host does not produce a skewed task.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.chunks import map_chunks
from farehouse.llm.documents import sanitize_text, workspace
from farehouse.llm.dom import parse_page
from farehouse.llm.wrappers import (
    Vote,
    extract_main_text,
    outline,
    deserialize_template,
    vote_on_candidates,
)
from farehouse.operators.salting import (
    join_salted,
    salted_lookup,
    collect_salts,
    with_salt,
)
from farehouse.operators.sizing import repartition_if_small
from farehouse.sources.tables import read_table
from farehouse.storage.scratch import Materializer, materialize

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

MIN_AGREEMENT = 0.9

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_OUTLINES_SCHEMA = """url string, page bigint, outline struct<tree: string, wording: bigint,
    scopes: array<bigint>, places: array<bigint>,
    texts: array<struct<place: bigint, text: bigint>>>"""
_VOTES_SCHEMA = """content bigint, wording bigint, template bigint,
    votes array<struct<scope: bigint, slot: int, node: int, counts: boolean>>"""

# Pack size and content hash into one number, and unpack it. min() on a struct would force a sort.
_SIZE_SORT_KEY_SQL = f"size * {2**64}BD + content + {2**63}BD"
_SMALLEST_CONTENT_SQL = f"BIGINT(smallest % {2**64}BD - {2**63}BD)"


def induce_wrappers(
    pages: DataFrame, min_agreement: float = MIN_AGREEMENT
) -> DataFrame:
    """Return ``constants``, as (node, support count) pairs, per ``url`` and ``page`` that has any.

    A text is constant if it appears on at least ``min_agreement`` of the distinct pages that share
    its context, within either its host or its layout.
    """
    pages = _with_host(pages).filter("host != '' AND html != ''")
    with workspace(pages.sparkSession) as store:
        outlines = map_chunks(pages, _build_outlines, _OUTLINES_SCHEMA, by="html")
        content_hash_expr = "xxhash64(outline.scopes, outline.tree) AS content"
        outlines = store(
            outlines.selectExpr("url", "page", "outline.*", content_hash_expr)
        )
        distinct_pages = store(outlines.drop("url", "page").dropDuplicates(["content"]))
        page_templates = _join_templates(
            distinct_pages,
            store(_find_constant_candidates(distinct_pages, min_agreement)),
            store,
        )
        votes = map_chunks(page_templates, _compute_votes, _VOTES_SCHEMA, by="tree")
        votes = store(
            votes.selectExpr("content", "wording", "template", "inline(votes)")
        )
        page_hashes = outlines.select("url", "page", "content").distinct()
        constants = salted_lookup(
            page_hashes, _find_constant_nodes(votes, min_agreement), "content", "page"
        )
        return materialize(constants.drop("content"))


def extract_main_texts(
    pages: DataFrame, *, min_agreement: float = MIN_AGREEMENT
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_chars`` for each row.

    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are joined by newlines; ``<br>`` ends a block. Null or empty HTML yields an empty string. A page
    with no host in its URL, or no other distinct page on its host, is extracted from markup alone.
    Duplicate rows get the same result and do not cause each other's text to count as boilerplate.
    Other columns are ignored, and empty input returns no rows.
    """
    with_constants = _with_host(pages).join(
        induce_wrappers(pages, min_agreement), ["url", "page"], "left"
    )
    texts = map_chunks(
        with_constants,
        _extract_chunk_texts,
        "page_id bigint, url string, text string",
        by="html",
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    page_key = F.xxhash64("page_id", "url", "html").alias("page")
    return pages.select("page_id", "url", sanitize_text("html"), host, page_key)


def _build_outlines(rows: pa.RecordBatch) -> dict:
    pages = zip(rows["host"].to_pylist(), rows["html"].to_pylist())
    outlines = [outline(host, parse_page(markup)) for host, markup in pages]
    return {"url": rows["url"], "page": rows["page"], "outline": outlines}


def _explode_positions(pages: DataFrame) -> DataFrame:
    """Explode each page into one salted row per ``scope`` and ``place``."""
    page_scopes = pages.withColumn("scope", F.explode("scopes"))
    return with_salt(
        page_scopes.selectExpr("content", "scope", "explode(places) AS place"),
        "content",
    )


def _find_constant_candidates(pages: DataFrame, min_agreement: float) -> DataFrame:
    """Return each ``text`` frequent enough in a ``scope`` and ``place``, with its ``template``."""
    page_count = F.expr("count(*) AS asked")
    positions = (
        _explode_positions(pages)
        .groupBy("scope", "place")
        .agg(page_count, collect_salts())
    )
    repeated_texts = (
        pages.selectExpr(
            "content", "length(tree) AS size", "texts", "explode(scopes) AS scope"
        )
        .selectExpr("content", "size", "scope", "inline(texts)")
        .groupBy("scope", "place", "text")
        .agg(
            F.expr("count(*) AS agreed"),
            F.expr(f"min({_SIZE_SORT_KEY_SQL}) AS smallest"),
        )
        .filter("agreed > 1")
        .withColumn("template", F.expr(_SMALLEST_CONTENT_SQL))
    )
    # The template page contains this position, so the position's salts include that page's salt.
    positions = positions.withColumn("place_salts", F.col("salts"))
    return (
        join_salted(
            with_salt(repeated_texts, "template"), positions, ["scope", "place"]
        )
        .filter(F.col("agreed") / F.col("asked") >= min_agreement)
        .selectExpr("scope", "place", "text", "template", "place_salts AS salts")
    )


def _join_templates(
    pages: DataFrame, candidates: DataFrame, store: Materializer
) -> DataFrame:
    """Join each page once to every template with candidates in one of its scopes and positions."""
    positions = candidates.groupBy("scope", "place", "salts").agg(
        F.collect_set("template").alias("templates")
    )
    pairs = join_salted(_explode_positions(pages), positions, ["scope", "place"])
    pairs = store(
        pairs.selectExpr("content", "explode(templates) AS template").distinct()
    )
    templates = (
        candidates.groupBy("template")
        .agg(F.collect_list(F.array("scope", "text")).alias("candidates"))
        .join(
            pages.selectExpr("content AS template", "tree AS template_tree"), "template"
        )
    )
    page_trees = pages.select("content", "wording", "scopes", "tree")
    return salted_lookup(
        pairs.join(page_trees, "content"), templates, "template", "content"
    )


def _compute_votes(rows: pa.RecordBatch) -> dict:
    def compute_row_votes(row: dict) -> list[Vote]:
        page = deserialize_template(row["tree"])
        template = deserialize_template(row["template_tree"])
        return list(
            vote_on_candidates(
                page, row["scopes"], template, set(map(tuple, row["candidates"]))
            )
        )

    key_columns = {name: rows[name] for name in ("content", "wording", "template")}
    return key_columns | {"votes": [compute_row_votes(row) for row in rows.to_pylist()]}


def _find_constant_nodes(votes: DataFrame, min_agreement: float) -> DataFrame:
    """Collect, per ``content`` hash, the nodes whose slots meet the agreement threshold."""
    votes = with_salt(votes, "content")
    slot_keys = ["template", "scope", "slot"]
    slot_stats = votes.groupBy(*slot_keys).agg(
        F.expr("avg(IF(counts, INT(node IS NOT NULL), NULL)) AS agreement"),
        F.expr(
            "count(DISTINCT IF(counts AND node IS NOT NULL, wording, NULL)) AS witnesses"
        ),
        collect_salts(),
    )
    constant_slots = slot_stats.filter(F.col("agreement") >= min_agreement)
    nodes = join_salted(votes.filter("node IS NOT NULL"), constant_slots, slot_keys)
    return nodes.groupBy("content").agg(
        F.expr("collect_set(array(node, witnesses)) AS constants")
    )


def _extract_chunk_texts(rows: pa.RecordBatch) -> dict:
    pages = zip(rows["html"].to_pylist(), rows["constants"].to_pylist())
    texts = [
        extract_main_text(parse_page(markup), constants or ())
        for markup, constants in pages
    ]
    return {"page_id": rows["page_id"], "url": rows["url"], "text": texts}


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article, removing the host's template and other boilerplate."""
    return extract_main_texts(
        repartition_if_small(read_table(spark, data_dir, "pages", PAGES_SCHEMA))
    )


JOBS = (extract_pages,)
