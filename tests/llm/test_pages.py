"""Tests for main text extraction. All pages are synthetic."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from farehouse.llm.dom import parse_page
from farehouse.llm.pages import PAGES_SCHEMA, extract_main_texts, extract_pages
from farehouse.llm.tree_matching import match_trees
from farehouse.llm.wrappers import (
    align_to_template,
    extract_main_text,
    serialize_template,
    deserialize_template,
)
from farehouse.sources.tables import create_small_df
from tests.llm.corpus import generate_text
from tests.support import sort_rows, read_input_rows, collect_sorted


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_input_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:h1|p|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(extract_pages(spark, sample_dir)) == sorted(expected)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain &amp; 1 < 2 &#x1F695;", "plain & 1 < 2 🚕"),
        (
            "<P title='a>b'>in<B>li</B>ne\n  text<BR>next<p>open<ul><li>a<li>b</ul>",
            "inline text\nnext\nopen\na\nb",
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>no --><style>p{}</style>yes<!-- cut",
            "yes",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>a</article>",
            "T\na",
        ),
        (
            "<article><p>a <span class=ad>buy</span>b<form>find</form><p hidden>c</article>",
            "a b",
        ),
        (
            "<form><div class='sidebar-layout'><h1>T</h1><p>body</p></div></form>",
            "T\nbody",
        ),
        (
            "<article class='has-comments'><p>a</article><div id=comments><article>long reply",
            "a",
        ),
        (
            "<div class=x><h1>T</h1><p>the story</p></div><div class=y><p>a longer teaser</div>",
            "T\nthe story",
        ),
        (
            "<main><p>see <a>this</a><p><a>only</a></p><ul><li><a>one</a><li><a>two</a></ul>",
            "see this\nonly",
        ),
        (
            "<article><table><tr><td>a<td><a>b</a><tr><td>cde</table><p>end</article>",
            "a\nb\ncde\nend",
        ),
        ("<p>a <span class=ad><span>buy</span> now</span>b", "a b"),
        (
            "<h2 id=related-work>T</h2><pre>x <span class=comment># y</span></pre>",
            "T\nx # y",
        ),
        ("big &#" + "9" * 5000, "big \ufffd"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<p>word" * 30_000, "\n".join(["word"] * 30_000)),
        ('kept<p class="' + "<a " * 50_000, "kept"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_without_templates(markup, text):
    assert extract_main_text(parse_page(markup), []) == text


def test_alignment_preserves_order_and_prefers_identical_text():
    template = deserialize_template(
        serialize_template(parse_page("<h2>x</h2><p>a<p>same</p><div>y</div>"))
    )
    pairs = align_to_template(parse_page("<div>z</div><p>b<p>c<p>same<p>d"), template)
    assert sorted((slot.number, node.text) for node, slot in pairs if node.text) == [
        (6, "b"),
        (7, "same"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [-1, 10 << 20])
def test_unmarked_boilerplate_is_learned_per_host(spark, configure, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    boilerplate = "Thank you for reading."

    def make_case(page_id, url):
        article = [
            f"Title {page_id}",
            *(generate_text(10 * page_id + n, 30) for n in range(1 + page_id % 9)),
        ]
        paragraphs = "".join(f"<p>{block}</p>" for block in [*article[1:], boilerplate])
        content = f"<h2>{article[0]}</h2>{paragraphs}"
        markup = (
            f"<div class=a>{generate_text(0, 300)}</div><div class=b>{content}</div>"
        )
        return (page_id, url, markup), "\n".join(article)

    cases = [make_case(n, f"https://me@News.example:80/{n}") for n in range(1, 25)]
    duplicate = (
        f"<p>{generate_text(7, 30)}<p>{boilerplate}",
        f"{generate_text(7, 30)}\n{boilerplate}",
    )
    cases += [
        ((30, url, duplicate[0]), duplicate[1])
        for url in [*["http://copies.example/"] * 6, None, "junk"]
    ]
    cases += [
        cases[0],
        ((None, "http://news.example/x", None), ""),
        ((31, "//news.example", ""), ""),
    ]
    pages_df = create_small_df(spark, [row for row, _ in cases], PAGES_SCHEMA)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "salt", "text", "templates"], F.lit(1))
    )
    expected = sort_rows((*row[:2], text, len(text)) for row, text in cases)
    assert collect_sorted(extract_main_texts(pages_df)) == expected


def wrap_in_tag(tag, blocks):
    return "".join(f"<{tag}>{block}</{tag}>" for block in blocks)


def generate_paragraphs(seed, num_paragraphs):
    return [generate_text(10_000 * (seed + 1) + n, 30) for n in range(num_paragraphs)]


def assert_extracted_texts(spark, cases):
    """Check the extracted text for each ``(host, markup, expected_blocks)`` case."""
    rows = [
        (n, f"//{host}.example/{n}", markup)
        for n, (host, markup, _) in enumerate(cases)
    ]
    actual = collect_sorted(
        extract_main_texts(create_small_df(spark, rows, PAGES_SCHEMA)),
        "page_id",
        "text",
    )
    assert [text.split("\n") for _, text in actual] == [
        blocks for _, _, blocks in cases
    ]


def test_removes_long_boilerplate_sequences_entirely(spark):
    terms = [f"Term {n} of this site." for n in range(60)]
    footers = {
        "paragraphs": wrap_in_tag("p", terms[:10]),
        "items": f"<ul>{wrap_in_tag('li', terms[:10])}</ul>",
        "closing": wrap_in_tag("p", terms[:4]),
        "mixed": "".join(
            wrap_in_tag("p" if n % 2 else "h3", [term]) for n, term in enumerate(terms)
        ),
    }
    articles = [generate_paragraphs(n, 1 + n) for n in range(8)]
    cases = [
        (host, f"<main>{wrap_in_tag('p', article)}{footer}</main>", article)
        for host, footer in footers.items()
        for article in articles
    ]
    assert_extracted_texts(spark, cases)


def test_removes_deeply_nested_boilerplate_from_large_pages(spark):
    cases = []
    for seed in range(6):
        article = generate_paragraphs(seed, 600 + seed)
        sections = [
            f"<p>{paragraph}</p><div><p>Back to top {n}</p></div>"
            for n, paragraph in enumerate(article)
        ]
        markup = f"<main>{wrap_in_tag('section', sections[:5])}{wrap_in_tag('p', article[5:])}</main>"
        boilerplate = wrap_in_tag(
            "div",
            [
                wrap_in_tag(
                    "div", [wrap_in_tag("div", [wrap_in_tag("p", "abcdef")] * 6)] * 6
                )
            ]
            * 6,
        )
        cases.append(
            ("large", markup.replace("</main>", f"{boilerplate}</main>"), article)
        )
    assert_extracted_texts(spark, cases)


@pytest.mark.parametrize("length", [1, 10, 3000])
def test_aligns_boilerplate_between_long_variable_sections(length):
    terms = [f"Term {n}" for n in range(length)]

    def make_page(name, num_before, num_after):
        variable_blocks = [f"{name} {n}" for n in range(num_before + num_after)]
        return parse_page(
            wrap_in_tag(
                "p",
                [*variable_blocks[:num_before], *terms, *variable_blocks[num_before:]],
            )
        )

    template = deserialize_template(serialize_template(make_page("one", 5, 2000)))
    slots = {
        node.text: slot
        for node, slot in align_to_template(make_page("other", 1500, 7), template)
    }
    expected = [slot.children[0] for slot in template.children[5 : 5 + length]]
    assert [slots.get(term) for term in terms] == expected


@pytest.mark.parametrize("length", [10, 49, 50, 400])
def test_aligns_moved_block_with_most_text_matches_at_any_length(length):
    terms = [f"Term {n}" for n in range(length + 1)]
    block = f"<div>{wrap_in_tag('p', terms)}</div>"
    siblings = wrap_in_tag("p", range(length))
    template = deserialize_template(serialize_template(parse_page(block + siblings)))
    pairs = align_to_template(parse_page(siblings + block), template)
    assert sorted(node.text for node, _ in pairs if node.text) == sorted(terms)


@pytest.mark.parametrize("length", [5, 40, 120])
def test_shuffled_block_alignment_score_matches_full_dp_reference(length):
    rng = random.Random(length)
    exact_match_weight = 1_000_000

    def score_pair(a, b):
        return exact_match_weight if a.n_chars and a.digest == b.digest else 1

    def compute_optimal_score(a, b):
        if a.label != b.label:
            return 0
        dp_row = [0] * (len(b.children) + 1)
        for child_a in a.children:
            prev_row = dp_row[:]
            for j, child_b in enumerate(b.children):
                dp_row[j + 1] = max(
                    dp_row[j],
                    prev_row[j + 1],
                    prev_row[j] + compute_optimal_score(child_a, child_b),
                )
        return score_pair(a, b) + dp_row[-1]

    def sample_text():
        return rng.choice(["Reply", f"Term {rng.randrange(3 * length)}"])

    blocks = [
        wrap_in_tag("p", [sample_text() for _ in range(rng.randint(1, 6))])
        for _ in range(length)
    ]
    for _ in range(3):
        markups = (wrap_in_tag("div", rng.sample(blocks, length - 1)) for _ in range(2))
        trees = [
            deserialize_template(serialize_template(parse_page(markup)))
            for markup in markups
        ]
        assert sum(
            score_pair(*pair) for pair in match_trees(*trees)
        ) == compute_optimal_score(*trees)


def test_removes_boilerplate_for_each_host_layout(spark):
    layouts_by_host = {
        "wrapped": "<div class={name}>{story}<p>{block}</p></div>",
        "boxed": "<article>{story}<div class={name}>{block}</div></article>",
        "beside": "<div class={name}>{name}</div><main>{story}<p>{block}</p></main>",
    }
    sections = ["news"] * 60 + ["sport", "arts", "travel", "food"] * 3
    cases = []
    for host, layout in layouts_by_host.items():
        for seed, section in enumerate(sections):
            article = generate_paragraphs(seed, 2 + seed % 4)
            boilerplate = f"Brought to you by the {section} desk."
            markup = layout.format(
                name=section, story=wrap_in_tag("p", article), block=boilerplate
            )
            cases.append((host, markup, article))
    unique_layout = (
        "<div class=food><div class=map>A map</div><p>Brought to you by the food desk."
    )
    cases.append(("wrapped", f"{unique_layout}<p>More</div>", ["A map", "More"]))
    assert_extracted_texts(spark, cases)


def test_preserves_text_of_article_revisions_with_unique_layout(spark):
    articles = [generate_paragraphs(n, 3) for n in range(9)]
    cases = [
        ("news", f"<main>{wrap_in_tag('p', article)}</main>", article)
        for article in articles[1:]
    ]
    for update in ("At one", "At two", "At three", "At four"):
        markup = f"<main>{wrap_in_tag('p', articles[0])}<div class=update>{update}</div></main>"
        cases.append(("news", markup, [*articles[0], update]))
    assert_extracted_texts(spark, cases)


def test_handles_empty_input(spark):
    assert extract_main_texts(create_small_df(spark, [], PAGES_SCHEMA)).isEmpty()
