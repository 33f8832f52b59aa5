import random
import re

import pytest

from farehouse.llm.license_notices import NOTICES
from farehouse.llm.licenses import license_scan, scan_licenses
from farehouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    run_reference_sql,
    replace_words,
    make_documents_df,
    generate_text,
    write_documents,
)
from tests.support import assert_same_table, collect_sorted


def test_phrase_detection_matches_reference_sql(spark, corpus_dir):
    actual = license_scan(spark, corpus_dir).drop("labels", "score")
    assert_same_table(
        actual.toArrow(), run_reference_sql("license_phrases", corpus_dir)
    )


def test_suffix_automaton_finds_all_maximal_matches():
    rng = random.Random(1)
    for _ in range(200):
        sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(4)]
        tokens, expected = rng.choices(range(4), k=30), set()
        for sequence_id, sequence in enumerate(sequences):
            for i, j in (
                (i, j) for i in range(len(tokens)) for j in range(len(sequence))
            ):
                matches = [a == b for a, b in zip(tokens[i:], sequence[j:])] + [False]
                if matches.index(False) >= 2 and not (
                    i and j and tokens[i - 1] == sequence[j - 1]
                ):
                    expected.add((sequence_id, i, j, matches.index(False)))
        assert set(SuffixAutomaton(sequences).maximal_matches(tokens, 2)) == expected


def test_chains_notice_matches_across_edits_and_selects_best_candidate(spark, tmp_path):
    mit_notice = " ".join(NOTICES["mit"][0].split())
    texts = [
        f"{generate_text(1, 20)} {replace_words(mit_notice, 9, 25, 26, 50)} {generate_text(2, 20)}",
        NOTICES["lgpl"][0].upper(),
        "CC-BY cc/by_SA. All\nrights  RESERVED; all rights reservedé",
        " ".join(mit_notice.split()[:20]),
        " ".join(reversed(mit_notice.split(","))),
        "cc",
        "by",
    ]
    actual = collect_sorted(
        license_scan(spark, write_documents(tmp_path, list(enumerate(texts))))
    )
    assert [row[2:] for row in actual] == [
        (0, None, None, "", "mit", pytest.approx((67 - 4) / 67)),
        (2, 20, 75, "gpl", "gpl,lgpl", 1.0),
        (3, 0, 5, "cc-by,reserved", "cc-by,cc-by-sa,reserved", 1.0),
        *[(0, None, None, "", "", 0.0)] * 4,
    ]


LATER_PARAGRAPHS = {
    "bsd": """3. Neither the name of the University nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.""",
    "isc": """THE SOFTWARE IS PROVIDED "AS IS" AND ISC DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
        ISC BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS""",
    "mit": """The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
        OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
        AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "unlicense": """In jurisdictions that recognize copyright laws, the author or authors of this
        software dedicate any and all copyright interest in the software to the public domain. We
        make this dedication for the benefit of the public at large and to the detriment of our
        heirs and successors.""",
}


@pytest.mark.parametrize("label", LATER_PARAGRAPHS)
def test_short_licenses_match_to_last_word_with_or_without_opening_paragraph(
    spark, label
):
    texts = [LATER_PARAGRAPHS[label], f"{NOTICES[label][0]} {LATER_PARAGRAPHS[label]}"]
    for _, n_words, _, spans in collect_sorted(
        scan_licenses(make_documents_df(spark, list(enumerate(texts))))
    ):
        assert {span[2] for span in spans} == {label}
        assert spans[-1][1] == n_words


def test_full_license_is_one_span_when_edited_disclaimer_resembles_another_license(
    spark,
):
    full_license = f"{NOTICES['mit'][0]} {LATER_PARAGRAPHS['mit']}"
    # The copyright holder is fictitious.
    texts = [
        full_license,
        full_license.replace("AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE GUILD"),
    ]
    actual = collect_sorted(
        scan_licenses(make_documents_df(spark, list(enumerate(texts))))
    )
    n = len(re.findall("[A-Za-z]+", full_license))
    assert [row[3] for row in actual] == [
        [(0, n, "mit", 1.0)],
        [(0, n - 2, "mit", (n - 4) / n)],
    ]


def test_custom_templates_handle_nulls_and_duplicate_rows(spark):
    rows = [(None, "do not do not copy"), (1, "a a a"), (1, "a a a"), (2, None)]
    actual = scan_licenses(
        make_documents_df(spark, rows), {"a": ["A a"]}, {"closed": ["Do not copy!"]}
    )
    duplicate_row = (1, 3, [(0, "a"), (1, "a")], [])
    assert collect_sorted(actual) == [
        (None, 5, [], [(2, 5, "closed", 1.0)]),
        duplicate_row,
        duplicate_row,
        (2, 0, [], []),
    ]


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
