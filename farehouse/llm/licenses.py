"""License detection using a word-level generalized suffix automaton.

Each document is streamed through a single automaton built from all templates, which finds the
longest match ending at each word. Long matches that appear in the same order in the document and a
template are chained into a span, which identifies the license if it covers enough of the template.
The automaton's size depends only on the templates. It ships with each task, so there is no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.chunks import map_chunks, counts_to_offsets, parent_indices
from farehouse.llm.documents import read_documents, sanitize_text
from farehouse.llm.hashing import word_hashes
from farehouse.llm.license_notices import NOTICES, PHRASES
from farehouse.llm.suffix_automaton import SuffixAutomaton

MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 20
# Shorter notices require an exact word-for-word match.
MIN_FUZZY_NOTICE_WORDS = 12

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SCAN_SCHEMA = """doc_id bigint, n_words bigint,
    phrases array<struct<first_word: bigint, label: string>>,
    spans array<struct<first_word: bigint, end_word: bigint, label: string, coverage: double>>"""

Templates = Mapping[str, Sequence[str]]


class _MatchChain(NamedTuple):
    covered: int
    first_word: int
    end_word: int
    template_end: int


def scan_licenses(
    docs: DataFrame,
    phrases: Templates = PHRASES,
    notices: Templates = NOTICES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, matched ``phrases`` and notice ``spans`` for each document.

    ``phrases`` and ``notices`` map labels to templates of at least two words. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased; positions are zero-based.
    A span's ``coverage`` is the fraction of the notice's words it matches. A full license match
    takes precedence over the paragraphs within it. For other spans that mostly overlap, the best
    match is kept, with ties broken by label order. Null or empty text produces zero words and empty
    lists. Rows are processed independently, so null and duplicate ids pass through unchanged.
    Empty input returns no rows.
    """
    scanner = _LicenseScanner(phrases, notices, min_coverage)
    return map_chunks(
        docs.select("doc_id", sanitize_text()), scanner.scan, _SCAN_SCHEMA
    )


class _LicenseScanner:
    def __init__(self, phrases: Templates, notices: Templates, min_coverage: float):
        self._least_coverage = min_coverage
        self._n_phrases = sum(map(len, phrases.values()))
        texts_by_label = [*phrases.items(), *notices.items()]
        self._labels = [label for label, texts in texts_by_label for _ in texts]
        texts = pa.array(
            [text for _, texts in texts_by_label for text in texts], pa.string()
        )
        words, sizes = word_hashes(texts, fold_case=True, separators=_SEPARATORS)
        if (sizes < 2).any():
            raise ValueError("every phrase and notice needs at least two words")
        self._sizes = sizes.tolist()
        self._vocabulary, tokens = np.unique(words, return_inverse=True)
        self._pairs = np.unique(self._pair_codes(tokens))
        templates = np.split(tokens, counts_to_offsets(sizes)[1:-1])
        self._automaton = SuffixAutomaton([template.tolist() for template in templates])

    def scan(self, batch: pa.RecordBatch) -> dict:
        words, n_words = word_hashes(
            batch["text"], fold_case=True, separators=_SEPARATORS
        )
        tokens = pc.index_in(words, pa.array(self._vocabulary)).fill_null(-1).to_numpy()
        matches = [defaultdict(list) for _ in n_words]
        for row_index, first_word, segment in self._promising_stretches(
            tokens, n_words
        ):
            for template_id, start, *match in self._automaton.maximal_matches(
                segment, 2
            ):
                matches[row_index][template_id].append((first_word + start, *match))
        return {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "phrases": [sorted(self._phrases(doc_matches)) for doc_matches in matches],
            "spans": [sorted(self._spans(doc_matches)) for doc_matches in matches],
        }

    def _pair_codes(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1] * np.int64(len(self._vocabulary) + 1) + tokens[1:]

    def _promising_stretches(
        self, tokens: np.ndarray, n_words: np.ndarray
    ) -> Iterator[tuple]:
        """Yield token runs made of template bigrams. Any other bigram would reset the automaton."""
        row_indices = parent_indices(n_words)
        row_offsets = counts_to_offsets(n_words)
        is_known_bigram = np.isin(self._pair_codes(tokens), self._pairs) & (
            row_indices[:-1] == row_indices[1:]
        )
        boundaries = np.flatnonzero(
            np.diff(is_known_bigram, prepend=False, append=False)
        )
        for first, last in boundaries.reshape(-1, 2).tolist():
            yield row_indices[first], int(
                first - row_offsets[row_indices[first]]
            ), tokens[first : last + 1].tolist()

    def _phrases(self, matches: Mapping[int, list]) -> Iterator[tuple[int, str]]:
        for template_id in range(self._n_phrases):
            for start, _, length in matches.get(template_id, ()):
                if length == self._sizes[template_id]:
                    yield start, self._labels[template_id]

    def _spans(
        self, matches: Mapping[int, list]
    ) -> Iterator[tuple[int, int, str, float]]:
        exact_candidates, fuzzy_candidates = [], []
        for template_id, template_matches in matches.items():
            if template_id >= self._n_phrases:
                size = self._sizes[template_id]
                is_fuzzy = size >= MIN_FUZZY_NOTICE_WORDS
                min_length = MIN_MATCH_WORDS if is_fuzzy else size
                (fuzzy_candidates if is_fuzzy else exact_candidates).extend(
                    (chain.covered / size, self._labels[template_id], chain)
                    for chain in _build_match_chains(
                        [match for match in template_matches if match[2] >= min_length]
                    )
                    if chain.covered >= self._least_coverage * size
                )
        candidates = exact_candidates + _drop_nested_matches(fuzzy_candidates)
        covered_positions = set()
        candidates.sort(
            key=lambda candidate: (-candidate[0], -candidate[2].covered, *candidate[1:])
        )
        for coverage, label, chain in candidates:
            positions = range(chain.first_word, chain.end_word)
            if 2 * len(covered_positions.intersection(positions)) < len(positions):
                covered_positions.update(positions)
                yield chain.first_word, chain.end_word, label, coverage


def _drop_nested_matches(
    candidates: list[tuple[float, str, _MatchChain]],
) -> list[tuple[float, str, _MatchChain]]:
    """Drop matches nested in a longer span, which disambiguates licenses with similar clauses."""
    spans = {(chain.first_word, chain.end_word) for _, _, chain in candidates}
    outer_spans, max_end = set(), 0
    for first_word, end_word in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end_word > max_end:
            outer_spans.add((first_word, end_word))
            max_end = end_word
    return [
        candidate
        for candidate in candidates
        if (candidate[2].first_word, candidate[2].end_word) in outer_spans
    ]


def _build_match_chains(matches: list[tuple[int, int, int]]) -> Iterator[_MatchChain]:
    """Yield the highest-coverage chain ending at each match against a single template."""
    active_chains: list[_MatchChain] = []
    for start, template_start, length in sorted(matches):
        ends = start + length, template_start + length
        active_chains = [
            chain for chain in active_chains if chain.end_word + MAX_GAP_WORDS >= start
        ]
        best = _MatchChain(length, start, *ends)
        for chain in active_chains:
            gain = min(length, ends[0] - chain.end_word, ends[1] - chain.template_end)
            if gain > 0:
                best = max(
                    best, _MatchChain(chain.covered + gain, chain.first_word, *ends)
                )
        active_chains.append(best)
        yield best


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes.

    The score is the highest notice coverage, 0.5 if only a phrase matches, and 0 otherwise.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrase_score = F.when(F.size("phrases") > 0, 0.5)
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), phrase_score, F.lit(0.0)).alias(
            "score"
        ),
    )


JOBS = (license_scan,)
