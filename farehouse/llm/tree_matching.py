"""Simple tree matching (Yang, 1991) of whole trees.

A text found in only one tree can never match, so subtrees that differ only in such texts share a
subtree type. Matches are memoised per pair of types, and the common prefix and suffix of two
sibling lists are paired directly. The remainder is aligned in linear space (Hirschberg, 1975), and
the result is exact at any length.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

# A single text match outweighs any number of label-only matches.
_TEXT_MATCH_WEIGHT = 1 << 32

# Texts with at most this many occurrences use an inverted index. The value never affects weights.
_RARE_TEXT_THRESHOLD = 32


class Slot(NamedTuple):
    """A template node. Text nodes have a digest and a length, and no children."""

    number: int
    label: str
    digest: int | None
    n_chars: int
    children: list["Slot"]

    def walk(self) -> list["Slot"]:
        """Return this slot and its descendants in breadth-first order."""
        slots = [self]
        for slot in slots:
            slots += slot.children
        return slots


class _SubtreeType(NamedTuple):
    label: str
    digest: int | None
    children: tuple[int, ...]


class _MatchScorer(NamedTuple):
    """Scoring functions for subtree types.

    A shape is a type with its rare texts removed. Two types that share no rare text have the same
    match weight as their shapes.
    """

    weight: Callable[[int, int], int]
    shape: Callable[[int], int]
    rare_texts: Callable[[int], set[int]]


def match_trees(page: Slot, template: Slot) -> list[tuple[Slot, Slot]]:
    """Pair nodes preserving parents, order and labels; maximise text matches, then pair count."""
    page_counts, template_counts = (
        Counter(node.digest for node in tree.walk()) for tree in (page, template)
    )
    shared_digests = (page_counts.keys() & template_counts.keys()) - {None}
    rare_digests = {
        digest
        for digest in shared_digests
        if page_counts[digest] + template_counts[digest] <= _RARE_TEXT_THRESHOLD
    }
    types: list[_SubtreeType] = []

    @cache
    def intern_type(subtree_type: _SubtreeType) -> int:
        types.append(subtree_type)
        return len(types) - 1

    def get_type_id(slot: Slot) -> int:
        digest = slot.digest if slot.digest in shared_digests else None
        return intern_type(
            _SubtreeType(
                slot.label,
                digest,
                tuple([get_type_id(child) for child in slot.children]),
            )
        )

    @cache
    def get_shape_id(type_id: int) -> int:
        label, digest, children = types[type_id]
        return intern_type(
            _SubtreeType(
                label,
                None if digest in rare_digests else digest,
                tuple(map(get_shape_id, children)),
            )
        )

    @cache
    def collect_rare_texts(type_id: int) -> set[int]:
        return ({types[type_id].digest} & rare_digests).union(
            *map(collect_rare_texts, types[type_id].children)
        )

    @cache
    def align_children(a: int, b: int) -> list[tuple[int, int, int, int]]:
        left, right = types[a].children, types[b].children
        return [
            (i, j, left[i], right[j]) for i, j in _align_sequences(left, right, scorer)
        ]

    @cache
    def compute_weight(a: int, b: int) -> int:
        if types[a].label != types[b].label:
            return 0
        if a == b and types[a].digest is not None:
            return _TEXT_MATCH_WEIGHT
        return 1 + sum(
            [
                compute_weight(*child_types)
                for _, _, *child_types in align_children(a, b)
            ]
        )

    scorer = _MatchScorer(compute_weight, get_shape_id, collect_rare_texts)
    matches = [(page, template, get_type_id(page), get_type_id(template))]
    for node, slot, a, b in matches:
        matches += [
            (node.children[i], slot.children[j], *child_types)
            for i, j, *child_types in align_children(a, b)
        ]
    return [(node, slot) for node, slot, _, _ in matches]


def _align_sequences(
    left: Sequence[int], right: Sequence[int], scorer: _MatchScorer
) -> Iterator[tuple]:
    """Yield the index pairs of a maximum-weight alignment of two sequences of subtree types."""
    stack = [((0, 0), (len(left), len(right)))]
    while stack:
        (i, j), (end_i, end_j) = stack.pop()
        while i < end_i and j < end_j and left[i] == right[j]:
            yield i, j
            i, j = i + 1, j + 1
        while i < end_i and j < end_j and left[end_i - 1] == right[end_j - 1]:
            end_i, end_j = end_i - 1, end_j - 1
            yield end_i, end_j
        rows, columns = left[i:end_i], right[j:end_j]
        if len(rows) == 1:
            weights = [scorer.weight(rows[0], type_id) for type_id in columns]
            if any(weights):
                yield i, j + weights.index(max(weights))
        elif rows and columns:
            row_split, col_split = _find_alignment_split(rows, columns, scorer)
            stack += [
                ((i, j), (i + row_split, j + col_split)),
                ((i + row_split, j + col_split), (end_i, end_j)),
            ]


def _find_alignment_split(
    rows: Sequence[int], columns: Sequence[int], scorer: _MatchScorer
) -> tuple[int, int]:
    """Return the (row, column) at which a maximum-weight alignment crosses the middle row."""
    compute_weight, get_shape_id, collect_rare_texts = scorer
    middle, half_scores = len(rows) // 2, []
    for left, right in ((rows[:middle], columns), (rows[middle:][::-1], columns[::-1])):
        shapes, shape_indices = np.unique(
            [get_shape_id(type_id) for type_id in right], return_inverse=True
        )
        columns_by_digest = defaultdict(list)
        for j, type_id in enumerate(right):
            for digest in collect_rare_texts(type_id):
                columns_by_digest[digest].append(j)
        # best[j] is the maximum weight for the rows processed so far and the first j columns.
        best = np.zeros(len(right) + 1, np.int64)
        for row in left:
            weights = np.array(
                [
                    compute_weight(get_shape_id(row), type_id)
                    for type_id in shapes.tolist()
                ]
            )[shape_indices]
            for j in {
                j
                for digest in collect_rare_texts(row)
                for j in columns_by_digest.get(digest, ())
            }:
                weights[j] = compute_weight(row, right[j])
            best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weights))
        half_scores.append(best)
    return middle, len(columns) - int(np.argmax(half_scores[0][::-1] + half_scores[1]))
