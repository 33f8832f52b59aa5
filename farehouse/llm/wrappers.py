"""Align a page to its host's templates with simple tree matching and extract the main content."""

import json
import zlib
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

from farehouse.llm.dom import HEADING_TAGS, TEXT_TAG, Node
from farehouse.llm.tree_matching import Slot, match_trees

# Minimum number of distinct pages that must match a template for a block to be dropped. Prose needs
# more because article sentences match by chance more often than other parts of a page.
_WITNESSES, _WITNESSES_FOR_PROSE = 2, 4

_PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}
_FLOW_TAGS = _PROSE_TAGS | {TEXT_TAG, "ul", "ol", "dl", "figure"}
# These are kept or dropped together with their parent list or table.
_ITEM_TAGS = frozenset("li dd dt tr td th".split())
# Nodes with these labels vary between articles that share a layout.
_PLAIN_TAGS = (
    _FLOW_TAGS
    | _ITEM_TAGS
    | frozenset("table thead tbody tfoot caption figcaption".split())
)


class Vote(NamedTuple):
    """A page's vote on a slot: the ``node`` with matching text, if any, and whether it ``counts``."""

    scope: int
    slot: int
    node: int | None
    counts: bool


def serialize_template(page: Node) -> str:
    """Serialize the page's full tree to JSON, replacing text with digests."""
    return json.dumps(_build_slots(page)[0][1], separators=(",", ":"))


def deserialize_template(text: str) -> Slot:
    def build_slot(
        number: int, label: str, digest: int | None, n_chars: int, children: list
    ) -> Slot:
        return Slot(
            number, label, digest, n_chars, [build_slot(*child) for child in children]
        )

    return build_slot(*json.loads(text))


def _build_slots(page: Node) -> list[tuple[Node, Slot]]:
    """Return a (node, slot) pair for every node, numbered and listed in breadth-first order."""
    slots = [(page, Slot(0, _label(page), None, 0, []))]
    for node, slot in slots:
        for child in node.children:
            child_slot = Slot(
                len(slots), _label(child), _digest(child), len(child.text), []
            )
            slot.children.append(child_slot)
            slots.append((child, child_slot))
    return slots


def align_to_template(page: Node, template: Slot) -> list[tuple[Node, Slot]]:
    """Return the (page node, template slot) pairs found by simple tree matching."""
    slots = _build_slots(page)
    return [
        (slots[page_slot.number][0], slot)
        for page_slot, slot in match_trees(slots[0][1], template)
    ]


def outline(host: str, page: Node) -> dict:
    """Return the page's serialized ``tree`` and the grouping keys used for template induction.

    ``scopes`` holds hashes of the host, the layout as a set of label paths, and the layout with
    order and duplicates preserved. ``places`` holds the label paths of the page's elements, and
    ``texts`` pairs each text with one of those paths.
    """
    tree = _build_slots(page)[0][1]
    keys, layout_slots = _keys(tree), [tree]
    for slot in layout_slots:
        layout_slots += [
            child for child in slot.children if child.label not in _PLAIN_TAGS
        ]
    layout = [keys[slot.number] for slot in layout_slots]
    texts = list(_iter_texts_with_context(tree))
    return {
        "tree": json.dumps(tree, separators=(",", ":")),
        "wording": _hash(sorted(text.digest for _, text in texts)),
        "scopes": [_hash(host), _hash(host, *sorted(set(layout))), _hash(host, layout)],
        "places": list({keys[slot.number] for slot in tree.walk() if slot.children}),
        "texts": list(
            {(keys[context.number], keys[text.number]) for context, text in texts}
        ),
    }


def vote_on_candidates(
    page: Slot,
    scopes: Sequence[int],
    template: Slot,
    candidates: Container[tuple[int, int]],
) -> Iterator[Vote]:
    """Yield a vote for each (scope, text) candidate whose context element is also in the page.

    Votes from an exact duplicate of the template's page do not count, nor do a near-duplicate's
    votes on article prose. Versions of one article may be the only pages with their layout, so in
    a layout scope a near-duplicate counts only where the context's text mostly differs.
    """
    pairs = match_trees(page, template)
    alignment = {slot.number: node.number for node, slot in pairs}
    text_matches = {
        node.number
        for node, slot in pairs
        if node.n_chars and node.digest == slot.digest
    }
    # Matching minus non-matching characters in each node's subtree.
    match_score = Counter()
    for node in reversed(page.walk()):
        child_score = sum(match_score[child.number] for child in node.children)
        match_score[node.number] = child_score + (
            node.n_chars if node.number in text_matches else -node.n_chars
        )
    is_duplicate = all(
        node.number in text_matches for node in page.walk() if node.n_chars
    )
    is_near_duplicate = match_score[page.number] > 0
    prose = _find_article_prose(page)
    keys = _keys(template)
    for context, text in _iter_texts_with_context(template):
        node_number = (
            alignment[text.number]
            if alignment.get(text.number) in text_matches
            else None
        )
        for scope in scopes:
            if context.number in alignment and (scope, keys[text.number]) in candidates:
                in_duplicate_region = (
                    scope != scopes[0] and match_score[alignment[context.number]] > 0
                )
                is_ignored = is_duplicate or (
                    is_near_duplicate and (node_number in prose or in_duplicate_region)
                )
                yield Vote(scope, text.number, node_number, not is_ignored)


def extract_main_text(page: Node, constants: Iterable[tuple[int, int]]) -> str:
    """Return the text of the page's main region with boilerplate blocks removed.

    ``constants`` holds a (node number, supporting page count) pair for each constant node.
    """
    slots = _build_slots(page)
    support = {slots[number][0]: count for number, count in sorted(constants)}
    prose = {slots[number][0] for number in _find_article_prose(slots[0][1])}
    return "\n".join(
        block.text
        for block in _iter_content_blocks(_find_main_region(page, support))
        if support.get(block, 0)
        < (_WITNESSES_FOR_PROSE if block in prose else _WITNESSES)
    )


def _find_main_region(page: Node, constant_nodes: Mapping[Node, int]) -> Node:
    """Return the top-scoring article, or the innermost element with the title and most variable text."""
    nodes = list(page.walk())
    weight, nodes_with_title = {}, set()
    for node in reversed(nodes):
        node_weight = (
            0 if node in constant_nodes else len(node.text) - node.linked_chars
        )
        weight[node] = node_weight + sum(weight[child] for child in node.children)
        if (node.tag == "h1" and weight[node]) or not nodes_with_title.isdisjoint(
            node.children
        ):
            nodes_with_title.add(node)

    def select_best(candidates: list[Node]) -> Node:
        return max(
            candidates, key=lambda node: (node in nodes_with_title, weight[node])
        )

    if articles := [node for node in nodes if node.tag == "article"]:
        if (
            select_best(articles) in nodes_with_title
            or 4 * weight[select_best(articles)] >= weight[page]
        ):
            return select_best(articles)
    region = select_best([node for node in nodes if node.tag == "main"] or [page])
    while region.children:
        inner = select_best(region.children)
        siblings = [
            child for child in region.children if child is not inner and weight[child]
        ]
        spans_siblings = any(
            sibling.tag in _PROSE_TAGS or _label(sibling) == _label(inner)
            for sibling in siblings
        )
        heading_weight = sum(
            weight[node] for node in inner.walk() if node.tag in HEADING_TAGS
        )
        ratio = (weight[inner] - heading_weight) / max(
            weight[region] - heading_weight, 1
        )
        if (
            inner.tag in _FLOW_TAGS
            or spans_siblings
            or ratio < (1 / 8 if inner in nodes_with_title else 2 / 3)
        ):
            break
        region = inner
    return region


def _iter_content_blocks(node: Node) -> Iterator[Node]:
    """Yield the text blocks under a node, skipping non-prose elements with high link density."""
    for child in node.children:
        blocks = [block for block in child.walk() if block.text]
        if child.tag in _PROSE_TAGS or child.tag == TEXT_TAG:
            yield from blocks
        elif (
            child.tag in _ITEM_TAGS
            or sum(block.linked_chars for block in blocks) < 0.7 * child.n_chars()
        ):
            yield from _iter_content_blocks(child)


def _find_article_prose(page: Slot) -> set[int]:
    """Return the slot numbers of blocks in plain paragraphs and headings inside ``<article>``."""
    articles = (
        slot for slot in page.walk() if slot.label.partition(".")[0] == "article"
    )
    prose_slots = (
        slot
        for article in articles
        for slot in article.walk()
        if slot.label in _PROSE_TAGS
    )
    return {block.number for slot in prose_slots for block in slot.children}


def _iter_texts_with_context(tree: Slot) -> Iterator[tuple[Slot, Slot]]:
    """Yield a (context, text) pair for each text slot.

    The context is the text's parent, or its grandparent if the parent's label is in ``_PLAIN_TAGS``.
    """
    elements = [(tree, tree)]
    for parent, slot in elements:
        for child in slot.children:
            if child.digest is None:
                elements.append((slot, child))
            else:
                yield parent if slot.label in _PLAIN_TAGS else slot, child


def _keys(tree: Slot) -> dict[int, int]:
    """Map each slot number to a hash of the slot's label path and text."""
    keys = {tree.number: 0}
    for slot in tree.walk():
        for child in slot.children:
            keys[child.number] = _path(keys[slot.number], child.label) ^ (
                child.digest or 0
            )
    return keys


@lru_cache(4096)
def _path(above: int, label: str) -> int:
    return _hash(above, label)


def _hash(*parts: object) -> int:
    return int.from_bytes(
        blake2b(ascii(parts).encode(), digest_size=8).digest(), signed=True
    )


def _label(node: Node) -> str:
    return f"{node.tag}.{node.words[0]}" if node.words else node.tag


def _digest(node: Node) -> int | None:
    return zlib.crc32(node.text.encode()) if node.text else None
