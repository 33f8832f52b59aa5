"""Lenient HTML parser that builds a tree of text blocks and removes boilerplate elements."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Deeper elements are flattened into their ancestor, as in browsers. Their text is preserved.
_MAX_DEPTH = 120

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
    | <[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# These references are far outside the Unicode range and can exceed Python's int digit limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")

_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture
    q rt ruby s samp select small span strike strong sub sup svg time tt u var""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset("br hr html head body".split())
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_COMMENT_KEYWORDS = frozenset("comment comments discussion replies reply".split())
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related share sidebar social sponsor sponsored subscribe
    toolbar topbar""".split()
)
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S*"
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())


@dataclass(eq=False, slots=True)
class Node:
    """An element or a text block (``TEXT_TAG``). ``words`` holds its class, id and role tokens."""

    tag: str
    words: tuple[str, ...] = ()
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked_chars: int = 0
    is_hidden: bool = False

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)

    def n_chars(self) -> int:
        return sum(len(node.text) for node in self.walk())


def parse_page(markup: str) -> Node:
    """Parse HTML into a tree, dropping empty elements and boilerplate such as menus and ads."""
    builder, pos = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(markup):
        if match.start() > pos:
            builder.add_text(markup[pos : match.start()])
        pos = match.end()
        if match[2]:
            builder.end(match[3].lower())
        elif match[3]:
            builder.start(match[3].lower(), match[4])
    builder.add_text(markup[pos:])
    root = builder.finish()
    _prune(root, root.n_chars(), in_article=False)
    return root


class _TreeBuilder:
    def __init__(self):
        # Stack of open elements, each with the (text, in_link) parts of its pending text block.
        self._open: list[tuple[Node, list[tuple[str, bool]]]] = [(Node("body"), [])]
        self._flattened = Counter()
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        self._open[-1][1].append((text, self._link_depth > 0))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            return
        node = _create_element(tag, attributes)
        if tag in _INLINE_TAGS:
            if tag == "a":
                self._link_depth = len(self._open)
            # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
            parent_tag = self._open[-1][0].tag
            if (
                not (_is_boilerplate(node) or parent_tag == tag)
                or parent_tag == "pre"
                or attributes[-1:] == "/"
            ):
                return
        else:
            while (open_tag := self._open[-1][0].tag) in _IMPLIED_END_TAGS.get(
                tag, ()
            ) or (tag != "br" and (open_tag == "p" or open_tag in HEADING_TAGS)):
                self._close()
            self._end_block()
        if tag not in _BREAK_TAGS and len(self._open) < _MAX_DEPTH:
            self._open[-1][0].children.append(node)
            self._open.append((node, []))
        else:
            self._flattened[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._flattened[tag]:
            self._flattened[tag] -= 1
        elif any(node.tag == tag for node, _ in self._open[1:]):
            while self._close().tag != tag:
                pass
        if tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            self._end_block()

    def finish(self) -> Node:
        while len(self._open) > 1:
            self._close()
        return self._close()

    def _close(self) -> Node:
        self._end_block()
        if self._link_depth == len(self._open):
            self._link_depth = 0
        return self._open.pop()[0]

    def _end_block(self) -> None:
        node, parts = self._open[-1]
        if parts:
            if text := " ".join("".join(part for part, _ in parts).split()):
                linked_chars = sum(
                    len(part.strip()) for part, in_link in parts if in_link
                )
                node.children.append(
                    Node(TEXT_TAG, text=text, linked_chars=min(linked_chars, len(text)))
                )
            parts.clear()


def _create_element(tag: str, attributes: str) -> Node:
    if not attributes:
        return Node(tag)
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Ignore heading ids, which are slugs of the heading text (e.g. "related-work").
    keyword_attrs = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    names = " ".join(values.get(name, "") for name in keyword_attrs)
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return Node(
        tag,
        tuple(re.findall("[a-z]+", _STATE_CLASS_PATTERN.sub("", names))),
        is_hidden=is_hidden,
    )


def _is_boilerplate(node: Node) -> bool:
    has_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(node.words)
    return has_keyword or node.is_hidden or node.tag in _BOILERPLATE_TAGS


def _prune(node: Node, page_chars: int, in_article: bool) -> bool:
    """Remove boilerplate and empty descendants in place, and return whether to keep the node."""
    if node.tag == TEXT_TAG:
        return True
    in_article |= node.tag in ("article", "main") or not _ARTICLE_KEYWORDS.isdisjoint(
        node.words
    )
    is_page_header = not in_article and (node.tag == "header" or "header" in node.words)
    if (is_page_header or _is_boilerplate(node)) and not _wraps_article(
        node, page_chars
    ):
        return False
    node.children = [
        child for child in node.children if _prune(child, page_chars, in_article)
    ]
    return bool(node.children)


def _wraps_article(node: Node, page_chars: int) -> bool:
    """Return whether the node wraps the main content, as a form or ``sidebar-layout`` can."""
    tags = {descendant.tag for descendant in node.walk()}
    if (
        node.is_hidden
        or node.tag == "header"
        or tags.isdisjoint(("main", "article", "h1"))
    ):
        return False
    is_most_of_page = 2 * node.n_chars() > page_chars
    return "main" in tags or (
        is_most_of_page and _COMMENT_KEYWORDS.isdisjoint(node.words)
    )
