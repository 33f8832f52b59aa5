"""SentencePiece text normalisation that tracks the source offset of each character.

A model's rules are compiled into a double-array trie over UTF-8 bytes. The longest matching rule
is applied at each character. Characters with no matching rule are left unchanged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SPACE, _SPACE_MARK = ord(" "), ord("▁")


@dataclass(frozen=True)
class CharacterMap:
    """Normalisation rules. ``compiled`` holds trie size, trie and replacements (empty if none)."""

    compiled: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    def normalise(self, source: bytes) -> tuple[str, np.ndarray]:
        """Return the normalised text and the source byte offsets of its characters and its end."""
        data = np.frombuffer(source, np.uint8)
        offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = _code_points(source)
        matches = list(self._applied_rules(data, offsets)) if self.compiled else []
        if matches:
            code_points, offsets = _apply_replacements(code_points, offsets, matches)

        start, end = 0, len(source)
        if self.squeezes_spaces:
            code_points, offsets, end = _collapse_spaces(code_points, offsets, end)
            deleted_offsets = (
                offset for offset, _, replacement in matches if not replacement
            )
            start = min([*offsets[:1], next(deleted_offsets, end)])
        text = code_points.tobytes().decode("utf-32-le")
        if self.adds_prefix and (text if self.squeezes_spaces else source):
            return f" {text}", np.concatenate([[start], offsets, [end]])
        return text, np.append(offsets, end)

    def _applied_rules(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        """Yield ``(start, end, replacement)`` for each non-overlapping match, left to right."""
        trie_end = 4 + int.from_bytes(self.compiled[:4], "little")
        trie = np.frombuffer(self.compiled, "<u4", count=trie_end // 4)[1:]
        ends, values = _find_longest_prefixes(trie, data, starts)
        prev_end = 0
        for start, end, value in zip(
            *(arr[ends > 0].tolist() for arr in (starts, ends, values))
        ):
            if start >= prev_end:
                offset, prev_end = trie_end + value, end
                yield start, end, self.compiled[offset : self.compiled.index(0, offset)]


def _code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode().encode("utf-32-le"), "<u4")


def _find_longest_prefixes(
    trie: np.ndarray, data: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Traverse the trie from all starts at once; return each longest match's end (or 0) and value."""

    def child_offsets(units: np.ndarray) -> np.ndarray:
        return units >> 10 << ((units & 0x200) >> 6)

    matches = np.zeros((2, len(starts)), np.int64)
    # Sentinel: 0xFF never occurs in UTF-8, so it matches no label and ends every traversal.
    data = np.append(data, np.uint8(0xFF))
    active = np.arange(len(starts))
    pos = starts
    node = child_offsets(trie[:1])
    while len(active):
        node = node ^ data[pos]
        label_matches = trie[node] & 0x800000FF == data[pos]
        active = active[label_matches]
        pos = pos[label_matches] + 1
        node = node[label_matches]
        has_leaf = trie[node] & 0x100 != 0
        node = node ^ child_offsets(trie[node])
        matches[:, active[has_leaf]] = pos[has_leaf], trie[node[has_leaf]] & 0x7FFFFFFF
    return matches


def _apply_replacements(
    code_points: np.ndarray, offsets: np.ndarray, matches: list[tuple]
) -> tuple:
    """Apply replacements, giving each inserted character the start offset of its match."""
    starts, ends, replacements = zip(*matches)
    keep_mask = np.searchsorted(starts, offsets, "right") == np.searchsorted(
        ends, offsets, "right"
    )
    lengths = [len(replacement.decode()) for replacement in replacements]
    code_points = np.concatenate(
        [code_points[keep_mask], _code_points(b"".join(replacements))]
    )
    offsets = np.concatenate([offsets[keep_mask], np.repeat(starts, lengths)])
    order = np.argsort(offsets, kind="stable")
    return code_points[order], offsets[order]


def _collapse_spaces(code_points: np.ndarray, offsets: np.ndarray, end: int) -> tuple:
    """Drop leading, trailing and repeated spaces, except those within a single replacement."""
    is_space = code_points == _SPACE
    after_space = np.concatenate([[True], is_space])[:-1]
    in_replacement = np.maximum.accumulate(np.where(is_space, -1, offsets)) == offsets
    keep_mask = ~(is_space & after_space) | in_replacement
    code_points = code_points[keep_mask]
    offsets = np.append(offsets[keep_mask], end)
    non_space_indices = np.flatnonzero(
        (code_points != _SPACE) & (code_points != _SPACE_MARK)
    )
    length = non_space_indices[-1] + 1 if len(non_space_indices) else 0
    return code_points[:length], offsets[:length], offsets[length]
