"""A generalised suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A substring index with at most two states per token that matches a stream in linear time."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._edges: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        # End positions (endpos) of each state's substrings, as (sequence index, end offset).
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._edges]
        for sequence_index, sequence in enumerate(sequences):
            for state, end in self.matching_statistics(sequence):
                while state > 0:
                    self._ends[state].append((sequence_index, end))
                    state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._edges[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._edges[state]:
                state = self._edges[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, tokens: Iterable[int], min_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Return maximal matches as (sequence index, start in tokens, start in sequence, length)."""
        lengths = {}
        for end, (state, match_length) in enumerate(
            self.matching_statistics(tokens), start=1
        ):
            seen = set()
            while (length := min(match_length, self._longest[state])) >= min_length:
                for sequence_index, sequence_end in set(self._ends[state]) - seen:
                    lengths[sequence_index, end - length, sequence_end - length] = (
                        length
                    )
                seen.update(self._ends[state])
                state = self._link[state]
        return ((*start, length) for start, length in lengths.items())

    def _extend(self, last: int, token: int) -> int:
        if token in self._edges[last]:
            return self._split(last, token)
        state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and token not in self._edges[last]:
            self._edges[last][token] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._split(last, token)
        return state

    def _split(self, source: int, token: int) -> int:
        """Find or clone the state whose longest substring is that of ``source`` plus ``token``."""
        target = self._edges[source][token]
        if self._longest[target] == self._longest[source] + 1:
            return target
        edges = dict(self._edges[target])
        clone = self._add_state(edges, self._link[target], self._longest[source] + 1)
        self._link[target] = clone
        while source >= 0 and self._edges[source].get(token) == target:
            self._edges[source][token] = clone
            source = self._link[source]
        return clone

    def _add_state(
        self, edges: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._edges.append(edges)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._edges) - 1
