"""Generalized suffix automaton for substring matching over multiple token sequences (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """An automaton in which each state represents the substrings that share the same end positions.

    A state's suffix link points to the longest suffix that belongs to another state. There are at most two
    states per token. State 0 represents the empty string.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for sequence_idx, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_idx, end)))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._next]
        for state, end_position in prefixes:
            while state:
                self._ends[state].append(end_position)
                state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield `(length, state)` for the longest substring ending at each token that occurs in an indexed sequence."""
        state = length = 0
        for token in tokens:
            while state and token not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._next[state]:
                state = self._next[state][token]
                length = length + 1
            yield length, state

    def alignments(
        self, length: int, state: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each `(sequence, end)` to the length of its common suffix with the match, if at least `min_length`."""
        match_lengths = {}
        while state and length >= min_length:
            for end_position in self._ends[state]:
                match_lengths.setdefault(end_position, length)
            state = self._link[state]
            length = self._longest[state]
        return match_lengths

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._next[last_state]:
            return self._exact_target(last_state, token)
        new_state = self._add({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the transition target for `token`, cloning it first if it also represents longer substrings."""
        target = self._next[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._next[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1
