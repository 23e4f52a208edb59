"""A suffix automaton over word sequences, with the number of places where each sequence stands."""

from __future__ import annotations

from collections.abc import Sequence


class SuffixAutomaton:
    """All runs of words of the added sequences; state 0 is the empty run.

    Every state stands for runs that end at the same places. `length` is the longest of them, and
    `link` leads to the longest suffix that ends at more places.
    """

    def __init__(self):
        self.length, self.link, self.places = [0], [-1], [0]
        self.following: list[dict[bytes, int]] = [{}]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.places.append(0)
        self.following.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state that holds exactly the longest run of `state` followed by `word`."""
        length, link, following = self.length, self.link, self.following
        target = following[state][word]
        if length[target] == length[state] + 1:
            return target
        exact = self._state(length[state] + 1, link[target], following[target].copy())
        link[target] = exact
        while state >= 0 and following[state].get(word) == target:
            following[state][word] = exact
            state = link[state]
        return exact

    def add(self, sequence: Sequence[bytes], times: int = 1) -> None:
        """Add a sequence that stands in `times` places."""
        link, following, last = self.link, self.following, 0
        for word in sequence:
            if word in following[last]:
                last = self._split(last, word)
            else:
                new = self._state(self.length[last] + 1, 0, {})
                state = last
                while state >= 0 and word not in following[state]:
                    following[state][word] = new
                    state = link[state]
                if state >= 0:
                    link[new] = self._split(state, word)
                last = new
            self.places[last] += times

    def count_places(self) -> None:
        """Pass the places of every run on to its suffixes; call once, after the last `add`."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def repeated_lengths(self, sequence: Sequence[bytes]) -> list[int]:
        """For each word of an added sequence, the longest run ending there that stands in two places or more."""
        length, link, places, following = self.length, self.link, self.places, self.following
        state = matched = 0
        out = []
        for word in sequence:
            state, matched = following[state][word], matched + 1
            while state and places[state] < 2:
                state = link[state]
                matched = length[state]
            out.append(matched)
        return out
