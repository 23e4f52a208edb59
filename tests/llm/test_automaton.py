"""Longest repeated runs from the suffix automaton against counting every run."""

from __future__ import annotations

from collections import Counter

import numpy as np

from cpgfill.llm.automaton import SuffixAutomaton


def test_repeated_lengths_equal_counted_runs():
    rng = np.random.default_rng(11)
    for _ in range(200):
        sequences = [[bytes([97 + c]) for c in rng.integers(0, 3, rng.integers(1, 12))] for _ in range(4)]
        times = rng.integers(1, 3, 4).tolist()
        automaton, counted = SuffixAutomaton(), Counter()
        for sequence, count in zip(sequences, times, strict=True):
            automaton.add(sequence, count)
            for end in range(1, len(sequence) + 1):
                for start in range(end):
                    counted[tuple(sequence[start:end])] += count
        automaton.count_places()
        for sequence in sequences:
            longest = [max((end - start for start in range(end) if counted[tuple(sequence[start:end])] > 1), default=0) for end in range(1, len(sequence) + 1)]
            assert automaton.repeated_lengths(sequence) == longest
