"""Mappability equals a count over all reads as plain text. The sequences are random letters made for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cpgfill import schemas
from cpgfill.operators.mappability import site_mappability, treated_stretches

OTHER = str.maketrans("ACGT", "TGCA")


def _by_brute_force(sequences: list[tuple[str, str]], length: int) -> dict[tuple[str, int], tuple[int, int]]:
    both = lambda read: (read.replace("C", "T"), read[::-1].translate(OTHER).replace("C", "T"))
    texts = Counter(text for _, s in sequences for i in range(len(s) - length + 1) for text in both(s[i : i + length]))
    found: dict[tuple[str, int], tuple[int, int]] = {}
    for name, s in sequences:
        for at in range(len(s) - 1):
            if s[at : at + 2] == "CG":
                reads = [text for i in range(max(0, at + 2 - length), min(at, len(s) - length) + 1) for text in both(s[i : i + length])]
                unique = sum(texts[text] == 1 and set(text) <= set("AGT") for text in reads)
                n, m = found.get((name, at), (0, 0))
                found[name, at] = n + len(reads), m + unique
    return found


def _table(spark, sequences, width):
    lines = [line for name, s in sequences for line in (f">{name}", *(s[i : i + width].lower() for i in range(0, len(s), width)))]
    return spark.createDataFrame(list(enumerate(lines)), schemas.ASSEMBLY_LINES)


@pytest.mark.parametrize(("length", "block_bases"), [(5, 7), (10, 64), (23, 200_000)])
def test_reads_are_counted_over_both_strands(spark, length, block_bases):
    rng = random.Random(length)
    letters = lambda n: "".join(rng.choices("ACGT", k=n))
    shared = letters(60)
    sequences = [("1", letters(150) + shared + "NN" + letters(40)), ("2", letters(30) + shared[::-1].translate(OTHER) + "CGCG"), ("1", letters(80)),
                 ("3", "ACG"), ("4", letters(20) + shared.replace("C", "T") + "CG" * 12)]
    found = {(r.chr, r.start): r for r in site_mappability(_table(spark, sequences, 37), length, block_bases).collect()}
    want = _by_brute_force(sequences, length)
    assert {key: (r.n_reads, r.n_unique) for key, r in found.items()} == want
    assert found["3", 1].mappability is None and any(0 < m < n for n, m in want.values())
    assert all(r.mappability == r.n_unique / r.n_reads for r in found.values() if r.n_reads)


def test_no_sequence(spark):
    assert site_mappability(_table(spark, [], 9)).count() == 0


def test_successive_reads_travel_together():
    """Equal reads get equal marks, and stretches have far fewer letters than their reads."""
    text = "".join(random.Random(1).choices("ACGT", k=5000))
    text += "N" + text[1000:3000]
    marks, starts, counts, letters = treated_stretches(np.frombuffer(text.encode(), np.uint8), 100)
    reads = [(start + i, part[i : i + 100], mark) for mark, start, n, part in zip(marks, starts, counts, letters, strict=True) for i in range(n)]
    assert [at for at, _, _ in reads] == [at for at in range(len(text) - 99) if "N" not in text[at : at + 100]]
    assert len({read for _, read, _ in reads}) == len({(read, mark) for _, read, mark in reads}) == 4901
    assert sum(map(len, letters)) < 100 * len(reads) / 10
