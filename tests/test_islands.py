"""Islands and shores equal a search base by base. The sequences are random letters made for the test."""

from __future__ import annotations

import random

import pytest

from cpgfill import schemas
from cpgfill.operators import islands


def _by_brute_force(bases: str) -> set[tuple[int, int, str]]:
    inside, bases = set(), bases.upper()
    for i in range(len(bases) - 199):
        window = bases[i : i + 200]
        c, g = window.count("C"), window.count("G")
        if set(window) <= set("ACGT") and c + g >= 100 and 1000 * window.count("CG") > 3 * c * g:
            inside.update(range(i, i + 200))
    near = {x for i in inside if i - 1 not in inside or i + 1 not in inside for x in range(max(0, i - 2000), min(len(bases), i + 2001))} - inside
    return {(i, next(x for x in range(i, len(bases) + 1) if x not in part), kind)
            for part, kind in ((inside, "island"), (near, "shore")) for i in part if i - 1 not in part}


def _sequence(rng: random.Random, *parts: tuple[str, int]) -> str:
    return "".join("".join(rng.choices(letters, k=n)) for letters, n in parts)


@pytest.mark.parametrize("block_bases", [150, 1000, islands.BLOCK_BASES])
def test_islands_and_shores(spark, block_bases):
    rng = random.Random(4)
    rich, poor = "CGCGCGAT", "AATTCATG"
    texts = [
        ("chr1 long", _sequence(rng, (rich, 500), (poor, 3900), (rich, 400), ("N", 3), (rich, 390), (poor, 4700), ("cgcgat", 300), (poor, 100))),
        ("1", _sequence(rng, (poor, 900), (rich, 250))), ("2", _sequence(rng, (rich, 199))), ("3", "CG" * 100), ("4", ""), ("5", _sequence(rng, (poor, 700)))]
    lines = ["CG" * 200]
    for name, bases in texts:
        lines.append(f">{name}")
        while bases:
            n = rng.choice([1, 60, 61, 450])
            lines.append(bases[:n] + rng.choice(["", "\r"]))
            bases = bases[n:]
    want = {(name.split()[0].removeprefix("chr"), *row) for name, bases in texts for row in _by_brute_force(bases)}
    found = [tuple(r) for r in islands.islands_and_shores(spark.createDataFrame(list(enumerate(lines)), schemas.ASSEMBLY_LINES), block_bases).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert {kind for *_, kind in want} == {"island", "shore"} and ("3", 0, 200, "island") in want


def test_no_sequence(spark):
    assert islands.islands_and_shores(spark.createDataFrame([], schemas.ASSEMBLY_LINES)).count() == 0
