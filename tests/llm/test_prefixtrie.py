"""The tree of conversation beginnings against one built by hand from all prefixes."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from cpgfill.llm.prefixtrie import NO_ENDS, medians, prefix_tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, node string, shard int"


def by_hand(conversations: list[tuple[int, tuple]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = Counter(way[:-1] for way in members if way), Counter(), Counter()
    for way, held in members.items():
        for depth in range(len(way) + 1):
            leaves[way[:depth]] += not children[way]
            saved[way[:depth]] += (len(held) - 1) * len(way[-1][1].encode()) if way else 0
    digest = lambda way: hashlib.sha256(",".join(map(str, sorted(ends[way]))).encode()).hexdigest()
    return sorted(((min(held), len(way), min(members[way[:-1]]) if way else None, len(held), children[way], leaves[way], saved[way], digest(way))
                   for way, held in members.items()), key=str)


def rows(found) -> list[tuple]:
    return sorted((tuple(row) for row in found.collect()), key=str)


#: Short turns made up for the test. Many conversations start alike, some are equal, one is empty and one long.
HELLO, SYSTEM, BYE, LONG = ("user", "hallo"), ("system", "be brief ü"), ("user", ""), ("user", "x" * 100_000)
TALKS = ([(i, (SYSTEM, HELLO, ("assistant", f"answer {i % 7}"), *[BYE] * (i % 4))) for i in range(60)] + [(i, (SYSTEM, HELLO)) for i in range(9000, 9050)]
         + [(i, (("user", f"{i}"),)) for i in range(100, 130)] + [(-3, ()), (500, (HELLO, LONG, *[BYE] * 300)), (501, (HELLO, LONG)), (502, (SYSTEM,))])


@pytest.mark.parametrize("turns_per_shard", [1_000_000, 40])
def test_every_beginning_is_counted(spark, turns_per_shard):
    talks = spark.createDataFrame([(conv_id, list(turns), "clash", 1) for conv_id, turns in TALKS], SCHEMA)
    assert rows(prefix_tree(talks, turns_per_shard)) == by_hand(TALKS)


def test_missing_values_and_repeated_rows(spark):
    odd = [(1, [(None, "a")], "", 1), (1, [(None, "a")], "", 1), (2, [("", "a"), (None, None)], "", 1), (3, None, "", 1), (None, [("user", "lost")], "", 1)]
    assert rows(prefix_tree(spark.createDataFrame(odd, SCHEMA))) == by_hand([(1, (("", "a"),)), (2, (("", "a"), ("", ""))), (3, ())])


def test_role_and_text_are_told_apart(spark):
    found = prefix_tree(spark.createDataFrame([(1, [("a b", "c")], "", 1), (2, [("a", "b c")], "", 1)], SCHEMA))
    assert found.where("depth = 1").count() == 2


def test_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_hash_of_no_ids():
    assert NO_ENDS == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_medians_name_each_place_once():
    assert list(medians(5)) == [2, 1, 4, 0, 3]
    assert sorted(medians(100)) == list(range(100))
