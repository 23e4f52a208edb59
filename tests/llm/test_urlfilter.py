"""Parts of addresses, rules, and what boosted trees learn from labelled addresses."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from cpgfill.llm.urlfilter import PAGE_RULES, fit_urls, judge_urls, lexical_features


def judged(spark, urls: list[str | None]) -> dict:
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), PAGE_RULES).collect()
    assert len(found) == len(urls) and {row.verdict for row in found} <= {"allow", "block"}
    return {urls[row.page_id]: (row.host, row.path, row.rule, row.verdict if row.rule else None) for row in found}


def test_parts_and_rules(spark):
    cases = {
        "https://A.Example.COM/en/1?q=/x#top": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://x.www.example.com/en/a": ("x.www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es": ("a.net", "/es", None, None),
        "http://a.net/es/x://y": ("a.net", "/es/x://y", "net/es/", "block"),
        "http://com?x=/": ("com", "", None, None),
        "http://É.com#a/b": ("É.com", "", None, None),
        "//a.com/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "://b.net/fr/\n": ("b.net", "/fr/\n", "net/fr/", "block"),
    }
    assert judged(spark, list(cases)) == cases


def test_repeated_rows_and_clashing_columns_stay(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", 5.0, "x"), (1, "http://a.com/", 5.0, "x")], "page_id long, url string, score double, ending string")
    assert [row.rule for row in judge_urls(pages, PAGE_RULES).collect()] == ["com/"] * 2


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), PAGE_RULES).collect() == []


def test_features(spark):
    url = "http://a-1.b/c/d?x=1&y=2"
    row = spark.createDataFrame([(url,)], "url string").select(*[column.alias(name) for name, column in lexical_features(F.col("url")).items()]).first()
    assert (row.length, row.host_length, row.host_labels, row.depth, row.hyphens, row.parameters) == (len(url), 5, 2, 2, 1, 2)
    assert math.isclose(row.digits, 3 / len(url))
    assert math.isclose(row.entropy, -sum(url.count(c) / len(url) * math.log2(url.count(c) / len(url)) for c in set(url)))


def test_trees_learn_from_labelled_addresses(spark):
    """Addresses made up for the test: those to block have many parameters and digits, but share their hosts with the others."""
    rng = random.Random(5)

    def address(blocked: int) -> str:
        host = f"site{rng.randrange(40)}.example.org"
        return f"http://{host}/{rng.randrange(10**9)}?" + "&".join(f"k{i}={rng.random()}" for i in range(rng.randint(3, 6))) if blocked else f"http://{host}/about/our-team-{rng.choice('abcdef')}"

    def labelled(n: int) -> list[tuple[str, int]]:
        return [(address(i % 2), i % 2) for i in range(n)]

    model = fit_urls(spark.createDataFrame(labelled(400), "url string, blocked int"))
    held_out = model.blocked(spark.createDataFrame(labelled(200), "url string, blocked int")).collect()
    assert sum((row.score >= 0.5) == row.blocked for row in held_out) >= 195


def test_one_class_gives_one_score(spark):
    model = fit_urls(spark.createDataFrame([("http://a.b/", 1)] * 8 + [("http://c.d/", None)], "url string, blocked int"))
    assert [row.score for row in model.blocked(spark.createDataFrame([("http://e.f/",)], "url string")).collect()] == [0.9]
