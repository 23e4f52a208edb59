"""The site-list and result checks on made-up lists and results that break each rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cpgfill.operators import sites as S
from cpgfill.plans import fast, sitelists

SITES = "site_id long, chr string, start long, end long"
GAPS = "source_sample string, chr string, start long, avg double, b_meth double, f_meth double, b_dist long, f_dist long"
RESULT = "source_sample string, chr string, start long, sample string, methylation double"


def test_site_list_rules(spark):
    rows = [(1, "1", 100, 102), (2, "1", 200, 202), (3, "1", 200, 202), (4, "1", 300, 303), (5, "chr2", 100, 102),
            (6, "3", 99_999, 100_001), (7, "3", 100_000, 100_002), (8, "3", 100_002, 100_004)]
    sites = spark.createDataFrame(rows, SITES)
    assert {r.site_id: r.reasons for r in S.site_list_problems(sites).collect()} == {
        2: ["duplicate_position"], 3: ["duplicate_position"], 4: ["width"], 5: ["prefixed_chr"], 6: ["overlap"], 7: ["overlap"]}
    with pytest.raises(sitelists.SiteListProblems):
        sitelists.require_clean_site_list(sites)
    sitelists.require_clean_site_list(sites.where("site_id IN (1, 8)"))


def test_laws_of_fast_mode(spark):
    gaps = spark.createDataFrame([
        ("s", "1", 100, 40.0, None, None, None, None), ("s", "1", 200, None, 40.0, 60.0, 100, 100),
        ("s", "1", 300, 60.0, None, None, None, None), ("s", "1", 400, None, 60.0, 80.0, 100, 1001)], GAPS)
    good = [("s", "1", 100, "s", 40.0), ("s", "1", 200, "imputed", 50.0), ("s", "1", 300, "s", 60.0)]
    bad = [("s", "1", 100, "s", 41.0), ("s", "1", 200, "imputed", 61.0), ("s", "1", 300, "s", 60.0), ("s", "1", 300, "s", 60.0),
           ("s", "1", 400, "imputed", 70.0), ("s", "1", 500, "imputed", 50.0)]
    lawful, broken = (spark.createDataFrame(rows, RESULT).withColumn("sample", F.when(F.col("sample") == "imputed", F.lit(fast.interpolate.IMPUTED)).otherwise(F.col("sample")))
                      for rows in (good, bad))
    assert {r.start: r.reasons for r in fast.law_breaks(broken, gaps).collect()} == {
        100: ["anchor_changed"], 200: ["outside_anchors"], 300: ["duplicate_key"], 400: ["beyond_limit"], 500: ["not_listed"]}
    fast.require_lawful(lawful, gaps)
    with pytest.raises(fast.ResultBreaksLaws):
        fast.require_lawful(broken, gaps)
