"""Strand merging of calls that are wider than one base."""

from __future__ import annotations

from cpgfill.operators.strands import collapse_strands

CALLS = "source_sample string, chr string, start long, end long, strand string, coverage long, percent_methylated double"


def test_each_plus_call_pairs_with_the_minus_call_at_its_end(spark):
    """Made-up calls: two plus calls end where a minus call starts; the others are alone."""
    rows = [("s", "1", 100, 102, "+", 4, 50.0), ("s", "1", 101, 102, "+", 6, 100.0), ("s", "1", 102, 103, "-", 10, 0.0),
            ("s", "1", 200, 203, "+", 3, 10.0), ("s", "1", 202, 203, "+", 5, 20.0), ("s", "1", 300, 301, "-", 7, 30.0), ("s", "2", 102, 103, ".", 7, 30.0)]
    found = {(row.start, row.strand): (row.total_coverage, row.avg) for row in collapse_strands(spark.createDataFrame(rows, CALLS)).collect()}
    assert found == {(100, "+/-"): (14, 200 / 14), (101, "+/-"): (16, 600 / 16), (200, "+"): (3, None), (202, "+"): (5, None), (299, "-"): (7, None)}
