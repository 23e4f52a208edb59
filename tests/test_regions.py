"""Region sums on overlapping regions, tests of two groups, and their correction."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cpgfill.operators import regions as R
from cpgfill.operators.significance import two_sided_p, with_q_values
from cpgfill.plans.regions import region_differences


def test_sums_over_nested_repeated_and_empty_regions(spark):
    rng = random.Random(4)
    sites = [(c, s) for c in "12" for s in sorted(rng.sample(range(600_000), 300))]
    held = [(i, rng.choice("12"), s := rng.choice(sites)[1] + rng.randint(-1, 1), s + rng.choice([0, 1, 2, 5000, 400_000])) for i in range(150)]
    held += [(200 + i, *held[i][1:]) for i in range(20)] + [(300, "1", 0, 600_000), (301, "1", 0, 1), (302, "3", 0, 9)]
    regions = spark.createDataFrame(held, "region_id long, chr string, start long, end long")
    placed = R.with_pieces(spark.createDataFrame(sites, "chr string, start long"), regions).where("piece IS NOT NULL").cache()
    assert placed.count() > 300
    by_piece = placed.select("*", F.explode(F.array(F.lit("a"), F.lit("b"))).alias("sample")).groupBy("sample", "chr", "piece").agg(F.count("*").alias("n"), F.sum("start").alias("total"))
    found = R.region_sums(by_piece, placed.select("chr", "piece").distinct(), regions, "sample", ["n", "total"]).collect()
    inside = {i: [s for c, s in sites if c == chr and start <= s < end] for i, chr, start, end in held}
    want = {(sample, i): (len(held), sum(held)) for i, held in inside.items() for sample in "ab" if held}
    assert {(row["sample"], row.region_id): (row.n, row.total) for row in found} == want


def test_p_values_equal_closed_forms():
    t = np.array([0.0, 1e-6, 0.3, 1, 2.5, 40, 1e5])
    assert np.allclose(two_sided_p(-t, np.full(7, 1.0)), 1 - 2 / np.pi * np.arctan(t), atol=1e-13)
    assert np.allclose(two_sided_p(t, np.full(7, 2.0)), 1 - t / np.sqrt(2 + t * t), atol=1e-13)
    x = t / np.sqrt(4 + t * t)
    assert np.allclose(two_sided_p(t, np.full(7, 4.0)), 1 - (1.5 * x - 0.5 * x**3), atol=1e-13)
    # With very many degrees of freedom the distribution is a normal one.
    assert math.isclose(two_sided_p(np.array([1.96]), np.array([1e7]))[0], math.erfc(1.96 / math.sqrt(2)), rel_tol=1e-6)


def test_q_values(spark):
    rng = random.Random(2)
    p = [rng.choice([0.001, 0.02, 0.5, rng.random()]) for _ in range(300)]
    table = spark.createDataFrame([(i, value) for i, value in enumerate([*p, None])], "i int, p_value double")
    found = {row.i: row.q_value for row in with_q_values(table).collect()}
    for i, value in enumerate(p):
        assert math.isclose(found[i], min(1, *(other * len(p) / sum(q <= other for q in p) for other in p if other >= value)))
    assert found[300] is None


def _values(spark, groups):
    """Made-up means of regions: 1 differs, 2 has one tumour value, 3 never varies, 4 has no value."""
    held = {1: ([10.0, 12.0, 11.0], [50.0, 55.0, 51.0, 53.0]), 2: ([10.0, None], [1.0, 2.0]), 3: ([5.0, 5.0], [7.0, 7.0]), 4: ([None], [None])}
    rows = [(f"{i}{ending}", region, m) for region, pair in held.items() for ending, means in zip(groups, pair) for i, m in enumerate(means)]
    return {row.region_id: row for row in region_differences(spark.createDataFrame([*rows, ("x_t", 1, 99.0)], "source_sample string, region_id long, mean_methylation double")
                                                             .withColumns({"kind": F.lit(None).cast("string"), "name": F.lit("g")})).collect()}


def test_groups_are_compared_by_welchs_test(spark):
    found = _values(spark, ("_T", "_N"))
    row = found[1]
    assert (row.n_tumour, row.n_normal, row.mean_tumour) == (3, 4, 11.0)
    a, b = 1 / 3, np.var([50, 55, 51, 53], ddof=1) / 4
    assert math.isclose(row.t, (11 - 52.25) / math.sqrt(a + b))
    assert math.isclose(row.p_value, two_sided_p(np.array([row.t]), np.array([(a + b) ** 2 / (a * a / 2 + b * b / 3)]))[0])
    assert row.q_value == row.p_value
    assert [found[i].t for i in (2, 3, 4)] == [found[i].q_value for i in (2, 3, 4)] == [None] * 3
    assert found[4].difference is None and found[2].n_tumour == 1


def test_swapped_groups_change_signs_only(spark):
    one, other = _values(spark, ("_T", "_N")), _values(spark, ("_N", "_T"))
    assert all(one[i].p_value == other[i].p_value and one[i].q_value == other[i].q_value for i in one)
    assert one[1].t == -other[1].t and one[1].difference == -other[1].difference and one[1].n_tumour == other[1].n_normal


@pytest.mark.parametrize("values", [[], [None, None]])
def test_no_p_values(spark, values):
    assert [row.q_value for row in with_q_values(spark.createDataFrame([(v,) for v in values], "p_value double")).collect()] == values
