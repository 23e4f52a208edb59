"""Properties of fast mode on random small inputs built by the tests.

Every generated folder is made up for the test: random sites, calls with odd values
(zero and null coverage, single strands, repeats, very deep sites) for two samples.
"""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import compare
import fixtures
from cpgfill.operators import interpolate
from cpgfill.plans import statements
from cpgfill.plans.context import Run

CHROMS = ["1", "2"]


@st.composite
def folders(draw):
    n_sites = draw(st.integers(min_value=5, max_value=40))
    sites, calls = [], []
    pos = {c: 100 for c in CHROMS}
    for i in range(n_sites):
        c = draw(st.sampled_from(CHROMS))
        pos[c] += draw(st.sampled_from([2, 5, 40, 300, 999, 1000, 1001, 2500]))
        sites.append((i + 1, c, pos[c], pos[c] + 2))
    for sample in ["s1.bed", "s2.bed"]:
        for _, c, start, _ in sites:
            for strand, at in (("+", start), ("-", start + 1)):
                if draw(st.booleans()):
                    cov = draw(st.one_of(st.none(), st.integers(0, 40), st.just(5000)))
                    pct = draw(st.one_of(st.none(), st.integers(0, 100).map(float)))
                    spelled = draw(st.sampled_from([f"chr{c}", f"Chr{c}", c]))
                    row = fixtures.call_row(sample, spelled, at, strand, cov, pct)
                    calls.append(row)
                    if draw(st.integers(0, 9)) == 0:
                        calls.append(row)
    excluded = [(c, s, "snp") for _, c, s, _ in sites if draw(st.integers(0, 9)) == 0]
    return sites, calls, excluded


def _write(spark, data):
    sites, calls, excluded = data
    return fixtures.write_folder(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), calls=calls, sites=sites,
                                 excluded=excluded)


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(folders())
def test_fast_mode_matches_sql_statement(spark, data):
    if not data[1]:
        return
    folder = _write(spark, data)
    run = Run(spark, folder, sites_per_bucket=3)
    got = compare.spark_rows(interpolate.fast_impute(run.gaps_fast, 1000))
    cols = interpolate.RESULT_COLUMNS
    want = compare.duck_rows(compare.duck(folder), statements.statement("fast_impute_run"), cols)
    assert got == want, compare.diff(got, want)


@SETTINGS
@given(folders())
def test_a_sample_is_independent_of_the_others(spark, data):
    if not any(r[0] == "s1.bed" for r in data[1]):
        return
    folder = _write(spark, data)
    both = compare.spark_rows(interpolate.fast_impute(Run(spark, folder).gaps_fast, 1000).where("source_sample = 's1'"))
    sites, calls, excluded = data
    alone_folder = _write(spark, (sites, [r for r in calls if r[0] == "s1.bed"], excluded))
    alone = compare.spark_rows(interpolate.fast_impute(Run(spark, alone_folder).gaps_fast, 1000))
    assert both == alone


@SETTINGS
@given(folders())
def test_filled_values_lie_between_their_anchors(spark, data):
    if not data[1]:
        return
    folder = _write(spark, data)
    gaps = Run(spark, folder, sites_per_bucket=2).gaps_fast
    rows = interpolate.fast_impute(gaps, 0).join(gaps.select("source_sample", "chr", "start", "b_meth", "f_meth"),
                                                 ["source_sample", "chr", "start"]).collect()
    for r in rows:
        if r.sample == "imputed" and r.methylation is not None:
            assert min(r.b_meth, r.f_meth) - 1e-9 <= r.methylation <= max(r.b_meth, r.f_meth) + 1e-9
