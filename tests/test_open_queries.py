"""Queries with no single right answer in SQL: checked against brute force or their error bounds."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

import compare
from cpgfill.plans import deliveries, fast, gapreports, observations, statements


@pytest.fixture(scope="module")
def con(sf001):
    return compare.duck(sf001)


def _merged(con):
    return con.execute(statements.chain_sql("SELECT source_sample, chr, start, total_coverage FROM collapse_strands")).df()


def test_approx_cap_within_rank_window(spark, sf001, con):
    got = {r.source_sample: r for r in observations.approx_coverage_cap(spark, sf001).collect()}
    merged = _merged(con)
    for s, grp in merged.groupby("source_sample"):
        vals = sorted(grp.total_coverage)
        n = len(vals)
        k = (999 * (n - 1) + 500) // 1000
        e = math.ceil(0.001 * n)
        window = set(vals[max(0, k - e): k + e + 1])
        assert got[s].n_sites == n
        assert got[s].cap_approx in window


def test_approx_distinct_sites_within_error(spark, sf001, con):
    got = {r.chr: r.approx_sites for r in observations.approx_distinct_observed_sites(spark, sf001).collect()}
    exact = _merged(con).groupby("chr").start.nunique()
    assert set(got) == set(exact.index)
    for c, n in exact.items():
        assert abs(got[c] - n) <= max(0.05 * n, 2)


def test_approx_quantiles_within_rank_window(spark, sf001, con):
    got = gapreports.approx_methylation_quantiles(spark, sf001).collect()
    anchors = con.execute(statements.chain_sql(
        "SELECT source_sample, avg FROM missing_sites_fast WHERE avg IS NOT NULL")).df()
    per = {s: sorted(g.avg) for s, g in anchors.groupby("source_sample")}
    assert {(r.source_sample, r.q) for r in got} == {(s, q) for s in per for q in gapreports.QUANTILES}
    for r in got:
        vals = per[r.source_sample]
        n = len(vals)
        rank = max(1, math.ceil(r.q * n))
        e = math.ceil(0.01 * n)
        window = vals[max(0, rank - e - 1): rank + e]
        assert any(abs(r.value - v) < 1e-9 for v in window)


def test_redelivery_changes_by_brute_force(spark, sf001):
    calls = pd.read_parquet(os.path.join(sf001, "meth_calls.parquet"))
    calls["loaded_at"] = calls["loaded_at"].dt.tz_localize(None)
    want = []
    for f, g in calls.groupby("file_name"):
        times = sorted(g.loaded_at.unique())
        if len(times) < 2:
            continue
        old = g[g.loaded_at == times[-2]].drop_duplicates()
        new = g[g.loaded_at == times[-1]].drop_duplicates()

        def vals(d):
            out = {}
            for r in d.itertuples():
                out.setdefault((r.chr, r.start, r.strand), set()).add(
                    (None if pd.isna(r.coverage) else int(r.coverage),
                     None if pd.isna(r.percent_methylated) else float(r.percent_methylated)))
            return out
        o, n = vals(old), vals(new)
        for key in set(o) | set(n):
            if o.get(key) != n.get(key):
                change = "added" if key not in o else "removed" if key not in n else "changed"
                want.append((f, *key, change))
    got = [(r.file_name, r.chr, r.start, r.strand, r.change)
           for r in deliveries.redelivery_changes(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_redelivery_result_diff_against_sql_per_delivery(spark, sf001, con):
    got = {r.source_sample: r for r in fast.redelivery_result_diff(spark, sf001).collect()}
    times = con.execute("""SELECT file_name, loaded_at, row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC) AS rn
                           FROM (SELECT DISTINCT file_name, loaded_at FROM meth_calls WHERE ends_with(file_name, '.bed'))""").df()
    twice = set(times[times.rn == 2].file_name)
    assert {f[:-4] for f in twice} == set(got)

    def result(rank):
        body = f"""
latest_calls AS (
  SELECT DISTINCT substr(b.file_name, 1, length(b.file_name) - 4) AS source_sample,
         regexp_replace(b.chr, '(?is)^(.*?)chr', '\\1') AS chr, b.start, b."end", b.strand, b.coverage,
         b.percent_methylated, b.loaded_at
  FROM bed_calls b JOIN (
    SELECT file_name, loaded_at FROM (
      SELECT file_name, loaded_at, row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC) AS rn
      FROM (SELECT DISTINCT file_name, loaded_at FROM bed_calls)) q
    WHERE rn = {rank} AND file_name IN (SELECT file_name FROM bed_calls GROUP BY file_name HAVING count(DISTINCT loaded_at) >= 2)
  ) l ON b.file_name = l.file_name AND b.loaded_at = l.loaded_at
)"""
        sql = statements.chain_sql("SELECT source_sample, chr, start, sample, methylation FROM fast_impute_run",
                                  {"latest_calls": body})
        return con.execute(sql).df()
    new, old = result(1), result(2)
    both = old.merge(new, on=["source_sample", "chr", "start"], how="outer", suffixes=("_o", "_n"), indicator=True)
    for s, g in both.groupby("source_sample"):
        r = got[s]
        assert r.n_old == int((g._merge != "right_only").sum())
        assert r.n_new == int((g._merge != "left_only").sum())
        assert r.n_added == int((g._merge == "right_only").sum())
        assert r.n_removed == int((g._merge == "left_only").sum())


def test_redelivery_agreement_edge_rules(spark):
    """Made-up deliveries: one shared call, a constant side, null percentages, calls in one delivery only."""
    import datetime

    import fixtures
    from cpgfill import schemas
    from cpgfill.operators import calls as C
    t1, t2 = datetime.datetime(2026, 5, 1), datetime.datetime(2026, 6, 1)
    rows = [
        fixtures.call_row("one.bed", "chr1", 10, "+", 9, 40.0, t1), fixtures.call_row("one.bed", "chr1", 10, "+", 9, 50.0, t2),
        fixtures.call_row("flat.bed", "chr1", 10, "+", 9, 40.0, t1), fixtures.call_row("flat.bed", "chr1", 10, "+", 9, 60.0, t2),
        fixtures.call_row("flat.bed", "chr1", 20, "+", 9, 40.0, t1), fixtures.call_row("flat.bed", "chr1", 20, "+", 9, 70.0, t2),
        fixtures.call_row("flat.bed", "chr1", 30, "+", 9, None, t1), fixtures.call_row("flat.bed", "chr1", 30, "+", 9, 70.0, t2),
        fixtures.call_row("flat.bed", "chr1", 40, "+", 9, 10.0, t2),
        fixtures.call_row("once.bed", "chr1", 10, "+", 9, 40.0, t1),
    ]
    got = {r.file_name: r for r in C.redelivery_agreement(spark.createDataFrame(rows, schemas.CALLS)).collect()}
    assert set(got) == {"one.bed", "flat.bed"}
    assert (got["one.bed"].n_shared, got["one.bed"].mean_abs_diff, got["one.bed"].pearson) == (1, 10.0, None)
    assert got["flat.bed"].n_shared == 2 and got["flat.bed"].mean_abs_diff == 25.0
    assert got["flat.bed"].pearson is None
