"""The golden sample: every mask and distance boundary of fast mode, with known results."""

from __future__ import annotations

import pytest

import fixtures
from cpgfill.operators import coverage, interpolate
from cpgfill.plans import fast
from cpgfill.plans.context import Run


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return fixtures.golden_folder(spark, str(tmp_path_factory.mktemp("golden")))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cap_is_the_deepest_site(spark, golden):
    caps = coverage.coverage_caps(Run(spark, golden).merged_sites).collect()
    assert [(r.source_sample, r.n_sites, r.cap) for r in caps] == [("t", 12, 500)]


def test_fast_mode_rows(spark, golden):
    got = _rows(fast.fast_impute_run(spark, golden),
                ["chr", "start", "strand", "sample", "methylation", "total_coverage"])
    assert got == sorted(fixtures.GOLDEN_FAST)


@pytest.mark.parametrize("buckets", [dict(sites_per_bucket=1), dict(sites_per_bucket=2),
                                     dict(sites_per_bucket=None, bucket_width=7),
                                     dict(sites_per_bucket=None, bucket_width=1_000_000)])
def test_bucketing_does_not_change_the_result(spark, golden, buckets):
    run = Run(spark, golden, **buckets)
    got = _rows(interpolate.fast_impute(run.gaps_fast, 1000), ["chr", "start", "sample", "methylation"])
    assert got == sorted((c, s, smp, m) for c, s, _, smp, m, _ in fixtures.GOLDEN_FAST)


def test_distance_limit_off(spark, golden):
    rows = {(r.chr, r.start): r for r in fast.unlimited_distance_fast_run(spark, golden).collect()}
    assert len(rows) == 15
    assert rows[("1", 3201)].methylation == pytest.approx(1.8)
    for key in [("1", 50), ("2", 200)]:
        assert rows[key].sample == "imputed" and rows[key].methylation is None


def test_single_strand_sites_kept(spark, golden):
    run = Run(spark, golden, single_strand="keep")
    rows = {r.start: r for r in interpolate.fast_impute(run.gaps_fast, 1000).collect() if r.chr == "1"}
    assert len(rows) + 1 == 12
    assert (rows[130].methylation, rows[130].sample) == (90.0, "t")
    assert (rows[140].methylation, rows[140].sample) == (25.0, "t")
    assert rows[110].methylation == pytest.approx(190 / 3)
    assert rows[120].methylation == pytest.approx(230 / 3)
    assert rows[150].methylation == pytest.approx(37.5)
    assert rows[160].methylation == pytest.approx(50.0)


def test_no_cap_masks_nothing_for_depth(spark, golden):
    run = Run(spark, golden, cap_permille=None)
    rows = {(r.chr, r.start): r for r in interpolate.fast_impute(run.gaps_fast, 1000).collect()}
    assert rows[("1", 160)].sample == "t" and rows[("1", 160)].methylation == pytest.approx(14.0)


def test_count_buckets_are_bounded(spark, sf001):
    from cpgfill.operators import align
    run = Run(spark, sf001, sites_per_bucket=50)
    sizes = run.sites_b.groupBy("chr", align.BUCKET).count().collect()
    assert max(r["count"] for r in sizes) <= 50 + align.FINE_WIDTH
    assert len(sizes) > 27


def test_bucket_map_does_not_depend_on_block_size(spark, sf001):
    from cpgfill.operators import align
    usable = Run(spark, sf001).usable
    small = align.site_buckets_by_count(usable, sites_per_bucket=30, windows_per_block=3)
    whole = align.site_buckets_by_count(usable, sites_per_bucket=30, windows_per_block=10**9)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(small) == rows(whole)
    assert len({r[2] for r in rows(small)}) > 3


def test_without_an_exclusion_list_nothing_is_excluded(spark, golden, tmp_path):
    import shutil
    folder = str(tmp_path / "no_exclusions")
    shutil.copytree(golden, folder, ignore=shutil.ignore_patterns("excluded_sites.parquet"))
    rows = {(r.chr, r.start) for r in fast.fast_impute_run(spark, folder).collect()}
    assert ("1", 170) in rows


def test_prefixed_exclusions_match_only_when_normalised(spark):
    from cpgfill import schemas
    from cpgfill.operators import sites as S
    listed = spark.createDataFrame([(1, "5", 100, 102), (2, "5", 200, 202)], schemas.SITES)
    excluded = spark.createDataFrame([("chr5", 100, "snp")], schemas.EXCLUDED)
    assert S.usable_sites(listed, excluded).count() == 2
    assert S.usable_sites(listed, excluded, normalise_names=True).count() == 1
