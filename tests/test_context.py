"""Runs over one folder: sample groups, replaced site lists and calls that share a position.

All calls and sites are made up for the tests.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import compare
import fixtures
from cpgfill import schemas
from cpgfill.operators import align
from cpgfill.plans import fast
from cpgfill.plans.context import Run


@pytest.mark.parametrize("before_mask", [False, True])
def test_sample_groups_do_not_change_the_gaps(spark, sf0001, before_mask):
    whole = Run(spark, sf0001, samples_per_group=None)
    split = Run(spark, sf0001, samples_per_group=4, sites_per_bucket=40)
    assert whole.groups == 1 and split.groups > 5
    a, b = (compare.spark_rows(r.gaps(neighbours_before_mask=before_mask)) for r in (whole, split))
    assert a == b, compare.diff(b, a)
    assert compare.spark_rows(whole.aligned) == compare.spark_rows(split.aligned)


def test_no_bucket_holds_every_sample_once_there_are_several_groups(spark, sf0001):
    run = Run(spark, sf0001, samples_per_group=4)
    per_bucket = (align.sample_grid(run.sites_b, run.samples, run.groups).select(align.BUCKET, "chr", "source_sample")
                  .distinct().groupBy("chr", align.BUCKET).count().collect())
    assert max(r["count"] for r in per_bucket) < len(run.samples) / 2


def test_a_site_list_replaced_by_another_program_is_read_again(spark, scratch):
    calls = [fixtures.call_row("a.bed", "1", 100, "+", 20, 50.0), fixtures.call_row("a.bed", "1", 101, "-", 20, 50.0)]
    fixtures.write_folder(spark, scratch, calls=calls, sites=[(1, "1", 100, 102)])
    assert Run(spark, scratch).aligned.count() == 1

    folder = os.path.join(scratch, "cpg_sites.parquet")
    part = next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
    crc = os.path.join(folder, f".{os.path.basename(part)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    pq.write_table(pa.table({"site_id": [1, 2], "chr": ["1", "2"], "start": [100, 100], "end": [102, 102]}), part)
    run = Run(spark, scratch)
    assert run.aligned.count() == 2
    run.release()


@pytest.mark.parametrize("sites_per_bucket", [1, 10_000])
def test_two_unmerged_calls_at_one_site_give_the_same_neighbours_in_any_bucket(spark, scratch, sites_per_bucket):
    """The deeper call at 2500 is over the cap, so the site is no anchor wherever buckets end."""
    calls = [fixtures.call_row("a.bed", "1", 1000, "+", 20, 10.0), fixtures.call_row("a.bed", "1", 2500, "+", 20, 30.0),
             fixtures.call_row("a.bed", "1", 2500, "-", 900, 90.0), fixtures.call_row("a.bed", "1", 9000, "+", 20, 70.0)]
    sites = [(i, "1", s, s + 2) for i, s in enumerate([1000, 2500, 4000, 9000])]
    fixtures.write_folder(spark, scratch, calls=calls, sites=sites)
    run = Run(spark, scratch)
    observed = align.one_per_site(fast.unmerged_observations(run.sample_calls))
    run = Run(spark, scratch, observed=observed, samples=run.samples, sites_per_bucket=sites_per_bucket)
    at = {r.start: r for r in run.gaps_fast.collect()}
    assert (at[4000].b_start, at[4000].f_start) == (1000, 9000)
    assert at[2500].avg is None and at[2500].b_start == 1000
