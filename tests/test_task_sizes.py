"""Jobs deal calls and sites into more tasks when there are more of them, so that no task's share grows."""

from __future__ import annotations

import pytest

from cpgfill import session
from cpgfill.operators import align
from cpgfill.plans import deliveries, observations
from cpgfill.plans.context import Run
from cpgfill.sources import Tables

GROUPING_JOBS = [
    observations.collapse_strands,
    observations.approx_coverage_cap,
    observations.approx_distinct_observed_sites,
    observations.observed_sites,
    observations.strand_concordance,
    observations.coverage_cap,
    observations.coverage_histogram,
    observations.single_strand_sites,
    observations.coverage_depth_by_chromosome,
    observations.off_list_observations,
    deliveries.duplicate_call_report,
    deliveries.latest_calls,
]


@pytest.mark.parametrize("job", GROUPING_JOBS, ids=lambda job: job.__name__)
def test_more_calls_make_more_tasks(spark, sf0001, monkeypatch, capsys, job):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    parts = -(-Tables(spark, sf0001).meth_calls().count() // 100)
    job(spark, sf0001).explain()
    assert f", {parts}), REPARTITION_BY_NUM" in capsys.readouterr().out


@pytest.mark.parametrize("samples_per_group", [None, 10])
def test_more_sites_make_more_tasks(spark, sf0001, monkeypatch, samples_per_group):
    monkeypatch.setattr(align, "SITES_PER_TASK", 5)
    run = Run(spark, sf0001, samples_per_group=samples_per_group)
    parts = -(-Tables(spark, sf0001).cpg_sites().count() * run.groups // 5)
    assert parts > 8
    assert [table.rdd.getNumPartitions() for table in (run.sites_b, run.observed_b)] == [parts, parts]
    assert run.for_samples(run.sample_calls, run.samples[:3]).sites_b.rdd.getNumPartitions() == -(-Tables(spark, sf0001).cpg_sites().count() // 5)
