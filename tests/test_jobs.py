"""Written outputs: per-sample files, resumable batches and incremental refresh."""

from __future__ import annotations

import os

import pytest

import compare
from cpgfill.plans import fast, jobs
from cpgfill.sources import Tables, sinks


def test_export_files_round_trip(spark, sf0001, scratch):
    out = os.path.join(scratch, "files")
    report = {r.source_sample: r for r in jobs.export_files(spark, sf0001, out).collect()}
    result = fast.fast_impute_run(spark, sf0001)
    per_sample = {r[0]: r[1] for r in result.groupBy("source_sample").count().collect()}
    for s, r in report.items():
        assert r.file_name == f"imputed_{s}.bed"
        assert r.n_rows == per_sample.get(s, 0)
    lines = sinks.read_sample_files(spark, out)
    assert {name for name in os.listdir(out) if not name.startswith(".")} == {r.file_name for r in report.values()}
    for r in report.values():
        with open(os.path.join(out, r.file_name), encoding="utf-8") as fh:
            header, *rows = fh.read().splitlines()
        assert header == sinks.HEADER and len(rows) == r.n_rows
        places = [(row.split("\t")[0], int(row.split("\t")[1])) for row in rows]
        assert places == sorted(places)
    assert lines.where(lines.value == sinks.HEADER).count() == len(report)


def test_export_replaces_a_sample(spark, sf0001, scratch):
    out = os.path.join(scratch, "files")
    jobs.export_files(spark, sf0001, out)
    again = jobs.export_files(spark, sf0001, out)
    n_lines = sinks.read_sample_files(spark, out).count()
    assert n_lines == sum(r.n_rows for r in again.collect()) + again.count()


def test_a_batch_reads_only_its_files(spark, sf0001, capsys):
    calls = jobs.calls_of_samples(Tables(spark, sf0001).meth_calls(), ["embed_1"])
    calls.explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert scans and all("file_name" in line and "embed_1.bed" in line for line in scans)


def test_a_written_table_has_few_files(spark, scratch):
    rows = spark.range(0, 4000, 1, 16).selectExpr(
        "'s' AS source_sample", "cast(id % 2 AS string) AS chr", "id AS start", "id + 2 AS end", "1.0D AS methylation", "'+' AS strand", "'s' AS sample", "10L AS total_coverage")
    sinks.write_result_table(rows, os.path.join(scratch, "t"), ["s", "empty"])
    written = os.listdir(os.path.join(scratch, "t", "source_sample=s"))
    assert len([name for name in written if name.startswith("part-")]) <= 3
    assert sinks.read_result_table(spark, os.path.join(scratch, "t")).count() == 4000


def test_batches_resume_to_the_full_result(spark, sf001, scratch):
    partial = jobs.run_in_batches(spark, sf001, scratch, max_batches=1)
    n_partial = partial.select("source_sample").distinct().count()
    assert 0 < n_partial <= jobs.BATCH_SIZE
    done = jobs.run_in_batches(spark, sf001, scratch, batch_size=7)
    want = compare.spark_rows(fast.fast_impute_run(spark, sf001))
    assert compare.spark_rows(done) == want


def test_incremental_refresh_equals_full_run(spark, sf001, scratch):
    table = os.path.join(scratch, "table")
    since = jobs.middle_delivery_time(spark, sf001)
    jobs.build_table(spark, sf001, table, until=since)
    before = {r.source_sample for r in sinks.read_result_table(spark, table).select("source_sample").distinct().collect()}
    refreshed = jobs.refresh(spark, sf001, table, since)
    assert compare.spark_rows(refreshed) == compare.spark_rows(fast.fast_impute_run(spark, sf001))
    assert before


def test_shared_folder_comes_from_the_session(spark):
    from cpgfill.session import shared_dir
    assert shared_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir").replace("file:", ""))
