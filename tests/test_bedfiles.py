"""Real BED files in a folder: first lines, extra columns, odd names, header-only files."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from cpgfill import cli
from cpgfill.plans.context import NoSampleFiles
from cpgfill.sources import bedfiles, sinks


def _data(chr_, start, strand, cov, pct, extra=""):
    return f"{chr_}\t{start}\t{start + 1}\t.\t{cov}\t{strand}\t{start}\t{start + 1}\t0,0,0\t{cov}\t{pct}{extra}\n"


@pytest.fixture
def folder(scratch):
    d = os.path.join(scratch, "calls")
    os.makedirs(d)
    # Made-up call files for the test.
    files = {
        "a.bed": "track name=x\n" + _data("chr1", 100, "+", 10, 80) + _data("chr1", 101, "-", 30, 40)
                 + _data("chr1", 200, "+", 5, "80.5") + "chr1\t300\t301\t.\t5\t+\n",
        "embed_1.bed": _data("chr1", 100, "+", 9, 10) + _data("Chr1", 101, "-", 9, 30, "\tx\ty\r"),
        "a.bedgraph": _data("chr1", 100, "+", 10, 10),
        "b c.bed": "#chrom\tstart\n" + _data("chr2", 100, "+", 12, 60),
        "empty.bed": "track name=only-a-header\n",
    }
    for name, text in files.items():
        with open(os.path.join(d, name), "w", newline="") as fh:
            fh.write(text)
    return d


def test_samples_and_calls(spark, folder):
    calls, samples, quarantine = bedfiles.read_bed_folder(spark, folder)
    assert samples == ["a", "b c", "embed_1", "empty"]
    rows = sorted((r.source_sample, r.chr, r.start, r.strand, r.coverage, r.percent_methylated)
                  for r in calls.collect())
    assert rows == [("a", "1", 100, "+", 10, 80.0), ("a", "1", 101, "-", 30, 40.0), ("a", "1", 200, "+", 5, 80.5),
                    ("b c", "2", 100, "+", 12, 60.0), ("embed_1", "1", 101, "-", 9, 30.0)]
    assert {r.source_sample for r in quarantine.collect()} == {"a"}


@pytest.mark.parametrize("first", ["", "\r", "track", "# a\tb"])
def test_exactly_the_first_line_is_skipped(spark, scratch, first):
    """Made-up lines; an empty first line takes no data line with it, however the file is split among tasks."""
    body = [_data("chr1", start, "+", 9, 50) for start in range(3000)]
    for name in ("x.bed", "y.bed"):
        with open(os.path.join(scratch, name), "w", newline="") as out:
            out.write(first + "\n" + "".join(body))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        calls, _, quarantine = bedfiles.read_bed_folder(spark, scratch)
        assert sorted(row.start for row in calls.collect()) == sorted([*range(3000)] * 2)
        assert quarantine.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_name_patterns(spark, folder):
    _, samples, _ = bedfiles.read_bed_folder(spark, folder, "embed,^b ")
    assert samples == ["b c", "embed_1"]
    with pytest.raises(NoSampleFiles):
        bedfiles.read_bed_folder(spark, folder, "nothing")


def test_command_line_run(spark, folder, scratch):
    sites = pd.DataFrame({"chr": [1, 1, 1, 2], "start": [100, 150, 200, 100], "end": [102, 152, 202, 102]})
    sites_path = os.path.join(scratch, "sites.parquet")
    sites.to_parquet(sites_path)
    out = os.path.join(scratch, "out")
    args = cli.parse_args(["-i", folder, "-r", sites_path, "-o", out, "-c", "1"])
    cli.run(spark, args)
    written = sorted(os.listdir(out))
    assert "imputed_b c.bed" in written and "imputed_empty.bed" in written
    lines = sinks.read_sample_files(spark, out).collect()
    assert sum(1 for r in lines if r.value == sinks.HEADER) == 4


def test_folder_of_files_round_trip(spark, sf0001, scratch):
    """BED files written from the call table give the same result as the table itself."""
    from pyspark.sql import functions as F

    import compare
    import fixtures
    from cpgfill import schemas
    from cpgfill.operators import calls as C
    from cpgfill.plans import fast
    from cpgfill.sources import Tables

    t = Tables(spark, sf0001)
    current = C.current_call_rows(t.meth_calls()).where(
        F.col("coverage").isNotNull() & F.col("percent_methylated").isNotNull())
    rows = current.toPandas()
    typed = fixtures.write_folder(
        spark, os.path.join(scratch, "typed"),
        calls=[tuple(r) for r in current.select(*[fd.name for fd in schemas.CALLS.fields]).collect()],
        sites=[tuple(r) for r in t.cpg_sites().collect()],
        excluded=[tuple(r) for r in t.excluded_sites().collect()])
    files = os.path.join(scratch, "files")
    os.makedirs(files)
    for name, g in rows.groupby("file_name"):
        with open(os.path.join(files, name), "w", encoding="utf-8") as fh:
            fh.write("#chrom\tstart\tend\tname\tscore\tstrand\tthickStart\tthickEnd\titemRgb\tcoverage\tpercent\n")
            for r in g.itertuples():
                pct = int(r.percent_methylated) if float(r.percent_methylated).is_integer() else r.percent_methylated
                fh.write(f"{r.chr}\t{r.start}\t{r.end}\t.\t{r.score}\t{r.strand}\t{r.thick_start}\t{r.thick_end}"
                         f"\t{r.item_rgb}\t{r.coverage}\t{pct}\n")
    out = os.path.join(scratch, "out")
    sites = os.path.join(typed, "cpg_sites.parquet")
    excl = os.path.join(typed, "excluded_sites.parquet")
    cli.run(spark, cli.parse_args(["-i", files, "-r", sites, "-e", excl, "-o", out]))
    lines = sinks.read_sample_files(spark, out).where(F.col("value") != sinks.HEADER)
    f = F.split("value", "\t", -1)
    empty = lambda c: F.when(c == "", None).otherwise(c)
    parsed = lines.select(
        F.regexp_replace(F.regexp_replace(sinks.FILE_COLUMN, "^imputed_", ""), r"\.bed$", "").alias("source_sample"),
        f[0].alias("chr"), f[1].cast("long").alias("start"), f[2].cast("long").alias("end"),
        empty(f[3]).alias("strand"), f[4].alias("sample"), empty(f[5]).cast("double").alias("methylation"),
        empty(f[6]).cast("long").alias("total_coverage"))
    want = compare.spark_rows(fast.fast_impute_run(spark, typed))
    assert compare.spark_rows(parsed) == want
