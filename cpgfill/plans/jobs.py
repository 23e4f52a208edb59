"""Production runs of fast mode: per-sample files, resumable batches and incremental refresh.

Each writes through :mod:`cpgfill.sources.sinks`, which replaces only the samples
it writes. Job state lives under the session's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.functions import is_bed_file, sample_of_file
from cpgfill.functions.columns import files_of_samples
from cpgfill.operators import calls as C
from cpgfill.operators import interpolate
from cpgfill.plans.context import Run
from cpgfill.session import path_exists, shared_dir
from cpgfill.sources import sinks

BATCH_SIZE = 10

# Version of the layout of job state (ledgers, result tables); part of every job folder's name.
STATE_VERSION = 3


def input_fingerprint(spark: SparkSession, folder: str) -> str:
    """A short digest of the input tables (path, size, modification time of every file).

    Job state is kept per fingerprint, so a resumed run never mixes outputs of
    different inputs or of an older state layout.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    parts = [f"v{STATE_VERSION}", str(root.makeQualified(fs.getUri(), fs.getWorkingDirectory()))]
    files = fs.listFiles(root, True)
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def _job_dir(spark: SparkSession, job: str, folder: str) -> str:
    return shared_dir(spark, "cpgfill", job, input_fingerprint(spark, folder))


def calls_of_samples(calls: DataFrame, samples: list[str], until=None) -> DataFrame:
    """Current calls of some samples; only the rows of their files are read from the table.

    The condition on the file name stands before the search for the latest delivery, so the
    Parquet scan gets it and skips the row groups of other files.
    """
    return C.calls_for_imputation(calls.where(F.col("file_name").isin(files_of_samples(samples))), until)


def write_fast_result(base: Run, table: str, samples: list[str], until=None, max_distance: int = 1000) -> None:
    """Writes fast-mode rows of ``samples`` (the folder as of ``until``) into ``table``.

    The run for these samples shares the base run's site list and drops its own
    caches once the rows are written.
    """
    run = base.for_samples(calls_of_samples(base.tables.meth_calls(), samples, until), samples)
    try:
        sinks.write_result_table(interpolate.fast_impute(run.gaps_fast, max_distance), table, samples)
    finally:
        run.release()


def export_files(spark: SparkSession, folder: str, out: str, max_distance: int = 1000,
                 check: bool = False) -> DataFrame:
    """Writes one tab-separated file per sample and reports what each holds.

    With ``check``, the site list is validated first and the result is checked
    against the laws of fast mode; either failing stops the export before anything
    is written.
    """
    run = Run(spark, folder)
    samples = run.samples
    result = interpolate.fast_impute(run.gaps_fast, max_distance)
    if check:
        from cpgfill.plans.fast import require_lawful
        from cpgfill.plans.sitelists import require_clean_site_list
        require_clean_site_list(run.tables.cpg_sites())
        require_lawful(result, run.gaps_fast, max_distance)
    sinks.write_sample_files(result, out, samples)
    names = spark.createDataFrame([(s,) for s in samples], "source_sample string").withColumn(
        "file_name", sinks.sample_file_name(F.col("source_sample")))
    lines = sinks.read_sample_files(spark, out)
    fields = F.split(F.col("value"), "\t", -1)
    counts = (lines.where(F.col("value") != sinks.HEADER).groupBy(F.col(sinks.FILE_COLUMN).alias("file_name"))
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count(F.when(F.element_at(fields, 5) == interpolate.IMPUTED, 1)).alias("n_imputed")))
    return (names.join(counts, "file_name", "left")
            .select("source_sample", "file_name", F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"),
                    F.coalesce(F.col("n_imputed"), F.lit(0)).alias("n_imputed")))


def export_sample_files(spark: SparkSession, folder: str) -> DataFrame:
    """Fast mode written as one tab-separated file per sample, under the shared folder."""
    return export_files(spark, folder, os.path.join(_job_dir(spark, "export", folder), "files"))


def _finished(spark: SparkSession, ledger: str) -> set[str]:
    if not path_exists(spark, ledger):
        return set()
    return {r[0] for r in spark.read.parquet(ledger).select("source_sample").distinct().collect()}


def run_in_batches(spark: SparkSession, folder: str, out: str, *, batch_size: int = BATCH_SIZE,
                   max_batches: int | None = None, max_distance: int = 1000) -> DataFrame:
    """Runs fast mode over all samples in batches of whole samples; resumable.

    Finished samples are recorded in a ledger beside the output once their batch is
    written, so a run stopped at any point continues with the samples not yet
    finished. A batch that was written but not recorded is simply written again,
    which replaces the same samples. ``max_batches`` stops early (to split a run).
    """
    table = os.path.join(out, "result")
    ledger = os.path.join(out, "finished")
    base = Run(spark, folder)
    samples = base.samples
    done = _finished(spark, ledger)
    todo = [s for s in samples if s not in done]
    batches = [todo[i:i + batch_size] for i in range(0, len(todo), batch_size)]
    for n, batch in enumerate(batches):
        if max_batches is not None and n >= max_batches:
            break
        write_fast_result(base, table, batch, max_distance=max_distance)
        (spark.createDataFrame([(s,) for s in batch], "source_sample string")
         .withColumn("finished_at", F.current_timestamp())
         .write.mode("append").parquet(ledger))
    return sinks.read_result_table(spark, table)


def batched_resumable_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fast mode over every sample in batches of at most ten, resuming where a stop left it."""
    return run_in_batches(spark, folder, _job_dir(spark, "batched", folder))


def refresh(spark: SparkSession, folder: str, table: str, since) -> DataFrame:
    """Recomputes only the samples delivered after ``since`` and merges them into ``table``.

    ``table`` holds fast-mode rows per sample (as written by the sinks); the
    samples with a later delivery are recomputed from their latest delivery and
    replace their partitions; every other sample is left untouched.
    """
    base = Run(spark, folder)
    calls = base.tables.meth_calls()
    fresh = (calls.where(is_bed_file("file_name") & (F.col("loaded_at") > F.lit(since).cast("timestamp")))
             .select(sample_of_file("file_name").alias("source_sample")).distinct())
    changed = sorted(r[0] for r in fresh.collect())
    if changed:
        write_fast_result(base, table, changed)
    return sinks.read_result_table(spark, table)


def build_table(spark: SparkSession, folder: str, table: str, until=None) -> None:
    """Writes the fast-mode table of the folder as it was at ``until`` (all deliveries by default)."""
    base = Run(spark, folder)
    names = C.sample_names(C.calls_for_imputation(base.tables.meth_calls(), until))
    if names:
        write_fast_result(base, table, names, until)


def middle_delivery_time(spark: SparkSession, folder: str):
    """The time halfway between the first and the last delivery."""
    r = (Run(spark, folder).tables.meth_calls()
         .agg(F.min("loaded_at").alias("a"), F.max("loaded_at").alias("b")).collect()[0])
    return r["a"] + (r["b"] - r["a"]) / 2


def incremental_refresh(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """Builds the table as of ``since`` (default: halfway through the deliveries), then refreshes it."""
    since = since if since is not None else middle_delivery_time(spark, folder)
    work = _job_dir(spark, "incremental", folder)
    table = os.path.join(work, f"table-{since:%Y%m%dT%H%M%S}")
    build_table(spark, folder, table, until=since)
    return refresh(spark, folder, table, since)
