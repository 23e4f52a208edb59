"""Streaming jobs over delivered call files.

All three read a landing folder as a file stream and keep their progress in a
checkpoint folder, so a stopped stream restarts where it left off: no file is
read twice and none is skipped. Sinks are written per micro-batch in a way that a
replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill import schemas
from cpgfill.functions import is_bed_file, normalise_chr, sample_of_file
from cpgfill.operators import calls as C
from cpgfill.operators import interpolate, textparse
from cpgfill.plans.context import Run
from cpgfill.session import path_exists
from cpgfill.sources import sinks

QC_COLUMNS = ["file_name", "loaded_at", "n_rows", "n_flagged", "n_plus", "n_minus", "n_zero_coverage"]


def _calls_stream(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schemas.CALLS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def delivery_counts(calls: DataFrame) -> DataFrame:
    """Quality counts per delivery; works on a batch or a streaming DataFrame alike."""
    return calls.groupBy("file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(C.is_flagged(), 1)).alias("n_flagged"),
        F.count(F.when(F.col("strand") == "+", 1)).alias("n_plus"),
        F.count(F.when(F.col("strand") == "-", 1)).alias("n_minus"),
        F.count(F.when(F.col("coverage") == 0, 1)).alias("n_zero_coverage"))


def run_delivery_qc(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Streams the landing folder into per-delivery quality counts; returns the counts so far.

    The counts are a stateful streaming aggregation; its state lives in the
    checkpoint, so rows of one delivery that arrive in several batches, or late, add
    up, and a restart does not count a file twice. Each batch replaces the sink
    with the complete current counts.
    """
    counts = delivery_counts(_calls_stream(spark, landing, files_per_batch))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(sink)

    (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
     .foreachBatch(publish).trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(sink).select(*QC_COLUMNS)


def _without_first_lines(batch: DataFrame, batch_id: int, first_lines: str) -> DataFrame:
    """The lines that can be parsed now: those of ``batch`` but each file's first one so far, which is held back.

    A line held back before is among them if ``batch`` has an earlier one of its file. ``first_lines`` is a table of each batch's first
    line per file. The smallest of these is the line held back, so a replayed batch finds the state that it found before.
    """
    spark = batch.sparkSession
    smallest = F.min(F.struct("line_no", "line")).alias("_first")
    (batch.groupBy("file_name").agg(smallest).select("file_name", "_first.*")
     .write.mode("overwrite").parquet(os.path.join(first_lines, f"batch={batch_id}")))
    known = spark.read.schema(schemas.BED_LINES).option("basePath", first_lines).parquet(first_lines).where(F.col("batch") <= batch_id)
    files = known.groupBy("file_name").agg(
        F.max("batch").alias("_latest"), F.min("line_no").alias("_first"),
        F.min(F.when(F.col("batch") < batch_id, F.struct("line_no", "line"))).alias("_held")).where(F.col("_latest") == batch_id)
    arrived = batch.join(F.broadcast(files.select("file_name", "_first")), "file_name").where(F.col("line_no") > F.col("_first"))
    released = files.where(F.col("_held.line_no") > F.col("_first")).select("file_name", "_held.*")
    return arrived.select(*released.columns).unionByName(released)


def run_raw_parse(spark: SparkSession, landing: str, checkpoint: str, table: str,
                  files_per_batch: int = 1, quarantine_out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Streams raw lines into a table of calls and bad lines; returns (parsed calls, quarantine).

    Each line is parsed once, in the batch in which it arrives. Only a file's first line, its smallest line number, must be in neither
    output, and a batch cannot know whether an earlier one is still to come. So the first line so far
    waits, and is parsed once an earlier one has arrived. Each batch writes its own partition of the
    table, replaced if the batch is replayed.
    """
    judged, first_lines = os.path.join(table, "judged"), os.path.join(table, "first_lines")
    lines = (spark.readStream.schema(schemas.BED_LINES).option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing))

    def store(df: DataFrame, batch_id: int) -> None:
        rows = textparse.typed_calls(textparse.judged(_without_first_lines(df, batch_id, first_lines)))
        good = F.col("reason").isNull()
        fields = [c for c in textparse.PARSED_COLUMNS if c != "line_no"]
        (rows.select("file_name", "line_no", "reason", F.when(~good, F.col("line")).alias("line"), *[F.when(good, F.col(c)).alias(c) for c in fields])
         .write.mode("overwrite").parquet(os.path.join(judged, f"batch={batch_id}")))

    (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
     .trigger(availableNow=True).start().awaitTermination())
    received = spark.read.parquet(judged).dropDuplicates(["file_name", "line_no"])
    parsed = received.where(F.col("reason").isNull()).select(*textparse.PARSED_COLUMNS)
    quarantine = received.where(F.col("reason").isNotNull()).select(*textparse.QUARANTINE_COLUMNS)
    if quarantine_out is not None:
        quarantine.write.mode("overwrite").parquet(quarantine_out)
    return parsed, quarantine


def _applied(spark: SparkSession, ledger: str) -> dict[str, object]:
    if not path_exists(spark, ledger):
        return {}
    rows = spark.read.parquet(ledger).groupBy("source_sample").agg(F.max("loaded_at").alias("t")).collect()
    return {r[0]: r[1] for r in rows}


def apply_deliveries(spark: SparkSession, batch: DataFrame, folder: str, out: str, ledger: str,
                     max_distance: int = 1000, base: Run | None = None) -> list[str]:
    """Recomputes fast mode for the samples whose delivery in ``batch`` is newer than the one applied.

    Returns the samples rewritten. The output is replaced per sample; the ledger of
    applied deliveries is appended after the write, so a replayed batch rewrites the
    same samples with the same rows.
    """
    bed = batch.where(is_bed_file("file_name"))
    newest = bed.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at")).collect()
    applied = _applied(spark, ledger)
    take = []
    for r in newest:
        sample = r["file_name"][: -len(".bed")]
        if sample not in applied or r["loaded_at"] > applied[sample]:
            take.append((r["file_name"], r["loaded_at"], sample))
    if not take:
        return []
    chosen = spark.createDataFrame([(f, t) for f, t, _ in take], "file_name string, loaded_at timestamp")
    rows = bed.join(F.broadcast(chosen), ["file_name", "loaded_at"], "left_semi").select(
        sample_of_file("file_name").alias("source_sample"), normalise_chr("chr").alias("chr"),
        "start", "end", "strand", "coverage", "percent_methylated")
    samples = sorted(s for _, _, s in take)
    run = (base or Run(spark, folder)).for_samples(rows, samples)
    try:
        sinks.write_result_table(interpolate.fast_impute(run.gaps_fast, max_distance), out, samples)
    finally:
        run.release()
    (spark.createDataFrame([(s, t) for _, t, s in take], "source_sample string, loaded_at timestamp")
     .write.mode("append").parquet(ledger))
    return samples


def run_delivery_stream(spark: SparkSession, landing: str, folder: str, work: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Keeps fast-mode results current while deliveries land; returns the result table.

    ``folder`` holds the site list and exclusion list. Each micro-batch applies its
    deliveries through :func:`apply_deliveries`; the stream checkpoint records which
    files were consumed, so a restart loses no delivery and applies none twice.
    """
    out = os.path.join(work, "result")
    ledger = os.path.join(work, "applied")
    base = Run(spark, folder)

    def handle(df: DataFrame, batch_id: int) -> None:
        apply_deliveries(spark, df, folder, out, ledger, base=base)

    (_calls_stream(spark, landing, files_per_batch).writeStream
     .option("checkpointLocation", os.path.join(work, "checkpoint"))
     .foreachBatch(handle).trigger(availableNow=True).start().awaitTermination())
    return sinks.read_result_table(spark, out)
