"""Reports over the delivered call rows: what arrived, when, and what cannot be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.functions import is_bed_file, sample_of_file
from cpgfill.operators import calls as C
from cpgfill.plans.context import NoSampleFiles
from cpgfill.sources import Tables


def latest_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Current per-strand calls of every sample file: latest delivery, repeats once."""
    return C.latest_calls(Tables(spark, folder).meth_calls())


def call_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored call rows that break a validation rule, with the rules they break."""
    return C.call_problems(Tables(spark, folder).meth_calls())


def delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    """One line per delivery of each call file."""
    return C.delivery_log(Tables(spark, folder).meth_calls())


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Calls changed, added or removed between the two latest deliveries of a file."""
    return C.redelivery_changes(Tables(spark, folder).meth_calls())


def duplicate_call_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, repeated strand positions in the current delivery."""
    return C.duplicate_call_report(Tables(spark, folder).meth_calls())


def chromosome_spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each sample file spells chromosomes and whether they reach the site list."""
    t = Tables(spark, folder)
    return C.chromosome_spelling_report(t.meth_calls(), t.cpg_sites())


def select_call_files(listing: DataFrame, names: str | None = None) -> DataFrame:
    """Call files of a folder listing: names ending in ``.bed``, optionally matching a pattern.

    ``names`` is a comma-separated list of regular expressions; a file is chosen when
    any of them matches somewhere in its name (the directory is not searched).
    Raises :class:`NoSampleFiles` when nothing is chosen.
    """
    chosen = listing.where(is_bed_file("file_name"))
    if names:
        patterns = [p for p in names.split(",") if p != ""]
        if patterns:
            cond = F.lit(False)
            for p in patterns:
                cond = cond | F.col("file_name").rlike(p)
            chosen = chosen.where(cond)
    chosen = chosen.select("path", "file_name", sample_of_file("file_name").alias("source_sample"))
    if chosen.isEmpty():
        raise NoSampleFiles(f"no call file matches {names!r}" if names else "no '.bed' call file found")
    return chosen


def file_discovery(spark: SparkSession, folder: str, names: str | None = None) -> DataFrame:
    """The call files of the incoming folder listing, optionally filtered by name patterns."""
    return select_call_files(Tables(spark, folder).input_files(), names)


def write_latest_calls(spark: SparkSession, folder: str, out: str) -> None:
    """Writes the current calls of every sample as a Parquet table partitioned by sample."""
    (latest_calls(spark, folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_sample").parquet(out))


def write_call_quarantine(spark: SparkSession, folder: str, out: str) -> None:
    """Writes the call rows that break a validation rule to a quarantine table."""
    call_validation(spark, folder).write.mode("overwrite").parquet(out)


def redelivery_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per file delivered again, agreement of methylation between its two latest deliveries."""
    return C.redelivery_agreement(Tables(spark, folder).meth_calls())
