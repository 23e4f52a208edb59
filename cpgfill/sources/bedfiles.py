"""Reading a folder of BED-methyl call files, one file per sample.

Files are read as text and parsed like any other raw call lines (see ``operators/textparse.py``), so exactly the
first line of every file is skipped, also when it is empty: a ``track`` line or a column header, or data that is
then lost. Only names ending in the literal suffix ``.bed`` are read, optionally only those matching one of several
patterns. The sample is the file name without ``.bed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.functions import sample_of_file
from cpgfill.operators import textparse
from cpgfill.plans.context import NoSampleFiles


def _file_name(path_col) -> F.Column:
    # File paths arrive URL-encoded; a literal '+' is protected before decoding.
    base = F.regexp_extract(path_col, r"([^/]*)$", 1)
    return F.url_decode(F.regexp_replace(base, r"\+", "%2B"))


def bed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the folder's call files: ``file_name``, ``line_no`` and ``line``.

    Numbers increase within a file but have gaps. Spark may read a file in several parts, so a line's number is the byte
    at which its part begins plus its place among the lines that its task reads. A task never reads more lines
    than a part has bytes, which keeps the first line's number the smallest.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lines = spark.read.option("pathGlobFilter", "*.bed").option("lineSep", "\n").text(folder)
    return lines.select(_file_name(F.col("_metadata.file_path")).alias("file_name"),
                        (F.col("_metadata.file_block_start") + place).alias("line_no"), F.col("value").alias("line"))


def read_bed_folder(spark: SparkSession, folder: str, names: str | None = None) -> tuple[DataFrame, list[str], DataFrame]:
    """Reads the call files of a folder.

    Returns (calls, samples, quarantine): per-strand calls with ``source_sample`` and
    the chromosome normalised, the samples of every chosen file (also those with
    only a header), and the lines that did not parse. Raises
    :class:`NoSampleFiles` when no file is chosen.
    """
    raw = bed_lines(spark, folder)
    files = raw.inputFiles()
    chosen = spark.createDataFrame([(f,) for f in files], "path string").withColumn(
        "file_name", _file_name(F.col("path")))
    chosen = chosen.where(F.col("file_name").endswith(".bed"))
    if names:
        cond = F.lit(False)
        for p in [p for p in names.split(",") if p]:
            cond = cond | F.col("file_name").rlike(p)
        chosen = chosen.where(cond)
    picked = [(r.path, r.file_name) for r in chosen.collect()]
    if not picked:
        raise NoSampleFiles(f"no call file in {folder} matches {names!r}" if names else f"no '.bed' file in {folder}")
    samples = sorted({f[: -len(".bed")] for _, f in picked})
    chosen_names = sorted({f for _, f in picked})
    rows = raw.where(F.col("file_name").isin(chosen_names))
    quarantine = textparse.quarantine_lines(rows).select(sample_of_file("file_name").alias("source_sample"), "line", "reason")
    return textparse.parse_lines(rows).drop("line_no"), samples, quarantine
