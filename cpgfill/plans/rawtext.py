"""Raw call files: typed calls from text lines, and the quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cpgfill.operators import textparse
from cpgfill.sources import Tables


def bed_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed per-strand calls from the raw lines, each file's first line skipped."""
    return textparse.parse_lines(Tables(spark, folder).bed_lines())


def bed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that cannot be parsed, with the reason."""
    return textparse.quarantine_lines(Tables(spark, folder).bed_lines())


def write_parsed(lines: DataFrame, parsed_path: str, quarantine_path: str) -> None:
    """Writes the parsed calls and the quarantine as Parquet tables, replacing earlier ones."""
    textparse.parse_lines(lines).write.mode("overwrite").parquet(parsed_path)
    textparse.quarantine_lines(lines).write.mode("overwrite").parquet(quarantine_path)
