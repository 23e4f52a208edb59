"""Parsing raw BED-methyl text lines into typed per-strand calls.

Each file's first line (its smallest line number) is skipped whatever it holds: a
``track`` line, a column header, or data that is lost. Every other line loses one
trailing carriage return and is split on tabs; it is good when it has at least 11
fields, fields 2, 3 and 10 are all digits and fit a long, and field 11 is a decimal number. Bad
lines go to a quarantine with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpgfill.functions import normalise_chr, sample_of_file

MIN_FIELDS = 11
DIGITS = r"^[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

PARSED_COLUMNS = ["source_sample", "line_no", "chr", "start", "end", "strand", "coverage", "percent_methylated"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def first_lines(lines: DataFrame) -> DataFrame:
    """Line number of each file's first line; one row per file."""
    return lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))


def body_lines(lines: DataFrame) -> DataFrame:
    """All lines but each file's first. The per-file table is broadcast: one row per file."""
    return lines.join(F.broadcast(first_lines(lines)), ["file_name", "line_no"], "left_anti")


def _field(i: int) -> Column:
    return F.element_at(F.col("_f"), i)


def judged(lines: DataFrame) -> DataFrame:
    """Adds ``_f`` (the tab fields) and ``reason`` (null for a good line)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    df = lines.withColumn("_text", text).withColumn("_f", F.split(F.col("_text"), "\t", -1))
    numbers_ok = (_field(2).rlike(DIGITS) & _field(3).rlike(DIGITS) & _field(10).rlike(DIGITS)
                  & _field(11).rlike(DECIMAL))
    for i in (2, 3, 10):  # digits that do not fit a long are no number either
        numbers_ok = numbers_ok & _field(i).try_cast("long").isNotNull()
    reason = (F.when(F.length("_text") == 0, F.lit("empty"))
              .when(F.col("_text").startswith("#"), F.lit("comment"))
              .when(F.size("_f") < MIN_FIELDS, F.lit("too_few_fields"))
              .when(~numbers_ok, F.lit("bad_number")))
    return df.withColumn("reason", reason)


def typed_calls(good: DataFrame) -> DataFrame:
    """Adds the columns of a call to judged good lines."""
    return good.withColumns({
        "source_sample": sample_of_file("file_name"),
        "chr": normalise_chr(_field(1)),
        "start": _field(2).try_cast("long"),
        "end": _field(3).try_cast("long"),
        "strand": _field(6),
        "coverage": _field(10).try_cast("long"),
        "percent_methylated": _field(11).try_cast("double")})


def parse_lines(lines: DataFrame) -> DataFrame:
    """Good lines as typed calls, one row per line."""
    return typed_calls(judged(body_lines(lines)).where(F.col("reason").isNull())).select(*PARSED_COLUMNS)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines other than each file's first that cannot be parsed, with the reason."""
    bad = judged(body_lines(lines)).where(F.col("reason").isNotNull())
    return bad.select(*QUARANTINE_COLUMNS)


def calls_from_lines(lines: DataFrame) -> DataFrame:
    """Per-strand calls of the parsed lines, lines equal in all parsed columns once."""
    cols = ["source_sample", "chr", "start", "end", "strand", "coverage", "percent_methylated"]
    return parse_lines(lines).select(*cols).dropDuplicates(cols)
