"""The text stream parses each line once and holds back only each file's first one. The lines are made up."""

from __future__ import annotations

import os

from cpgfill import schemas
from cpgfill.operators import textparse
from cpgfill.streaming.deliveries import run_raw_parse


def _line(start: int) -> str:
    return "\t".join(["chr1", str(start), str(start + 1), ".", "0", "+", "0", "0", "0", "7", "50.5"])


def test_first_lines_that_arrive_late(spark, scratch):
    landing, checkpoint, table = (os.path.join(scratch, name) for name in ("landing", "checkpoint", "table"))
    batches = [
        [("a.bed", 5, _line(5)), ("a.bed", 7, _line(7)), ("b.bed", 1, "header")],
        [("a.bed", 3, "# a comment"), ("a.bed", 9, "bad")],
        [("a.bed", 4, _line(4)), ("b.bed", 2, _line(2)), ("a.bed", 3, "# a comment")],
        [("a.bed", 1, _line(1)), ("c.bed", 1, _line(1))],
    ]
    # What is written after each batch: never the first line so far, every other line exactly once.
    written = [[("a.bed", 7)], [("a.bed", 5), ("a.bed", 9)], [("a.bed", 4), ("b.bed", 2)], [("a.bed", 3)]]
    for i, (rows, lines) in enumerate(zip(batches, written, strict=True)):
        spark.createDataFrame(rows, schemas.BED_LINES).coalesce(1).write.mode("append").parquet(landing)
        parsed, quarantine = run_raw_parse(spark, landing, checkpoint, table, files_per_batch=10)
        new = spark.read.parquet(os.path.join(table, "judged")).where(f"batch = {i}")
        assert sorted((r.file_name, r.line_no) for r in new.collect()) == sorted(lines)
        every = spark.createDataFrame([row for part in batches[: i + 1] for row in part], schemas.BED_LINES).distinct()
        assert sorted(parsed.collect()) == sorted(textparse.parse_lines(every).collect())
        assert sorted(quarantine.collect()) == sorted(textparse.quarantine_lines(every).collect())
