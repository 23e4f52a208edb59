"""Small input folders built by the tests themselves.

All rows here are made up for the tests: sample names, positions, coverages and
percentages are chosen to reach each boundary of the gap filling.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import SparkSession

from cpgfill import schemas

LANDED = datetime.datetime(2026, 5, 1, 12, 0, 0)


def call_row(file_name, chr_, start, strand, coverage, percent, loaded_at=LANDED):
    return (file_name, chr_, start, start + 1, ".", min(coverage or 0, 1000), strand, start, start + 1,
            "0,0,0", coverage, percent, loaded_at)


def write_folder(spark: SparkSession, folder: str, *, calls=(), sites=(), excluded=(), files=(), lines=()):
    """Writes the given rows as the five input tables of a data folder."""
    tables = {
        "meth_calls": (list(calls), schemas.CALLS),
        "cpg_sites": (list(sites), schemas.SITES),
        "excluded_sites": (list(excluded), schemas.EXCLUDED),
        "input_files": (list(files), schemas.INPUT_FILES),
        "bed_lines": (list(lines), schemas.BED_LINES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


# The golden sample "t": each entry is (chr as spelled in the calls, start, plus call, minus call);
# a call is (coverage, percent) or None.
GOLDEN_SITES = [
    ("chr1", 50, None, None),
    ("chr1", 100, (10, 80.0), (30, 40.0)),
    ("chr1", 110, None, None),
    ("chr1", 120, (3, 0.0), (2, 50.0)),
    ("chr1", 130, (20, 90.0), None),
    ("chr1", 140, None, (12, 25.0)),
    ("chr1", 150, (0, 0.0), (0, 0.0)),
    ("chr1", 160, (300, 10.0), (200, 20.0)),
    ("chr1", 170, (10, 0.0), (10, 0.0)),
    ("chr1", 200, (5, 100.0), (5, 100.0)),
    ("chr1", 900, (10, 5.0), (10, 5.0)),
    ("chr1", 1200, None, None),
    ("chr1", 2200, (10, 20.0), (10, 20.0)),
    ("chr1", 3201, None, None),
    ("chr1", 3300, (8, 0.0), (8, 0.0)),
    ("Chr2", 100, (6, 50.0), (6, 70.0)),
    ("Chr2", 200, None, None),
    ("chrX", 100, (10, 10.0), (10, 10.0)),
]


def golden_folder(spark: SparkSession, folder: str) -> str:
    calls, sites = [], []
    site_id = 0
    for chr_, start, plus, minus in GOLDEN_SITES:
        plain = chr_[3:]
        if not (plain == "1" and start == 900):
            site_id += 1
            sites.append((site_id, plain, start, start + 2))
        if plus:
            calls.append(call_row("t.bed", chr_, start, "+", *plus))
        if minus:
            calls.append(call_row("t.bed", chr_, start + 1, "-", *minus))
    files = [("/lab/incoming/2026-05/t.bed", "t.bed", LANDED)]
    return write_folder(spark, folder, calls=calls, sites=sites, excluded=[("1", 170, "snp")], files=files)


# Expected fast-mode rows at default parameters: (chr, start, strand, sample, methylation, total_coverage).
GOLDEN_FAST = [
    ("1", 100, "+/-", "t", 50.0, 40),
    ("1", 110, None, "imputed", 55.0, None),
    ("1", 120, "+/-", "imputed", 60.0, 5),
    ("1", 130, "+", "imputed", 65.0, 20),
    ("1", 140, "-", "imputed", 70.0, 12),
    ("1", 150, None, "imputed", 75.0, None),
    ("1", 160, "+/-", "imputed", 80.0, 500),
    ("1", 200, "+/-", "t", 100.0, 10),
    ("1", 1200, None, "imputed", 60.0, None),
    ("1", 2200, "+/-", "t", 20.0, 20),
    ("1", 3300, "+/-", "t", 0.0, 16),
    ("2", 100, "+/-", "t", 60.0, 12),
]

# Expected machine-learning prediction rows (start, b_dist, f_dist, b_meth, f_meth), all on chromosome 1.
GOLDEN_PREDICTION = [
    (110, 10, 10, 50.0, 20.0),
    (120, 0, 0, 20.0, 20.0),
    (130, 10, 30, 20.0, 14.0),
    (140, 20, 20, 20.0, 14.0),
    (150, 30, 10, 20.0, 14.0),
    (160, 0, 0, 14.0, 14.0),
    (1200, 1000, 1000, 100.0, 20.0),
]
