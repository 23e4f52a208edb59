"""Declared schemas of every table the jobs read or write.

Reading with a declared schema keeps a job from guessing types from the data and
fails early when a delivery changes shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

CALLS = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("chr", T.StringType(), False),
        T.StructField("start", T.LongType(), False),
        T.StructField("end", T.LongType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("strand", T.StringType()),
        T.StructField("thick_start", T.LongType()),
        T.StructField("thick_end", T.LongType()),
        T.StructField("item_rgb", T.StringType()),
        T.StructField("coverage", T.LongType()),
        T.StructField("percent_methylated", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

BED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType(), False),
        T.StructField("chr", T.StringType(), False),
        T.StructField("start", T.LongType(), False),
        T.StructField("end", T.LongType(), False),
    ]
)

EXCLUDED = T.StructType(
    [
        T.StructField("chr", T.StringType(), False),
        T.StructField("start", T.LongType(), False),
        T.StructField("reason", T.StringType()),
    ]
)

INPUT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
    ]
)

# Per-strand calls of one sample as the gap filling consumes them.
SAMPLE_CALLS = T.StructType(
    [
        T.StructField("source_sample", T.StringType(), False),
        T.StructField("chr", T.StringType(), False),
        T.StructField("start", T.LongType(), False),
        T.StructField("end", T.LongType(), False),
        T.StructField("strand", T.StringType()),
        T.StructField("coverage", T.LongType()),
        T.StructField("percent_methylated", T.DoubleType()),
    ]
)

RESULT_COLUMNS = ["chr", "start", "end", "strand", "sample", "methylation", "total_coverage"]

RESULT = T.StructType(
    [
        T.StructField("source_sample", T.StringType(), False),
        T.StructField("chr", T.StringType(), False),
        T.StructField("start", T.LongType(), False),
        T.StructField("end", T.LongType(), False),
        T.StructField("strand", T.StringType()),
        T.StructField("sample", T.StringType()),
        T.StructField("methylation", T.DoubleType()),
        T.StructField("total_coverage", T.LongType()),
    ]
)

# Annotated regions of the genome; regions may overlap, nest and repeat.
REGIONS = T.StructType(
    [
        T.StructField("region_id", T.LongType(), False),
        T.StructField("chr", T.StringType(), False),
        T.StructField("start", T.LongType(), False),
        T.StructField("end", T.LongType(), False),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

# Sequence text of a genome assembly, one row per line.
ASSEMBLY_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
