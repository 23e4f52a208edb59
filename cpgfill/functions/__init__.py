"""Column expressions shared by the jobs."""

from cpgfill.functions.columns import (
    bucket_of,
    is_bed_file,
    normalise_chr,
    sample_of_file,
)

__all__ = ["bucket_of", "is_bed_file", "normalise_chr", "sample_of_file"]
