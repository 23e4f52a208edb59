"""Scalar column expressions. All are built-in Spark functions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BED_SUFFIX = ".bed"

# Chromosomes dropped from the site list before alignment.
SEX_CHROMOSOMES = ("X", "Y")

# Genomic width of one window bucket. Neighbour searches run per (sample, chromosome,
# bucket) and pass the last and first anchor of each bucket across its edges, so no
# task ever has to hold a whole chromosome.
DEFAULT_BUCKET_WIDTH = 100_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_chr(c) -> Column:
    """Remove the first case-insensitive ``chr`` from a chromosome name.

    ``chr1``, ``Chr1`` and ``CHR1`` become ``1``, ``chrM`` becomes ``M``; a name
    without ``chr`` (``MT``, ``UN0003.1``) is unchanged.
    """
    return F.regexp_replace(_col(c), r"(?is)^(.*?)chr", "$1")


def is_bed_file(c) -> Column:
    """True when a file name ends in the literal, case-sensitive suffix ``.bed``."""
    return _col(c).endswith(BED_SUFFIX)


def sample_of_file(c) -> Column:
    """The sample a call file holds: its name without the final ``.bed``, byte for byte."""
    name = _col(c)
    stem = name.substr(F.lit(1), F.length(name) - F.lit(len(BED_SUFFIX)))
    return F.when(is_bed_file(name), stem).otherwise(name)


def files_of_samples(samples: list[str]) -> list[str]:
    """The names of the call files of some samples; the inverse of :func:`sample_of_file`."""
    return [sample + BED_SUFFIX for sample in samples]


def bucket_of(pos, width: int) -> Column:
    """Index of the ``width``-base window bucket a position falls in."""
    return F.floor(_col(pos) / F.lit(int(width))).cast("long")
