"""Typed access to the tables of one data folder.

A data folder holds one Parquet dataset per table (``meth_calls.parquet``,
``cpg_sites.parquet`` and so on). Every table is read with its declared schema, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill import schemas


@dataclass(frozen=True)
class Tables:
    """The input tables of one data folder."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(os.path.join(self.folder, f"{name}.parquet"))

    def meth_calls(self) -> DataFrame:
        return self._read("meth_calls", schemas.CALLS)

    def bed_lines(self) -> DataFrame:
        return self._read("bed_lines", schemas.BED_LINES)

    def cpg_sites(self) -> DataFrame:
        return self._read("cpg_sites", schemas.SITES)

    def excluded_sites(self) -> DataFrame | None:
        """The exclusion list, or None when the folder has none (nothing is then excluded)."""
        from cpgfill.session import path_exists
        if not path_exists(self.spark, os.path.join(self.folder, "excluded_sites.parquet")):
            return None
        return self._read("excluded_sites", schemas.EXCLUDED)

    def excluded_or_empty(self) -> DataFrame:
        """The exclusion list, or an empty one with its declared schema."""
        found = self.excluded_sites()
        return found if found is not None else self.spark.createDataFrame([], schemas.EXCLUDED)

    def site_files_version(self) -> str:
        """A digest of path, size and time of the files holding the site and exclusion lists."""
        lists = [t.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
                 for t in (self.cpg_sites(), self.excluded_sites()) if t is not None]
        files = lists[0].union(lists[-1]).distinct()
        digest = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("x")).first()
        return f"{digest.n}-{digest.x}"

    def genome_regions(self) -> DataFrame:
        return self._read("genome_regions", schemas.REGIONS)

    def assembly_lines(self) -> DataFrame:
        return self._read("assembly_lines", schemas.ASSEMBLY_LINES)

    def input_files(self) -> DataFrame:
        return self._read("input_files", schemas.INPUT_FILES)


def read_site_list(spark: SparkSession, path: str) -> DataFrame:
    """A site list from any Parquet file: ``chr`` cast to string, positions to long."""
    df = spark.read.parquet(path)
    cols = [F.col("chr").cast("string").alias("chr"), F.col("start").cast("long").alias("start"),
            F.col("end").cast("long").alias("end")]
    if "site_id" in df.columns:
        cols.insert(0, F.col("site_id").cast("long").alias("site_id"))
    else:
        cols.insert(0, F.monotonically_increasing_id().alias("site_id"))
    return df.select(*cols)


def read_exclusion_list(spark: SparkSession, path: str) -> DataFrame:
    """An exclusion list from any Parquet file, keeping ``chr`` and ``start``."""
    df = spark.read.parquet(path)
    reason = F.col("reason").cast("string") if "reason" in df.columns else F.lit(None).cast("string")
    return df.select(F.col("chr").cast("string").alias("chr"), F.col("start").cast("long").alias("start"),
                     reason.alias("reason"))
