"""Reports over the site list and the exclusion list."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.operators import islands, listbuild, mappability
from cpgfill.operators import sites as S
from cpgfill.session import shared_dir
from cpgfill.sources import Tables


class SiteListProblems(ValueError):
    """Raised when a site list breaks a rule and must not be used."""


def usable_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Listed sites less chromosomes X and Y and less excluded sites."""
    t = Tables(spark, folder)
    return S.usable_sites(t.cpg_sites(), t.excluded_sites())


def site_list_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Sites of the list that break a rule: repeated, wrong width, prefixed or overlapping."""
    return S.site_list_problems(Tables(spark, folder).cpg_sites())


def require_clean_site_list(sites: DataFrame) -> None:
    """Stops a run when the site list breaks any rule."""
    problems = S.site_list_problems(sites)
    if not problems.isEmpty():
        sample = [r.asDict() for r in problems.limit(5).collect()]
        raise SiteListProblems(f"site list breaks rules, for example {sample}")


def site_list_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per chromosome of the site list: sites, exclusions, usable sites and wide spacing."""
    t = Tables(spark, folder)
    return S.site_list_summary(t.cpg_sites(), t.excluded_or_empty())


def exclusion_list_check(spark: SparkSession, folder: str) -> DataFrame:
    """Exclusion entries that match no listed site, or are listed more than once."""
    t = Tables(spark, folder)
    return S.exclusion_list_check(t.excluded_or_empty(), t.cpg_sites())


def site_list_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The list of all CpG sites of a genome assembly, written as a table for the other jobs.

    ``out`` is a new Parquet folder; without it the list goes to a new one in the shared folder.
    """
    out = out or shared_dir(spark, f"site-list-{uuid.uuid4().hex}", "cpg_sites.parquet")
    sites = listbuild.sites_of_assembly(Tables(spark, folder).assembly_lines())
    sites.select(F.monotonically_increasing_id().alias("site_id"), "chr", "start", "end").write.parquet(out)
    return spark.read.parquet(out).select("chr", "start", "end")


def exclusion_list_build(spark: SparkSession, folder: str, kinds=listbuild.EXCLUDING_KINDS,
                         out: str | None = None) -> DataFrame:
    """The sites touched by regions of the given kinds, written as an exclusion list.

    The table has the first reason as ``reason``, which the other jobs read, beside all ``reasons``.
    """
    out = out or shared_dir(spark, f"exclusion-list-{uuid.uuid4().hex}", "excluded_sites.parquet")
    t = Tables(spark, folder)
    excluded = listbuild.sites_in_regions(t.cpg_sites(), t.genome_regions(), kinds)
    excluded.withColumn("reason", F.col("reasons")[0]).write.parquet(out)
    return spark.read.parquet(out).select("chr", "start", "reasons")


def cpg_island_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The CpG islands of a genome assembly and their shores, written as a table of regions for the region jobs.

    ``out`` is a new Parquet folder; without it the list goes to a new one in the shared folder.
    """
    out = out or shared_dir(spark, f"cpg-islands-{uuid.uuid4().hex}", "genome_regions.parquet")
    found = islands.islands_and_shores(Tables(spark, folder).assembly_lines())
    found.select(F.monotonically_increasing_id().alias("region_id"), "chr", "start", "end", "kind",
                 F.lit(None).cast("string").alias("name")).write.parquet(out)
    return spark.read.parquet(out).select("chr", "start", "end", "kind")


def site_mappability_run(spark: SparkSession, folder: str, read_length: int = 100, least: float = 0.5,
                         out: str | None = None) -> DataFrame:
    """How well bisulfite reads can be placed at each CpG site of an assembly.

    Sites where less than the share ``least`` of the reads is unique, or which no read holds, are written as an exclusion list: to the new
    Parquet folder ``out``, or without it to a new one in the shared folder.
    """
    name = uuid.uuid4().hex
    out = out or shared_dir(spark, f"mappability-{name}", "excluded_sites.parquet")
    every = shared_dir(spark, f"mappability-{name}", "sites.parquet")
    mappability.site_mappability(Tables(spark, folder).assembly_lines(), read_length).write.parquet(every)
    found = spark.read.parquet(every)
    poor = found.where(F.col("mappability").isNull() | (F.col("mappability") < least))
    poor.select("chr", "start", F.lit("low_mappability").alias("reason")).write.parquet(out)
    return found
