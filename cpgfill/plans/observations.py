"""Reports over the merged sites of every sample, before alignment to the site list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.functions.columns import SEX_CHROMOSOMES
from cpgfill.operators import calls as C
from cpgfill.operators import coverage as V
from cpgfill.operators import strands as ST
from cpgfill.plans.context import Run


def collapse_strands(spark: SparkSession, folder: str) -> DataFrame:
    """Merged sites: both strands of each CpG site as one site."""
    return Run(spark, folder).merged_sites.select(*ST.SITE_COLUMNS)


def observed_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Merged sites with the sample's coverage cap and each site's excess over it."""
    return Run(spark, folder).observed


def unmerged_observations(latest: DataFrame) -> DataFrame:
    """Every current call as its own site, with the sample's cap over its non-null coverages."""
    sites = ST.unmerged_calls(latest)
    caps = V.coverage_caps(sites)
    return (V.with_cap(sites, caps)
            .select("source_sample", "chr", "start", "strand", "avg",
                    F.col("source_sample").alias("sample"), "total_coverage", "cap", "over"))


def unmerged_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Sites without strand merging: each call at its own position, with the sample's cap."""
    return unmerged_observations(C.latest_calls(Run(spark, folder).tables.meth_calls()))


def coverage_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, the coverage at and above which merged sites are unreliable."""
    return V.coverage_cap_report(Run(spark, folder).merged_sites)


def coverage_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of merged-site coverage per sample, with cumulative counts."""
    return V.coverage_histogram(Run(spark, folder).merged_sites)


def approx_coverage_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample cap from an approximate quantile, for very large samples."""
    return V.approx_coverage_caps(Run(spark, folder).merged_sites)


def single_strand_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and chromosome, merged sites seen on both strands or on one."""
    return ST.single_strand_sites(Run(spark, folder).merged_sites)


def strand_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, agreement of the two strands of a site."""
    run = Run(spark, folder)
    return ST.strand_concordance(run.sample_calls, run.call_parts)


def coverage_depth_by_chromosome(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and chromosome, depth of merged sites and how many reach the cap."""
    return V.coverage_depth_by_chromosome(Run(spark, folder).observed)


def approx_distinct_observed_sites(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per chromosome, an approximate count of distinct sites seen by at least one sample.

    A HyperLogLog sketch per chromosome merges across samples and partitions, so
    a site seen by many samples counts once without a distinct over all sites.
    """
    return (Run(spark, folder).merged_sites.groupBy("chr")
            .agg(F.approx_count_distinct("start", rsd).alias("approx_sites")))


def off_list_observations(spark: SparkSession, folder: str, min_coverage: int = 10) -> DataFrame:
    """Merged sites that alignment discards, by sample, chromosome and cause."""
    run = Run(spark, folder)
    listed = run.tables.cpg_sites().select("chr", "start").distinct().withColumn("_listed", F.lit(True))
    excluded = run.tables.excluded_or_empty().select("chr", "start").distinct().withColumn("_excl", F.lit(True))
    flagged = (run.merged_sites.join(listed, ["chr", "start"], "left")
               .join(excluded, ["chr", "start"], "left"))
    reason = (F.when(F.col("_listed").isNull(), F.lit("not_listed"))
              .when(F.col("chr").isin(*SEX_CHROMOSOMES), F.lit("x_or_y"))
              .when(F.col("_excl").isNotNull(), F.lit("excluded")))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("source_sample", "chr", "reason").agg(
                F.count(F.lit(1)).alias("n_sites"),
                F.count(F.when(F.col("avg").isNotNull() & (F.col("total_coverage") >= min_coverage), 1))
                .alias("n_anchor_like")))
