"""Reports across samples of a cohort: tumour against normal, and sites deep in many samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.operators import align
from cpgfill.plans.context import Run

# Sample names of the form <donor>_<tissue>_<T|N> (underscores or spaces).
SAMPLE_PATTERN = r"^([^_ ]+)[_ ](.+)[_ ]([TN])$"
SHIFT = 20.0


def tumour_normal_differences(spark: SparkSession, folder: str, shift: float = SHIFT) -> DataFrame:
    """Per donor and tissue with both a tumour and a normal sample: how methylation differs.

    Only sites where both are anchors count. Each site is one group of the donor's
    anchors, aggregated in place (the anchors are partitioned by chromosome and
    bucket), so no pair of rows is ever formed. ``n_hyper`` / ``n_hypo`` count sites
    where the tumour is at least ``shift`` points above / below the normal; with
    several samples of one kind, their mean is used.
    """
    anchors = Run(spark, folder, samples_per_group=None).anchors
    named = (anchors.withColumn("donor", F.regexp_extract("source_sample", SAMPLE_PATTERN, 1))
             .withColumn("tissue", F.regexp_extract("source_sample", SAMPLE_PATTERN, 2))
             .withColumn("kind", F.regexp_extract("source_sample", SAMPLE_PATTERN, 3))
             .where(F.col("kind") != ""))
    per_site = named.groupBy("donor", "tissue", "chr", align.BUCKET, "start").agg(
        F.avg(F.when(F.col("kind") == "T", F.col("avg"))).alias("t"),
        F.avg(F.when(F.col("kind") == "N", F.col("avg"))).alias("n"))
    d = F.col("t") - F.col("n")
    return (per_site.where(F.col("t").isNotNull() & F.col("n").isNotNull())
            .groupBy("donor", "tissue").agg(
                F.count(F.lit(1)).alias("n_shared"), F.avg(d).alias("mean_diff"),
                F.avg(F.abs(d)).alias("mean_abs_diff"),
                F.count(F.when(d >= shift, 1)).alias("n_hyper"),
                F.count(F.when(d <= -shift, 1)).alias("n_hypo")))


def coverage_outlier_sites(spark: SparkSession, folder: str, min_samples: int = 2) -> DataFrame:
    """Usable sites at or over the coverage cap in at least ``min_samples`` samples.

    Deep coverage in several samples at one site points at collapsed repeats, which
    belong on the exclusion list. Aggregated per site in place, without a shuffle of
    the observations.
    """
    listed = Run(spark, folder, samples_per_group=None).listed_observations
    per_site = listed.groupBy("chr", align.BUCKET, "start").agg(
        F.count(F.lit(1)).alias("n_observed"),
        F.count(F.when(F.col("over") >= 0, 1)).alias("n_at_or_over_cap"),
        F.max(F.try_divide(F.col("total_coverage"), F.col("cap"))).alias("max_depth_ratio"))
    return (per_site.where(F.col("n_at_or_over_cap") >= min_samples)
            .select("chr", "start", "n_observed", "n_at_or_over_cap", "max_depth_ratio"))


def tissue_methylation_profile(spark: SparkSession, folder: str, max_distance: int = 1000) -> DataFrame:
    """Per usable site and tissue: mean final methylation across the tissue's samples, and
    the site's spread between its most and least methylated tissue.

    Final values are those of fast mode (measured or filled). The tissue comes from
    sample names of the form <donor>_<tissue>_<T|N>; other samples are left out. The
    grid stays in its (chromosome, bucket) partitions: per-tissue means are an
    aggregate and the spread a window over a site's tissues, neither needing a shuffle
    of the grid.
    """
    from pyspark.sql import Window

    from cpgfill.operators import interpolate
    run = Run(spark, folder, samples_per_group=None)
    gaps = run.gaps(keep=(align.BUCKET,))
    value = F.when(interpolate.within_reach(max_distance),
                   F.when(F.col("avg").isNotNull(), F.col("avg")).otherwise(interpolate.interpolated()))
    cells = (gaps.withColumn("tissue", F.regexp_extract("source_sample", SAMPLE_PATTERN, 2))
             .where(F.col("tissue") != "").withColumn("_v", value).where(F.col("_v").isNotNull()))
    per_tissue = cells.groupBy("chr", align.BUCKET, "start", "tissue").agg(
        F.count(F.lit(1)).alias("n_samples"), F.avg("_v").alias("mean_methylation"))
    site = Window.partitionBy("chr", align.BUCKET, "start")
    spread = F.max("mean_methylation").over(site) - F.min("mean_methylation").over(site)
    return per_tissue.select("chr", "start", "tissue", "n_samples", "mean_methylation",
                             spread.alias("tissue_spread"))
