"""Methylation of annotated regions, and how it differs between tumour and normal samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.operators import interpolate
from cpgfill.operators import regions as R
from cpgfill.operators.significance import t_test_p, welch, with_q_values
from cpgfill.plans.context import Run

TUMOUR, NORMAL = "_T", "_N"


def region_methylation(run: Run, regions: DataFrame, max_distance: int = 1000) -> DataFrame:
    """Per sample and region that holds a usable site: its sites, how many were measured or filled by
    fast mode, and the mean methylation of these.

    ``regions`` has one row per region_id. The grid of samples and sites is added up where it lies; only sums
    per sample and piece of a chromosome are shuffled.
    """
    regions = R.placed(regions)
    sites = run.kept_sites(R.with_pieces(run.sites_b, regions))
    rows = run.gaps(keep=(R.PIECE,), sites_b=sites).where(F.col(R.PIECE).isNotNull())
    reached, anchor = interpolate.within_reach(max_distance), F.col("avg").isNotNull()
    value = F.when(reached, F.when(anchor, F.col("avg")).otherwise(interpolate.interpolated()))
    by_piece = rows.withColumn("_value", value).groupBy("source_sample", "chr", R.PIECE).agg(
        F.count("*").alias("n_sites"), F.count(F.when(reached & anchor, 1)).alias("n_measured"),
        F.count(F.when(~anchor, F.col("_value"))).alias("n_imputed"), F.coalesce(F.sum("_value"), F.lit(0.0)).alias("_total"))
    sums = R.region_sums(by_piece, sites.where(F.col(R.PIECE).isNotNull()).select("chr", R.PIECE).distinct(), regions, "source_sample", ["n_sites", "n_measured", "n_imputed", "_total"])
    return sums.join(regions.select("region_id", "kind", "name"), "region_id").select(
        "source_sample", "region_id", "kind", "name", "n_sites", "n_measured", "n_imputed",
        F.try_divide("_total", F.col("n_measured") + F.col("n_imputed")).alias("mean_methylation"))


def region_methylation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Methylation of every annotated region in every sample, from measured and filled sites."""
    run = Run(spark, folder)
    return region_methylation(run, run.tables.genome_regions())


def region_differences(values: DataFrame) -> DataFrame:
    """Per region, whether mean methylation differs between tumour samples (named ..._T) and normal ones (..._N).

    Welch's t-test on the samples' values, with p-values adjusted for the number of regions tested.
    """
    group = lambda ending: F.when(F.col("source_sample").endswith(ending), F.col("mean_methylation"))
    tumour, normal = group(TUMOUR), group(NORMAL)
    compared = values.groupBy("region_id", "kind", "name").agg(
        F.count(tumour).alias("n_tumour"), F.count(normal).alias("n_normal"), F.avg(tumour).alias("mean_tumour"), F.avg(normal).alias("mean_normal"),
        F.var_samp(tumour).alias("_var_tumour"), F.var_samp(normal).alias("_var_normal"))
    difference = F.col("mean_tumour") - F.col("mean_normal")
    t, freedom = welch(difference, (F.col("n_tumour"), F.col("n_normal")), (F.col("_var_tumour"), F.col("_var_normal")))
    tested = compared.withColumn("difference", difference).withColumn("t", t).withColumn("p_value", t_test_p(t, freedom))
    return with_q_values(tested.drop("_var_tumour", "_var_normal"))


def differential_region_run(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated regions compared between the tumour and the normal samples of the cohort."""
    return region_differences(region_methylation_run(spark, folder))
