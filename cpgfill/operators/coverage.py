"""Per-sample coverage caps and coverage distributions.

The cap is the 0.999 quantile of a sample's total coverages, taken "nearest":
the value at zero-based position ``(999 * (n - 1) + 500) div 1000`` of the sorted
values. Coverage takes few distinct values, so the exact quantile is read off a
per-sample histogram instead of sorting the sites: the histogram is built by a
partially aggregated group-by and has one row per distinct coverage value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAP_PERMILLE = 999


def coverage_histogram(sites: DataFrame, value: str = "total_coverage") -> DataFrame:
    """Per sample and coverage value: sites with that value and sites at most that value."""
    hist = (sites.where(F.col(value).isNotNull())
            .groupBy("source_sample", F.col(value).alias("total_coverage"))
            .agg(F.count(F.lit(1)).alias("n_sites")))
    w = (Window.partitionBy("source_sample").orderBy("total_coverage")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hist.withColumn("cum_sites", F.sum("n_sites").over(w))


def coverage_caps(sites: DataFrame, value: str = "total_coverage", permille: int = CAP_PERMILLE) -> DataFrame:
    """One row per sample: ``n`` (non-null values), the exact nearest-rank cap and the
    largest value. Samples whose values are all null get no row."""
    hist = coverage_histogram(sites, value)
    whole = Window.partitionBy("source_sample")
    ranked = (hist.withColumn("n", F.max("cum_sites").over(whole))
              .withColumn("max_coverage", F.max("total_coverage").over(whole))
              .withColumn("k", F.expr(f"({int(permille)} * (n - 1) + 500) div 1000")))
    chosen = ranked.where((F.col("cum_sites") - F.col("n_sites") <= F.col("k")) & (F.col("k") < F.col("cum_sites")))
    return chosen.select("source_sample", F.col("n").alias("n_sites"), F.col("total_coverage").alias("cap"),
                         "max_coverage")


def with_cap(sites: DataFrame, caps: DataFrame, value: str = "total_coverage") -> DataFrame:
    """Adds the sample's ``cap`` and each site's ``over = value - cap``.

    ``caps`` has one row per sample, so it is broadcast and the sites are not shuffled.
    """
    c = caps.select("source_sample", "cap")
    return (sites.join(F.broadcast(c), "source_sample", "left")
            .withColumn("over", F.col(value) - F.col("cap")))


def observed_sites(sites: DataFrame, permille: int | None = CAP_PERMILLE) -> DataFrame:
    """Merged sites with their sample's cap: the observations alignment consumes.

    Extra columns of ``sites`` (such as a position bucket) are kept at the end. With
    ``permille=None`` there is no cap: ``cap`` and ``over`` are null and nothing is
    masked for depth.
    """
    base = ["source_sample", "chr", "start", "strand", "avg"]
    extra = [c for c in sites.columns if c not in base + ["total_coverage"]]
    if permille is None:
        return sites.select(*base, F.col("source_sample").alias("sample"), "total_coverage",
                            F.lit(None).cast("long").alias("cap"), F.lit(None).cast("long").alias("over"), *extra)
    return (with_cap(sites, coverage_caps(sites, permille=permille))
            .select(*base, F.col("source_sample").alias("sample"), "total_coverage", "cap", "over", *extra))


def coverage_cap_report(sites: DataFrame) -> DataFrame:
    """Per sample: sites, cap, largest coverage and how many sites reach the cap."""
    caps = coverage_caps(sites)
    at_cap = (with_cap(sites, caps).where(F.col("over") >= 0).groupBy("source_sample")
              .agg(F.count(F.lit(1)).alias("n_at_or_over_cap")))
    return (caps.join(at_cap, "source_sample", "left")
            .select("source_sample", "n_sites", "cap", "max_coverage",
                    F.coalesce(F.col("n_at_or_over_cap"), F.lit(0)).alias("n_at_or_over_cap")))


def approx_coverage_caps(sites: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sample cap from an approximate quantile sketch, for samples too large to rank.

    ``percentile_approx`` keeps a bounded sketch per sample whatever its size; its
    rank error is at most ``n / accuracy``.
    """
    return sites.groupBy("source_sample").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.percentile_approx("total_coverage", CAP_PERMILLE / 1000.0, accuracy).cast("long").alias("cap_approx"))


def coverage_depth_by_chromosome(observed: DataFrame) -> DataFrame:
    """Per sample and chromosome: depth of the merged sites and how many reach the cap."""
    return observed.groupBy("source_sample", "chr").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.avg("total_coverage").alias("mean_total_coverage"),
        F.max("total_coverage").alias("max_total_coverage"),
        F.count(F.when(F.col("over") >= 0, 1)).alias("n_at_or_over_cap"))
