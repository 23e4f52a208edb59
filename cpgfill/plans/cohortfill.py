"""Gap filling with the help of the other samples.

Most sites have much the same methylation in all samples, so what others measured at a site says more than the
neighbours within one sample. The other samples' mean at the site is the first guess. Each sample corrects it by a small
model of its own, fitted on its anchors: a shift, a stretch, and how far to follow its interpolated neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.operators import align, interpolate
from cpgfill.operators import neighbours as nb
from cpgfill.operators.leastsquares import coefficients, fit_sums, weighted
from cpgfill.plans.context import Run
from cpgfill.plans.fast import published
from cpgfill.plans.ml import clipped, training_rows

#: A sample's corrections count in full once it has many more anchors than this.
CAUTION = 20.0
#: Up to this many samples, their models (five numbers each) are broadcast.
BROADCAST_SAMPLES = 100_000
SITE = ["chr", "start"]


def _features(others: Column, neighbours: Column | None = None) -> list[Column]:
    """What a sample's correction of the other samples' mean depends on, in units of half the scale."""
    return [F.lit(1.0), (others - 50) / 50] + ([] if neighbours is None else [(neighbours - others) / 50])


def site_totals(run: Run) -> DataFrame:
    """Per site with an anchor in any sample: how many samples have one, and the sum of their values."""
    return run.anchors.groupBy(*SITE).agg(F.count("*").alias("site_n"), F.sum(clipped(F.col("avg"))).alias("site_total"))


def sample_corrections(run: Run, totals: DataFrame, max_distance: int) -> DataFrame:
    """Each sample's coefficients: ``alone`` from the other samples, ``near`` with its own neighbours, too."""
    own = clipped(F.col("methylation"))
    anchors = training_rows(run, 0).join(totals, SITE).where(F.col("site_n") >= 2)
    others = (F.col("site_total") - own) / (F.col("site_n") - 1)
    rows = anchors.select("source_sample", (own - others).alias("missed"), others.alias("others"),
                          F.when(interpolate.within_reach(max_distance), clipped(interpolate.interpolated())).alias("neighbours"))
    missed = F.col("missed")
    sums = rows.groupBy("source_sample").agg(fit_sums(_features(F.col("others")), missed).alias("alone"),
                                             fit_sums(_features(F.col("others"), F.col("neighbours")), missed).alias("near"))
    return sums.select("source_sample", coefficients(F.col("alone"), [CAUTION] * 2).alias("alone"), coefficients(F.col("near"), [CAUTION] * 3).alias("near"))


def _with_fills(run: Run, max_distance: int) -> DataFrame:
    """The gap search with each site's value by the cohort, ``_filled``."""
    totals = site_totals(run)
    sites = run.kept_sites(run.sites_b.join(totals, SITE, "left"))
    models = sample_corrections(run, totals, max_distance)
    if len(run.samples) <= BROADCAST_SAMPLES:
        models = F.broadcast(models)
    rows = run.gaps(keep=("site_n", "site_total"), sites_b=sites).join(models, "source_sample", "left")
    others, near = F.col("site_total") / F.col("site_n"), F.when(interpolate.within_reach(max_distance), clipped(interpolate.interpolated()))
    guess = F.when(near.isNull(), others + F.coalesce(weighted(F.col("alone"), _features(others)), F.lit(0.0))).otherwise(
        others + F.coalesce(weighted(F.col("near"), _features(others, near)), F.lit(0.0)))
    return rows.withColumn("_filled", clipped(F.coalesce(guess, near)))


def cohort_impute(run: Run, max_distance: int = 1000) -> DataFrame:
    """A row for every usable site of every sample. Anchors stay, limited to 0..100.

    A gap is filled if it has an anchor in reach on both sides or if another sample has an anchor at the site.
    Without the latter, its value is interpolated as in fast mode.
    """
    anchor = F.col("avg").isNotNull()
    return _with_fills(run, max_distance).select(
        "source_sample", "chr", "start", "end", "strand",
        F.when(anchor, F.col("source_sample")).when(F.col("_filled").isNotNull(), F.lit(interpolate.IMPUTED)).otherwise(F.col("sample")).alias("sample"),
        F.when(anchor, clipped(F.col("avg"))).otherwise(F.col("_filled")).alias("methylation"), "total_coverage")


def cohort_impute_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every sample's methylation at every usable site, gaps filled from all samples.

    With ``out``, also writes one tab-separated output per sample there.
    """
    run = Run(spark, folder)
    return published(run, cohort_impute(run), out)


def cohort_holdout_eval(spark: SparkSession, folder: str, every: int = 10, max_distance: int = 1000) -> DataFrame:
    """Each sample's error on a fixed tenth of its anchors, hidden from all steps, beside that of interpolation.

    ``mae_cohort`` and ``mae_interpolation`` are mean absolute errors over the ``n_both`` hidden anchors that
    fast mode fills as well; ``n_filled`` counts those that the cohort fills.
    """
    run = Run(spark, folder)
    key = ["source_sample", *SITE]
    anchors = run.anchors.select("source_sample", "chr", align.BUCKET, "start", "avg")
    numbered = nb.ordinal_in_series(anchors, series=align.SERIES, bucket=align.BUCKET, pos="start")
    hidden = numbered.where(F.col("ordinal") % every == 0).select(*key, clipped(F.col("avg")).alias("truth"))
    # A hidden anchor stays as an observation without a value. So only observed sites, not all gaps, need to meet the hidden values.
    marks = hidden.select(*key, F.lit(True).alias("_hidden")).distinct()
    value = F.when(F.col("_hidden").isNull(), F.col("avg"))
    blanked = run.observed.join(marks, key, "left").withColumn("avg", value).select(*run.observed.columns)
    rest = Run(spark, folder, observed=blanked, samples=run.samples, base=run)
    observed_gaps = _with_fills(rest, max_distance).where(F.col("avg").isNull() & F.col("total_coverage").isNotNull())
    fast = F.when(interpolate.within_reach(max_distance), interpolate.interpolated())
    found = hidden.join(observed_gaps.select(*key, F.col("_filled").alias("cohort"), fast.alias("fast")), key)
    both = F.col("fast").isNotNull()
    error = lambda name: F.avg(F.when(both, F.abs(F.col(name) - F.col("truth"))))
    return found.groupBy("source_sample").agg(F.count("*").alias("n_hidden"), F.count("cohort").alias("n_filled"), F.count("fast").alias("n_both"),
                                              error("cohort").alias("mae_cohort"), error("fast").alias("mae_interpolation"))
