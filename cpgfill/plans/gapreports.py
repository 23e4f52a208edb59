"""Reports over the aligned sites and the gap search of fast mode."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.operators import align, interpolate
from cpgfill.operators import neighbours as nb
from cpgfill.plans.context import Run

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
DISTANCE_LIMITS = [100, 250, 500, 1000, 2000, 5000]
COVERAGE_LEVELS = [1, 5, 10, 20, 30]


def aligned_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable listed site for every sample, with its observation or nulls."""
    return Run(spark, folder).aligned


def status_of(min_coverage: int):
    """Status of an aligned site: the first of unobserved, low coverage, at the cap, no value, anchor."""
    return (F.when(F.col("total_coverage").isNull(), F.lit("unobserved"))
            .when(F.col("total_coverage") < min_coverage, F.lit("low_coverage"))
            .when(F.col("over") >= 0, F.lit("at_or_over_cap"))
            .when(F.col("avg").isNull(), F.lit("no_value"))
            .otherwise(F.lit("anchor")))


def site_status_rows(run: Run) -> DataFrame:
    return run.aligned.withColumn("status", status_of(run.min_coverage))


def site_status(spark: SparkSession, folder: str, min_coverage: int = 10) -> DataFrame:
    """Classifies every aligned site of every sample."""
    run = Run(spark, folder, min_coverage=min_coverage)
    return site_status_rows(run).select("source_sample", "chr", "start", "status")


def anchor_density_by_chromosome(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and chromosome, the share of usable sites that are anchors."""
    run = Run(spark, folder)
    return (site_status_rows(run).groupBy("source_sample", "chr").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count(F.when(F.col("status") == "anchor", 1)).alias("n_anchor"))
        .withColumn("anchor_share", F.col("n_anchor") / F.col("n_listed")))


def approx_methylation_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per sample, approximate deciles and quartiles of anchor methylation.

    One bounded quantile sketch per sample; anchors come from the usable observed
    sites, so the samples-by-sites grid is not needed.
    """
    anchors = Run(spark, folder).anchors
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per = anchors.groupBy("source_sample").agg(F.percentile_approx("avg", qs, accuracy).alias("_v"))
    return per.select("source_sample", F.posexplode("_v").alias("_i", "value")).select(
        "source_sample", F.element_at(qs, F.col("_i") + 1).alias("q"), "value")


def methylation_bin():
    avg = F.col("avg")
    return (F.when(avg < 0, F.lit(-1)).when(avg > 100, F.lit(10)).when(avg == 100, F.lit(9))
            .otherwise(F.floor(avg / 10)).cast("int"))


def methylation_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of each sample's anchor methylation in ten-point bins."""
    anchors = Run(spark, folder).anchors
    return anchors.groupBy("source_sample", methylation_bin().alias("bin")).agg(
        F.count(F.lit(1)).alias("n_sites"))


def gap_reach_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How far each sample's gaps are from their anchors."""
    gaps = Run(spark, folder).gaps_fast.where(F.col("avg").isNull())
    reach = F.greatest("b_dist", "f_dist")
    bucket = (F.when(F.col("b_dist").isNull() | F.col("f_dist").isNull(), F.lit("one_side_missing"))
              .when(reach <= 100, F.lit("le_100")).when(reach <= 500, F.lit("le_500"))
              .when(reach <= 1000, F.lit("le_1000")).when(reach <= 5000, F.lit("le_5000"))
              .otherwise(F.lit("gt_5000")))
    return gaps.groupBy("source_sample", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_gaps"))


def max_distance_sweep(spark: SparkSession, folder: str, limits=DISTANCE_LIMITS) -> DataFrame:
    """For several distance limits, how many of each sample's gaps fast mode could fill.

    All limits are counted in one pass over the gaps.
    """
    gaps = Run(spark, folder).gaps_fast
    is_gap = F.col("avg").isNull()
    aggs = [F.count(F.when(is_gap, 1)).alias("n_gaps")]
    aggs += [F.count(F.when(is_gap & interpolate.within_reach(d), 1)).alias(f"_f{d}") for d in limits]
    per = gaps.groupBy("source_sample").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(d).alias("max_distance"), F.col(f"_f{d}").alias("n_fillable"))
                      for d in limits])
    return (per.select("source_sample", "n_gaps", F.explode(pairs).alias("_p"))
            .select("source_sample", F.col("_p.max_distance").alias("max_distance"), "n_gaps",
                    F.col("_p.n_fillable").alias("n_fillable"))
            .withColumn("share_fillable", F.try_divide(F.col("n_fillable"), F.col("n_gaps"))))


def min_coverage_sweep(spark: SparkSession, folder: str, levels=COVERAGE_LEVELS,
                       max_distance: int = 1000) -> DataFrame:
    """For several minimum coverages: anchors kept, gaps, and gaps fillable within reach."""
    run = Run(spark, folder)
    sites = align.anchor_distances(run.sites_b, run.observed_b, run.samples, levels, run.partitions, run.groups)
    counts = []
    for i, level in enumerate(levels):
        back, ahead = F.col(f"back{i}"), F.col(f"ahead{i}")
        is_anchor = F.coalesce(back == 0, F.lit(False))
        counts.append(F.struct(F.lit(level).alias("min_coverage"), F.count_if(is_anchor).alias("n_anchor"), F.count_if(~is_anchor).alias("n_gaps"),
                               F.count_if(~is_anchor & (back <= max_distance) & (ahead <= max_distance)).alias("n_fillable")))
    return sites.groupBy("source_sample").agg(F.array(*counts).alias("_levels")).select("source_sample", F.inline("_levels"))


def gap_run_rows(gaps: DataFrame) -> DataFrame:
    """Maximal runs of consecutive non-anchor rows of each sample and chromosome.

    All rows of a run share the anchor before and the anchor after it, and no two
    runs share both, so a run is a group of gap rows by those two anchors: a hash
    aggregate, with no further window.
    """
    runs = gaps.where(F.col("avg").isNull()).groupBy("source_sample", "chr", "b_start", "f_start").agg(
        F.min("start").alias("first_start"), F.max("start").alias("last_start"),
        F.count(F.lit(1)).alias("n_sites"))
    return runs.select("source_sample", "chr", "first_start", "last_start", "n_sites",
                       F.col("b_start").alias("prev_anchor_start"), F.col("f_start").alias("next_anchor_start"),
                       (F.col("f_start") - F.col("b_start")).alias("span"))


def gap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's runs of consecutive gaps with their bounding anchors."""
    return gap_run_rows(Run(spark, folder).gaps_fast)


def longest_gaps(spark: SparkSession, folder: str, k: int = 20, split_width: int = 1_000_000) -> DataFrame:
    """The ``k`` widest bounded gap runs of each sample."""
    runs = gap_run_rows(Run(spark, folder).gaps_fast).where(F.col("span").isNotNull())
    runs = runs.withColumn("_part", F.floor(F.col("first_start") / split_width))
    ranked = nb.top_k(runs, group=["source_sample"], order=[F.col("span").desc(), "chr", "first_start"],
                      k=k, split=[["chr", "_part"], ["chr"]])
    return ranked.select("source_sample", F.col("rank").cast("int").alias("rank"), "chr", "first_start",
                         "n_sites", "span")


def interpolation_holdout_eval(spark: SparkSession, folder: str, every: int = 10,
                               max_distance: int = 1000) -> DataFrame:
    """Fast-mode accuracy on a fixed tenth of each sample's anchors, hidden and refilled."""
    run = Run(spark, folder)
    anchors = run.anchors.select("source_sample", "chr", align.BUCKET, "start", "avg")
    numbered = nb.ordinal_in_series(anchors, series=align.SERIES, bucket=align.BUCKET, pos="start")
    hidden = (F.col("ordinal") % every) == 0
    found = nb.nearest_anchors(numbered.withColumn("_hidden", hidden), series=align.SERIES,
                               bucket=align.BUCKET, pos="start", value="avg", is_anchor=~F.col("_hidden"))
    kept_mean = (numbered.where(~hidden).groupBy("source_sample").agg(F.avg("avg").alias("_m")))
    held = found.where(F.col("_hidden")).withColumn(
        "_filled", F.when(interpolate.within_reach(max_distance), interpolate.interpolated()))
    held = held.join(F.broadcast(kept_mean), "source_sample", "left")
    filled = F.col("_filled").isNotNull()
    return held.groupBy("source_sample").agg(
        F.count(F.lit(1)).alias("n_hidden"),
        F.count(F.when(filled, 1)).alias("n_filled"),
        F.avg(F.when(filled, F.abs(F.col("_filled") - F.col("avg")))).alias("mae"),
        F.avg(F.when(filled, F.abs(F.col("_m") - F.col("avg")))).alias("mae_mean"))


def fast_outcome(max_distance: int = 1000):
    """What fast mode does with a gap-search row: measured, imputed or dropped."""
    return (F.when(~interpolate.within_reach(max_distance), F.lit("dropped"))
            .when(F.col("avg").isNotNull(), F.lit("measured")).otherwise(F.lit("imputed")))


def imputation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and chromosome: sites measured, filled, or dropped as out of reach."""
    gaps = Run(spark, folder).gaps_fast.withColumn("_o", fast_outcome())
    return (gaps.groupBy("source_sample", "chr").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count(F.when(F.col("_o") == "measured", 1)).alias("n_measured"),
        F.count(F.when(F.col("_o") == "imputed", 1)).alias("n_imputed"))
        .withColumn("n_dropped", F.col("n_listed") - F.col("n_measured") - F.col("n_imputed")))


def chromosome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per chromosome: usable sites, samples with anchors, measured and imputed rows."""
    run = Run(spark, folder)
    sites = run.usable.groupBy("chr").agg(F.count(F.lit(1)).alias("n_usable_sites"))
    with_anchor = (run.anchors.select("chr", "source_sample").distinct().groupBy("chr")
                   .agg(F.count(F.lit(1)).alias("n_samples_with_anchor")))
    rows = run.gaps_fast.withColumn("_o", fast_outcome()).groupBy("chr").agg(
        F.count(F.when(F.col("_o") == "measured", 1)).alias("n_measured_rows"),
        F.count(F.when(F.col("_o") == "imputed", 1)).alias("n_imputed_rows"))
    return (sites.join(with_anchor, "chr", "left").join(rows, "chr", "left")
            .select("chr", "n_usable_sites",
                    F.coalesce(F.col("n_samples_with_anchor"), F.lit(0)).alias("n_samples_with_anchor"),
                    F.coalesce(F.col("n_measured_rows"), F.lit(0)).alias("n_measured_rows"),
                    F.coalesce(F.col("n_imputed_rows"), F.lit(0)).alias("n_imputed_rows")))


def site_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed site: samples that measured or filled it, and mean methylation."""
    result = interpolate.fast_impute(Run(spark, folder).gaps_fast, 1000)
    measured = F.col("sample") != interpolate.IMPUTED
    return result.groupBy("chr", "start").agg(
        F.count(F.when(measured, 1)).alias("n_measured"),
        F.count(F.when(~measured & F.col("methylation").isNotNull(), 1)).alias("n_imputed"),
        F.avg(F.when(measured, F.col("methylation"))).alias("mean_measured"),
        F.avg("methylation").alias("mean_all"))


def site_values(run: Run, max_distance: int = 1000) -> DataFrame:
    """One row per usable site with its final methylation in every sample, in the order of their names.

    The gap search leaves the rows partitioned by (chromosome, bucket). With the bucket among
    the grouping columns the matrix is built in those partitions, without a shuffle. When the
    samples are split into groups, a site lies in one bucket per group, so its values have to be
    brought together.
    """
    site = ["site_id", "chr", "start"]
    whole = [align.BUCKET] if run.groups == 1 else []
    value = F.when(interpolate.within_reach(max_distance),
                   F.when(F.col("avg").isNotNull(), F.col("avg")).otherwise(interpolate.interpolated()))
    cells = run.gaps(keep=("site_id", *whole)).select(
        *site, *whole, F.struct("source_sample", value.alias("v"), F.col("avg").isNotNull().alias("m")).alias("_c"))
    per_site = cells.groupBy(*site, *whole).agg(F.array_sort(F.collect_list("_c")).alias("_cs"))
    return per_site.select(*site, F.transform("_cs", lambda c: c["v"]).alias("values"), F.transform("_cs", lambda c: c["m"]).alias("measured"))


def methylation_matrix(spark: SparkSession, folder: str, max_distance: int = 1000) -> DataFrame:
    """Site-by-sample matrix of final methylation, one row per usable site."""
    return site_values(Run(spark, folder), max_distance).drop("measured")


def sample_components(spark: SparkSession, folder: str, components: int = 5) -> DataFrame:
    """Principal components of the samples over all usable sites, from final fast-mode methylation."""
    from cpgfill.operators import components as C
    run = Run(spark, folder)
    return C.sample_components(site_values(run), sorted(run.samples), components)


def tissue_composition_run(spark: SparkSession, folder: str) -> DataFrame:
    """The shares of tissues that explain each sample best, to spot contamination, mislabelled samples and normal tissue in tumours."""
    from cpgfill.operators import composition
    run = Run(spark, folder)
    filled = {r.source_sample for r in run.anchors.select("source_sample").distinct().collect()}
    return composition.tissue_shares(site_values(run), sorted(run.samples), filled)


def sample_qc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One quality line per sample: calls, merged sites, cap and the split of its listed sites."""
    from cpgfill.operators import calls as C
    from cpgfill.operators import coverage as V
    run = Run(spark, folder)
    n_calls = (C.latest_calls(run.tables.meth_calls()).groupBy("source_sample")
               .agg(F.count(F.lit(1)).alias("n_calls")))
    caps = V.coverage_caps(run.merged_checkpoint).select("source_sample", "n_sites", "cap")
    status = site_status_rows(run).groupBy("source_sample").agg(
        F.count(F.lit(1)).alias("n_listed"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}")
          for s in ["anchor", "low_coverage", "at_or_over_cap", "no_value", "unobserved"]])
    return (n_calls.join(caps, "source_sample", "left").join(status, "source_sample", "left")
            .select("source_sample", "n_calls", F.coalesce(F.col("n_sites"), F.lit(0)).alias("n_sites"),
                    "cap", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                             ["n_listed", "n_anchor", "n_low_coverage", "n_at_or_over_cap", "n_no_value",
                              "n_unobserved"]]))


def sample_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """For every pair of samples, agreement of measured methylation on sites both measured."""
    from cpgfill.operators import similarity
    return similarity.sample_similarity(Run(spark, folder, samples_per_group=None).anchors)
