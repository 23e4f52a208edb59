"""Fast mode end to end: calls to filled methylation at every usable listed site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import Window
from pyspark.sql import functions as F

from cpgfill.functions import is_bed_file, normalise_chr, sample_of_file
from cpgfill.operators import calls as C
from cpgfill.operators import align, interpolate, textparse
from cpgfill.plans.context import Run
from cpgfill.plans.observations import unmerged_observations
from cpgfill.sources import sinks


def published(run: Run, result: DataFrame, out: str | None) -> DataFrame:
    """Writes ``result`` as one tab-separated output per sample when ``out`` is given."""
    if out is not None:
        sinks.write_sample_files(result, out, run.samples)
    return result


def fast_impute_run(spark: SparkSession, folder: str, *, max_distance: int = 1000,
                    min_coverage: int = 10, out: str | None = None) -> DataFrame:
    """Every sample's methylation at every usable listed site, gaps interpolated within reach.

    With ``out``, also writes one tab-separated output per sample there, replacing
    those samples' earlier outputs.
    """
    run = Run(spark, folder, min_coverage=min_coverage)
    return published(run, interpolate.fast_impute(run.gaps_fast, max_distance), out)


def unlimited_distance_fast_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fast mode with the distance limit off: every usable site of every sample is reported."""
    return fast_impute_run(spark, folder, max_distance=0, out=out)


def missing_sites_fast(spark: SparkSession, folder: str, *, min_coverage: int = 10) -> DataFrame:
    """Aligned sites after the coverage mask, with the nearest usable anchor on each side."""
    return Run(spark, folder, min_coverage=min_coverage).gaps_fast


def missing_sites_ml(spark: SparkSession, folder: str, *, min_coverage: int = 10) -> DataFrame:
    """Aligned sites with neighbours found before masking, unmasked value kept as methylation."""
    return Run(spark, folder, min_coverage=min_coverage).gaps_ml


def unmerged_fast_impute_run(spark: SparkSession, folder: str, *, max_distance: int = 1000,
                             out: str | None = None) -> DataFrame:
    """Fast mode with strand merging off: each call meets the site list at its own start."""
    run = Run(spark, folder)
    latest = C.latest_calls(run.tables.meth_calls())
    run = Run(spark, folder, observed=align.one_per_site(unmerged_observations(latest)), samples=run.samples)
    return published(run, interpolate.fast_impute(run.gaps_fast, max_distance), out)


def raw_file_impute_run(spark: SparkSession, folder: str, *, max_distance: int = 1000,
                        out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Fast mode starting from raw tab-separated call files instead of the typed call table.

    With ``quarantine``, the lines that do not parse are written there.
    """
    lines = Run(spark, folder).tables.bed_lines()
    if quarantine is not None:
        textparse.quarantine_lines(lines).write.mode("overwrite").parquet(quarantine)
    run = Run(spark, folder, sample_calls=textparse.calls_from_lines(lines))
    return published(run, interpolate.fast_impute(run.gaps_fast, max_distance), out)


LAW_REASONS = ["duplicate_key", "anchor_changed", "outside_anchors", "beyond_limit", "not_listed"]


def law_breaks(result: DataFrame, gaps: DataFrame, max_distance: int = 1000) -> DataFrame:
    """Result rows that break a law of fast mode, with the laws broken, in order.

    The result is joined to the gap search on its key; a row with no partner there
    is not on the usable list.
    """
    key = ["source_sample", "chr", "start"]
    counted = result.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("sample") != interpolate.IMPUTED, 1).otherwise(0)).alias("_measured"),
        F.max(F.when(F.col("sample") == interpolate.IMPUTED, 1).otherwise(0)).alias("_imputed"),
        F.min("methylation").alias("_lo"), F.max("methylation").alias("_hi"))
    ref = gaps.select(*key, F.col("avg").alias("_avg"), "b_meth", "f_meth", "b_dist", "f_dist",
                      F.lit(True).alias("_listed"))
    joined = counted.join(ref, key, "left")
    tol = 1e-9
    changed = (F.col("_measured") == 1) & ~(
        (F.abs(F.col("_lo") - F.col("_avg")) <= tol) & (F.abs(F.col("_hi") - F.col("_avg")) <= tol))
    low = F.least("b_meth", "f_meth")
    high = F.greatest("b_meth", "f_meth")
    outside = (F.col("_imputed") == 1) & ((F.col("_lo") < low - tol) | (F.col("_hi") > high + tol))
    beyond = (F.col("b_dist") > max_distance) | (F.col("f_dist") > max_distance) if max_distance > 0 else F.lit(False)
    checks = [
        ("duplicate_key", F.col("_n") > 1),
        ("anchor_changed", F.coalesce(changed, F.col("_measured") == 1)),
        ("outside_anchors", F.coalesce(outside, F.lit(False))),
        ("beyond_limit", F.coalesce(beyond, F.lit(False))),
        ("not_listed", F.col("_listed").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return joined.select(*key, reasons.alias("reasons")).where(F.size("reasons") > 0)


class ResultBreaksLaws(ValueError):
    """Raised when a result must not be published."""


def require_lawful(result: DataFrame, gaps: DataFrame, max_distance: int = 1000) -> None:
    """Stops publication of a fast-mode result when any law is broken."""
    broken = law_breaks(result, gaps, max_distance)
    if not broken.isEmpty():
        raise ResultBreaksLaws(f"result breaks laws, e.g. {[r.asDict() for r in broken.limit(5).collect()]}")


def result_law_check(spark: SparkSession, folder: str, max_distance: int = 1000) -> DataFrame:
    """Checks the fast-mode result against the laws it must keep before publication."""
    run = Run(spark, folder)
    result = interpolate.fast_impute(run.gaps_fast, max_distance)
    return law_breaks(result, run.gaps_fast, max_distance)


def redelivery_result_diff(spark: SparkSession, folder: str, max_distance: int = 1000) -> DataFrame:
    """For samples delivered again, how the filled output changes from the previous delivery."""
    base = Run(spark, folder)
    calls = base.tables.meth_calls()
    bed = calls.where(is_bed_file("file_name"))
    times = bed.select("file_name", "loaded_at").distinct()
    w = Window.partitionBy("file_name").orderBy(F.col("loaded_at").desc())
    ranked = times.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    twice = ranked.groupBy("file_name").agg(F.max("_rn").alias("_n")).where(F.col("_n") == 2).select("file_name")
    picked = ranked.join(twice, "file_name")

    def result_of(rank: int) -> DataFrame:
        which = picked.where(F.col("_rn") == rank).select("file_name", "loaded_at")
        rows = bed.join(F.broadcast(which), ["file_name", "loaded_at"], "left_semi")
        sample_calls = rows.select(
            sample_of_file("file_name").alias("source_sample"), normalise_chr("chr").alias("chr"),
            "start", "end", "strand", "coverage", "percent_methylated")
        names = C.sample_names(sample_calls)
        if not names:
            return None
        run = Run(spark, folder, sample_calls=sample_calls, samples=names)
        return interpolate.fast_impute(run.gaps_fast, max_distance)

    new = result_of(1)
    old = result_of(2)
    schema = "source_sample string, n_old bigint, n_new bigint, n_added bigint, n_removed bigint, " \
             "n_changed bigint, max_abs_change double"
    if new is None or old is None:
        return spark.createDataFrame([], schema)
    key = ["source_sample", "chr", "start"]
    o = old.select(*key, F.col("sample").alias("o_s"), F.col("methylation").alias("o_m"), F.lit(1).alias("o"))
    n = new.select(*key, F.col("sample").alias("n_s"), F.col("methylation").alias("n_m"), F.lit(1).alias("n"))
    both = o.join(n, key, "full")
    in_both = F.col("o").isNotNull() & F.col("n").isNotNull()
    diff = F.abs(F.col("n_m") - F.col("o_m"))
    value_changed = (F.col("o_m").isNull() != F.col("n_m").isNull()) | F.coalesce(diff > 1e-9, F.lit(False))
    changed = in_both & ((F.col("o_s") != F.col("n_s")) | value_changed)
    counts = both.groupBy("source_sample").agg(
        F.count("o").alias("n_old"), F.count("n").alias("n_new"),
        F.count(F.when(F.col("o").isNull(), 1)).alias("n_added"),
        F.count(F.when(F.col("n").isNull(), 1)).alias("n_removed"),
        F.count(F.when(changed, 1)).alias("n_changed"),
        F.max(F.when(in_both, diff)).alias("max_abs_change"))
    # A sample without any result row in either delivery still gets its line of zeros.
    samples = twice.select(sample_of_file("file_name").alias("source_sample")).distinct()
    return samples.join(counts, "source_sample", "left").na.fill(0, ["n_old", "n_new", "n_added", "n_removed", "n_changed"])
