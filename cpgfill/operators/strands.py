"""Strand merging: the plus- and minus-strand calls of a CpG site become one site.

A plus call at ``s`` (ending at ``s + 1``) pairs with the minus call starting at its end.
Instead of a full outer join of the two strands, both are brought together on that shared
position once: plus calls by their ``end``, minus calls by their ``start``. Plus calls of
different starts may share an end; each of them then pairs with the minus call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpgfill.session import parts_for

SITE_COLUMNS = ["source_sample", "chr", "start", "strand", "total_coverage", "avg"]


def pair_strands(sample_calls: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per plus/minus pair or lone call, with each strand's call side by side.

    Calls on a strand other than ``+`` or ``-`` are dropped. When a strand position
    holds several identical calls, they count once; conflicting calls at one
    position give an arbitrary but consistent choice. The calls are dealt into ``parts``
    tasks, or as many as their number asks for.
    """
    plus = F.col("strand") == "+"
    minus = F.col("strand") == "-"
    calls = sample_calls.where(F.col("strand").isin("+", "-"))
    site = ["source_sample", "chr", "pair_pos"]
    placed = calls.withColumn("pair_pos", F.when(plus, F.col("end")).otherwise(F.col("start"))).repartition(parts or parts_for(sample_calls), *site)
    # The minus call of a site comes first, so each plus call finds it before itself.
    strands = placed.groupBy(*site, F.when(plus, F.col("start")).alias("plus_start")).agg(
        F.count(F.when(plus, 1)).alias("n_plus"),
        F.count(F.when(minus, 1)).alias("n_minus"),
        F.max(F.when(minus, F.col("start"))).alias("minus_start"),
        F.max(F.when(plus, F.col("coverage"))).alias("plus_coverage"),
        F.max(F.when(minus, F.col("coverage"))).alias("minus_coverage"),
        F.max(F.when(plus, F.col("percent_methylated"))).alias("plus_percent"),
        F.max(F.when(minus, F.col("percent_methylated"))).alias("minus_percent"))
    order = Window.partitionBy(*site).orderBy(F.col("plus_start").asc_nulls_first())
    of_minus = {c: F.first(c).over(order).alias(c) for c in ("n_minus", "minus_start", "minus_coverage", "minus_percent")}
    paired = F.col("plus_start").isNull() & F.lead("plus_start").over(order).isNotNull()
    return strands.select(*[of_minus.get(c, F.col(c)) for c in strands.columns], paired.alias("_paired")).where(~F.col("_paired")).drop("_paired")


def collapse_strands(sample_calls: DataFrame, single_strand: str = "drop", parts: int | None = None) -> DataFrame:
    """Merged sites: total coverage and coverage-weighted methylation per CpG site.

    ``start`` is the plus start, or the minus start less one for a lone minus call.
    A missing strand or a null coverage counts 0; sites with total coverage 0 are
    dropped. ``avg`` is null when either strand is absent or has no percentage, so a
    site seen on one strand is filled however deep it is; with
    ``single_strand="keep"`` it keeps that strand's percentage instead.
    """
    pairs = pair_strands(sample_calls, parts)
    has_plus = F.col("n_plus") > 0
    has_minus = F.col("n_minus") > 0
    cov_p = F.coalesce(F.col("plus_coverage"), F.lit(0))
    cov_m = F.coalesce(F.col("minus_coverage"), F.lit(0))
    total = cov_p + cov_m
    weighted = cov_p * F.col("plus_percent") + cov_m * F.col("minus_percent")
    avg = F.when(has_plus & has_minus, F.try_divide(weighted, total))
    if single_strand == "keep":
        avg = avg.when(has_plus, F.col("plus_percent")).when(has_minus, F.col("minus_percent"))
    elif single_strand != "drop":
        raise ValueError(f"single_strand must be 'drop' or 'keep', not {single_strand!r}")
    return (pairs.select(
        "source_sample", "chr",
        F.when(has_plus, F.col("plus_start")).otherwise(F.col("minus_start") - 1).alias("start"),
        F.concat_ws("/", F.when(has_plus, F.lit("+")), F.when(has_minus, F.lit("-"))).alias("strand"),
        total.alias("total_coverage"),
        avg.alias("avg"))
        .where(F.col("total_coverage") > 0))


def strand_concordance(sample_calls: DataFrame, parts: int | None = None) -> DataFrame:
    """Per sample, how closely the two strands of a site agree.

    A pair counts when both calls have coverage above 0 and a percentage.
    """
    pairs = pair_strands(sample_calls, parts).where(
        (F.col("n_plus") > 0) & (F.col("n_minus") > 0)
        & (F.col("plus_coverage") > 0) & (F.col("minus_coverage") > 0)
        & F.col("plus_percent").isNotNull() & F.col("minus_percent").isNotNull())
    diff = F.abs(F.col("plus_percent") - F.col("minus_percent"))
    return pairs.groupBy("source_sample").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(diff).alias("mean_abs_diff"),
        (F.count(F.when(diff <= 10, 1)) / F.count(F.lit(1))).alias("share_within_10"))


def single_strand_sites(sites: DataFrame) -> DataFrame:
    """Per sample and chromosome, merged sites seen on both strands, plus only or minus only."""
    return sites.groupBy("source_sample", "chr").agg(
        F.count(F.when(F.col("strand") == "+/-", 1)).alias("n_both"),
        F.count(F.when(F.col("strand") == "+", 1)).alias("n_plus_only"),
        F.count(F.when(F.col("strand") == "-", 1)).alias("n_minus_only"),
        F.count(F.when(F.col("avg").isNull(), 1)).alias("n_avg_null"))


def unmerged_calls(sample_calls: DataFrame) -> DataFrame:
    """Sites without strand merging: each call is its own site at its own start."""
    return sample_calls.select(
        "source_sample", "chr", "start", "strand",
        F.col("percent_methylated").alias("avg"),
        F.col("coverage").alias("total_coverage"))
