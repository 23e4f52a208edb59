"""Intervals around the values that machine-learning mode fills.

How far a sample's leader is off at its own anchors, each predicted without its fold, says how far it may be off at gaps that
are as far from their neighbours. An interval reaches to the error that nine of ten anchors stay below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgfill.operators.models import SearchResult, clipped
from cpgfill.plans import ml
from cpgfill.plans.context import Run

CLASS = ["source_sample", "distance_class"]
#: Tenths of the errors that an interval covers.
COVERED = 9
#: Errors are first counted in steps of a hundredth, so a class has about 10,000 counts however many anchors it has.
STEPS = 100


def distance_class() -> Column:
    """The smallest limit that neither neighbour's distance exceeds."""
    reach = F.greatest("b_dist", "f_dist")
    return F.when(reach <= 100, F.lit("le_100")).when(reach <= 500, F.lit("le_500")).otherwise(F.lit("le_1000"))


def half_widths(residuals: DataFrame) -> DataFrame:
    """Per sample and distance class, how many residuals there are and the one at rank 0.9 (n + 1), rounded up.

    The rank is exact. Counts lead to the step that holds it, and only the residuals of that step are told apart.
    A class with too few residuals for the rank has a half width of 100.
    """
    steps = residuals.groupBy(*CLASS, F.floor(F.col("residual") * STEPS).alias("step")).agg(F.count("*").alias("n"))
    whole, up_to = Window.partitionBy(*CLASS), Window.partitionBy(*CLASS).orderBy("step")
    steps = steps.select("*", F.sum("n").over(whole).alias("n_residuals"), (F.sum("n").over(up_to) - F.col("n")).alias("before"))
    rank = F.floor((COVERED * (F.col("n_residuals") + 1) + 9) / 10)
    totals = steps.select(*CLASS, "n_residuals").distinct()
    holding = steps.withColumn("rank", rank - F.col("before")).where(F.col("rank").between(1, F.col("n"))).select(*CLASS, "step", "rank")
    values = residuals.withColumn("step", F.floor(F.col("residual") * STEPS)).join(holding, [*CLASS, "step"]).groupBy(*CLASS, "rank", "residual").agg(F.count("*").alias("n"))
    reached = values.withColumn("so_far", F.sum("n").over(Window.partitionBy(*CLASS).orderBy("residual"))).where(F.col("so_far") >= F.col("rank"))
    found = reached.groupBy(*CLASS).agg(F.min("residual").alias("half_width"))
    return totals.join(found, CLASS, "left").withColumn("half_width", F.coalesce("half_width", F.lit(100.0)))


def with_intervals(rows: DataFrame, result: SearchResult) -> DataFrame:
    """Adds the leader's prediction and its interval to rows with neighbours in reach; null for samples without a model."""
    widths = half_widths(result.leader_residuals().withColumn("distance_class", distance_class()).select(*CLASS, "residual"))
    scored = result.score(rows).withColumn("distance_class", distance_class()).join(widths, CLASS, "left")
    value = clipped(F.col("predict"))
    width = F.when(value.isNotNull(), F.coalesce("half_width", F.lit(100.0)))
    return scored.withColumns({"predict": value, "half_width": width, "n_residuals": F.coalesce("n_residuals", F.lit(0)),
                               "lower": clipped(value - width), "upper": clipped(value + width)})


def imputation_uncertainty(spark: SparkSession, folder: str, max_distance: int = 1000) -> DataFrame:
    """Every gap that the model fills, with its value and an interval from errors at similar distances."""
    run = Run(spark, folder)
    found = with_intervals(ml.prediction_rows(run, max_distance), ml.model_search(run, max_distance))
    return found.select("source_sample", "chr", "start", "distance_class", F.col("predict").alias("methylation"), "n_residuals", "half_width", "lower", "upper")


def interval_holdout_eval(spark: SparkSession, folder: str, max_distance: int = 1000) -> DataFrame:
    """How often the intervals hold the truth at a tenth of the anchors, which neither models nor intervals have seen."""
    rest, held = ml.hold_out(Run(spark, folder), max_distance=max_distance)
    found = with_intervals(held, ml.models.search(rest)).where(F.col("predict").isNotNull())
    inside = clipped(F.col("methylation")).between(F.col("lower"), F.col("upper"))
    return found.groupBy("distance_class").agg(F.count("*").alias("n_holdout"), F.avg(inside.cast("double")).alias("share_inside"),
                                               F.avg(F.col("upper") - F.col("lower")).alias("mean_width"))
