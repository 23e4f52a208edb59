"""Tests of two groups of samples, and their correction for many tests."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cpgfill.session import checkpointed

#: Groups whose values vary less than this can't be tested.
LEAST_VARIANCE = 1e-12


def two_sided_p(t: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """The probability of a value as far from 0 as ``t`` under Student's t distribution.

    It is the regularized incomplete beta function of x = freedom / (freedom + t²), here from its
    continued fraction, which converges fast on one side of the mean; the other side is its complement.
    """
    t, freedom = np.asarray(t, float), np.asarray(freedom, float)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    x, rest = freedom / (freedom + t * t), t * t / (freedom + t * t)
    a, b = freedom / 2, np.full_like(freedom, 0.5)
    with np.errstate(divide="ignore", invalid="ignore"):
        front = np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log(rest))
    swap = x > (a + 1) / (a + b + 2)
    a, b, x = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, rest, x)
    tiny = 1e-300
    c, d = np.ones_like(x), 1 / np.where(np.abs(1 - (a + b) * x / (a + 1)) < tiny, tiny, 1 - (a + b) * x / (a + 1))
    value = d.copy()
    for m in range(1, 500):
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 + step * d, 1 + step / c
            d = 1 / np.where(np.abs(d) < tiny, tiny, d)
            c = np.where(np.abs(c) < tiny, tiny, c)
            change = c * d
            value *= change
        if np.all(np.abs(change - 1) < 1e-15):
            break
    part = np.where(x > 0, front * value / a, 0.0)
    return np.clip(np.where(swap, 1 - part, part), 0.0, 1.0)


@F.pandas_udf(DoubleType())
def t_test_p(t: pd.Series, freedom: pd.Series) -> pd.Series:
    """Two-sided p-values; null where there is no statistic."""
    known = (t.notna() & freedom.notna()).to_numpy()
    p = pd.Series(np.nan, index=t.index)
    if known.any():
        p[known] = two_sided_p(t[known], freedom[known])
    return p.astype(object).where(known, None)


def welch(difference: Column, n: tuple[Column, Column], variance: tuple[Column, Column]) -> tuple[Column, Column]:
    """Welch's statistic and its degrees of freedom; null for a group of fewer than two values or without any variance."""
    testable = (n[0] >= 2) & (n[1] >= 2) & F.coalesce(F.greatest(*variance) >= LEAST_VARIANCE, F.lit(False))
    parts = [v / k for v, k in zip(variance, n, strict=True)]
    total = parts[0] + parts[1]
    freedom = total * total / (parts[0] * parts[0] / (n[0] - 1) + parts[1] * parts[1] / (n[1] - 1))
    return F.when(testable, difference / F.sqrt(total)), F.when(testable, freedom)


def with_q_values(tests: DataFrame, p: str = "p_value", name: str = "q_value") -> DataFrame:
    """Adds Benjamini and Hochberg's adjusted p-values, over all rows that have a p-value.

    Rows are dealt out by ranges of p. A row's rank is its rank in its range plus the rows of the ranges before,
    and the least adjusted value at or after it is that of its own range or of a later one.
    """
    ranges = checkpointed(tests.where(F.col(p).isNotNull()).repartitionByRange(p).withColumn("_range", F.spark_partition_id()))
    total = ranges.count()
    ranked = ranges.withColumn("_rank", F.row_number().over(Window.partitionBy("_range").orderBy(p)))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    # One row per range from here to the join.
    before = sizes.select("_range", F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    adjusted = ranked.join(F.broadcast(before), "_range").withColumn("_q", F.col(p) * total / (F.col("_rank") + F.col("_before")))
    least = adjusted.groupBy("_range").agg(F.min("_q").alias("_least"))
    later = least.select("_range", F.min("_least").over(Window.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    onwards = F.min("_q").over(Window.partitionBy("_range").orderBy(F.desc("_rank")))
    found = adjusted.withColumn("_own", onwards).join(F.broadcast(later), "_range").withColumn(name, F.least("_own", "_later", F.lit(1.0)))
    return found.select(*tests.columns, name).unionByName(tests.where(F.col(p).isNull()).withColumn(name, F.lit(None).cast("double")))
