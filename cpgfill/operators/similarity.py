"""Pairwise agreement of samples on the sites both measured.

Pairs of samples are formed inside each (chromosome, bucket) part of the anchors,
never per site: each part becomes a small sites-by-samples matrix in pandas, and
matrix products give, for every pair of samples at once, the sums the statistics
need (count, sum of absolute differences, sums, squares, cross products). The
per-part sums are then added up by a group-by over sample pairs. A part holds at
most one value per sample per site of one bucket, so its size is bounded by the
bucket width whatever the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_SUMS = ("n", "abs_diff", "sx", "sy", "sxx", "syy", "sxy", "min_x", "max_x", "min_y", "max_y")
PAIR_SCHEMA = ("sample_a string, sample_b string, n long, abs_diff double, sx double, sy double, "
               "sxx double, syy double, sxy double, min_x double, max_x double, min_y double, max_y double")


def _pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    wide = pdf.pivot_table(index="start", columns="source_sample", values="avg", aggfunc="first")
    names = sorted(wide.columns)
    wide = wide[names]
    x = wide.to_numpy(dtype=float)
    present = ~np.isnan(x)
    m = present.astype(float)
    v = np.where(present, x, 0.0)
    n = m.T @ m
    sx = v.T @ m
    sxx = (v * v).T @ m
    sxy = v.T @ v
    k = len(names)
    rows = []
    for a in range(k):
        both = present[:, a:a + 1] & present[:, a + 1:]
        if not both.any():
            continue
        diffs = np.where(both, np.abs(x[:, a:a + 1] - x[:, a + 1:]), 0.0).sum(axis=0)
        xa = np.where(both, x[:, a:a + 1], np.nan)
        xb = np.where(both, x[:, a + 1:], np.nan)
        counts = both.sum(axis=0)
        for j in np.nonzero(counts)[0]:
            b = a + 1 + j
            rows.append((names[a], names[b], int(n[a, b]), float(diffs[j]), float(sx[a, b]), float(sx[b, a]),
                         float(sxx[a, b]), float(sxx[b, a]), float(sxy[a, b]),
                         float(np.nanmin(xa[:, j])), float(np.nanmax(xa[:, j])),
                         float(np.nanmin(xb[:, j])), float(np.nanmax(xb[:, j]))))
    return pd.DataFrame(rows, columns=["sample_a", "sample_b", *PAIR_SUMS])


def sample_similarity(anchors: DataFrame, part: tuple[str, ...] = ("chr", "_bkt")) -> DataFrame:
    """Per pair of samples (a < b): shared anchor sites, mean absolute difference and Pearson r.

    ``anchors`` holds ``source_sample``, the ``part`` columns, ``start`` and ``avg``.
    """
    sums = (anchors.select("source_sample", *part, "start", "avg")
            .groupBy(*part).applyInPandas(_pair_sums, PAIR_SCHEMA))
    tot = sums.groupBy("sample_a", "sample_b").agg(
        F.sum("n").alias("n"), F.sum("abs_diff").alias("abs_diff"), F.sum("sx").alias("sx"),
        F.sum("sy").alias("sy"), F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"),
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"))
    n = F.col("n")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    constant = (F.col("min_x") == F.col("max_x")) | (F.col("min_y") == F.col("max_y"))
    pearson = F.when((n >= 2) & ~constant, F.try_divide(cov, F.sqrt(vx * vy)))
    return tot.select("sample_a", "sample_b", n.alias("n_shared"), (F.col("abs_diff") / n).alias("mean_abs_diff"),
                      pearson.alias("pearson"))
