"""Fast-mode gap filling: distance-weighted linear interpolation between two anchors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IMPUTED = "imputed"
RESULT_COLUMNS = ["source_sample", "chr", "start", "end", "strand", "sample", "methylation", "total_coverage"]


def within_reach(max_distance: int) -> Column:
    """Both neighbours exist and lie at most ``max_distance`` away (limits inclusive).

    A limit of 0 or less switches the test off.
    """
    if max_distance <= 0:
        return F.lit(True)
    return F.coalesce((F.col("b_dist") <= max_distance) & (F.col("f_dist") <= max_distance), F.lit(False))


def interpolated(b_meth="b_meth", f_meth="f_meth", b_dist="b_dist", f_dist="f_dist") -> Column:
    """``(b_meth * f_dist + f_meth * b_dist) / (b_dist + f_dist)``; null when a term is null.

    At an anchor both distances are 0, so the division is a ``try_divide``.
    """
    num = F.col(b_meth) * F.col(f_dist) + F.col(f_meth) * F.col(b_dist)
    return F.try_divide(num, F.col(b_dist) + F.col(f_dist))


def fast_impute(gaps: DataFrame, max_distance: int = 1000) -> DataFrame:
    """Result rows of fast mode: anchors as measured, reachable gaps interpolated.

    Rows beyond the distance limit are dropped. No rounding and no clipping.
    """
    anchor = F.col("avg").isNotNull()
    return (gaps.where(within_reach(max_distance))
            .select("source_sample", "chr", "start", "end", "strand",
                    F.when(anchor, F.col("source_sample")).otherwise(F.lit(IMPUTED)).alias("sample"),
                    F.when(anchor, F.col("avg")).otherwise(interpolated()).alias("methylation"),
                    "total_coverage"))
