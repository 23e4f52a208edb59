"""Nearest anchors of an ordered, irregular series: an as-of lookup in both directions.

For every row of a series (for example one sample's sites on one chromosome, ordered
by position) this finds the nearest *anchor* at or before it and at or after it.

A plain window over the whole series would put a chromosome of the largest sample
into one task. Instead each series is cut into fixed-width position buckets and the
window runs per bucket. Anchors from outside a bucket reach it through two *carry
rows* per bucket: one sorted before its first row, holding the last anchor of all
earlier buckets, and one after its last row, holding the first anchor of all later
buckets. The carries come from a per-bucket summary of the anchors (one row per
bucket), which is small next to the series and is windowed on its own.

The backward search uses ``last(..., ignorenulls)`` over a frame that ends at the
current row, and the forward search ``lead(...) IGNORE NULLS``; both are linear.
A frame running to ``unboundedFollowing`` is never used: it is quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_POS = -(2**63)
MAX_POS = 2**63 - 1

# Row kinds in a window stream, in the order they sort at equal position.
KIND_CARRY_IN = 0
KIND_ROW = 2
KIND_CARRY_OUT = 3


def point(pos: Column, value: Column) -> Column:
    """A (position, value) pair, the unit the neighbour search carries."""
    return F.struct(pos.cast("long").alias("pos"), value.alias("val"))


def bucket_summary(anchors: DataFrame, series: Sequence[str], bucket: str, pos: str, value: str) -> DataFrame:
    """Per series and bucket: position and value of its first and last anchor.

    Numeric buffers only (``min``, ``max``, ``min_by``, ``max_by``), so this is a hash
    aggregate with map-side partial aggregation.
    """
    return anchors.groupBy(*series, bucket).agg(
        F.max(pos).alias("_last_pos"), F.max_by(value, pos).alias("_last_val"),
        F.min(pos).alias("_first_pos"), F.min_by(value, pos).alias("_first_val"))


def carry_rows(anchors: DataFrame, domain: DataFrame, series: Sequence[str], bucket: str,
               pos: str, value: str) -> DataFrame:
    """Two rows per bucket of ``domain``: the anchor just before the bucket and just after it.

    ``domain`` lists every (series, bucket) that has rows; buckets without anchors
    still need carries. Rows have ``_ord``, ``_kind``, ``_b_src`` and ``_f_src``.
    """
    summary = bucket_summary(anchors, series, bucket, pos, value)
    keyed = domain.select(*series, bucket).distinct().join(summary, [*series, bucket], "left")
    last_pt = F.when(F.col("_last_pos").isNotNull(), point(F.col("_last_pos"), F.col("_last_val")))
    first_pt = F.when(F.col("_first_pos").isNotNull(), point(F.col("_first_pos"), F.col("_first_val")))
    ws = Window.partitionBy(*series).orderBy(bucket)
    carried = (keyed.select(*series, bucket, last_pt.alias("_lp"), first_pt.alias("_fp"))
               .select(*series, bucket,
                       F.last("_lp", ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1))
                       .alias("_in"),
                       F.expr("lead(_fp) IGNORE NULLS").over(ws).alias("_out")))
    point_type = carried.schema["_in"].dataType
    none_pt = F.lit(None).cast(point_type)
    # Both carries of a bucket come from one row, so the summary is computed once.
    pair = F.array(
        F.struct(F.lit(MIN_POS).alias("_ord"), F.lit(KIND_CARRY_IN).alias("_kind"),
                 F.col("_in").alias("_b_src"), none_pt.alias("_f_src")),
        F.struct(F.lit(MAX_POS).alias("_ord"), F.lit(KIND_CARRY_OUT).alias("_kind"),
                 none_pt.alias("_b_src"), F.col("_out").alias("_f_src")))
    return (carried.select(*series, bucket, F.explode(pair).alias("_c"))
            .select(*series, bucket, "_c._ord", "_c._kind", "_c._b_src", "_c._f_src")
            .where(F.col("_b_src").isNotNull() | F.col("_f_src").isNotNull()))


def fill_window(stream: DataFrame, series: Sequence[str], bucket: str, inclusive: bool = True) -> DataFrame:
    """Runs the per-bucket search over a stream of rows and carry rows.

    ``_b_src`` / ``_f_src`` hold a row's own anchor point (or a carry); the result
    adds ``_b`` and ``_f``, the nearest points before and after. With ``inclusive``
    a row that is itself an anchor is its own neighbour on both sides.
    """
    w = Window.partitionBy(*series, bucket).orderBy("_ord", "_kind")
    back = F.last("_b_src", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    fwd = F.expr("lead(_f_src) IGNORE NULLS").over(w)
    if inclusive:
        fwd = F.coalesce(F.col("_f_src"), fwd)
    return stream.withColumn("_b", back).withColumn("_f", fwd)


def finish(filled: DataFrame, pos: str, names: dict | None = None) -> DataFrame:
    """Turns ``_b`` / ``_f`` into the neighbour columns and drops the helpers."""
    n = {"b_start": "b_start", "f_start": "f_start", "b_meth": "b_meth", "f_meth": "f_meth",
         "b_dist": "b_dist", "f_dist": "f_dist"}
    n.update(names or {})
    return (filled.where(F.col("_kind") == KIND_ROW)
            .withColumn(n["b_start"], F.col("_b.pos"))
            .withColumn(n["f_start"], F.col("_f.pos"))
            .withColumn(n["b_meth"], F.col("_b.val"))
            .withColumn(n["f_meth"], F.col("_f.val"))
            .withColumn(n["b_dist"], F.col(pos) - F.col("_b.pos"))
            .withColumn(n["f_dist"], F.col("_f.pos") - F.col(pos))
            .drop("_b", "_f", "_b_src", "_f_src", "_ord", "_kind"))


def nearest_anchors(rows: DataFrame, *, series: Sequence[str], bucket: str, pos: str, value: str,
                    is_anchor: Column, inclusive: bool = True, carry_partition: Sequence[str] | None = None,
                    names: dict | None = None) -> DataFrame:
    """Adds the nearest anchor at or before and at or after each row of each series.

    ``rows`` must hold ``series``, ``bucket`` and ``pos``; ``is_anchor`` marks the
    rows that may serve as neighbours, with ``value`` their value. With
    ``inclusive=False`` a row never is its own neighbour (the previous and next
    anchor strictly). Positions must be unique within a series. Output columns are
    ``b_start, f_start, b_meth, f_meth, b_dist, f_dist`` unless renamed by ``names``.
    ``carry_partition`` names the columns ``rows`` is already hash-partitioned by, so
    the carries can be partitioned alike and the window needs no further shuffle.
    """
    flagged = rows.withColumn("_is_anchor", is_anchor)
    anchors = flagged.where(F.col("_is_anchor")).select(*series, bucket, pos, value)
    domain = rows.select(*series, bucket)
    carries = carry_rows(anchors, domain, series, bucket, pos, value)
    if carry_partition:
        carries = carries.repartition(*carry_partition)
    pt = F.when(F.col("_is_anchor"), point(F.col(pos), F.col(value)))
    body = (flagged.withColumn("_ord", F.col(pos).cast("long")).withColumn("_kind", F.lit(KIND_ROW))
            .withColumn("_b_src", pt).withColumn("_f_src", pt).drop("_is_anchor"))
    stream = body.unionByName(carries, allowMissingColumns=True)
    return finish(fill_window(stream, series, bucket, inclusive), pos, names)


def ordinal_in_series(rows: DataFrame, *, series: Sequence[str], bucket: str, pos: str,
                      name: str = "ordinal") -> DataFrame:
    """Numbers the rows of each series 1, 2, ... by position, without a whole-series window.

    Rows are numbered within their bucket; each bucket's offset is the number of rows
    in earlier buckets of the series, a running sum over the per-bucket counts.
    """
    counts = rows.groupBy(*series, bucket).agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy(*series).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*series, bucket, F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*series, bucket).orderBy(pos))
    return (rows.withColumn("_local", local).join(offsets, [*series, bucket])
            .withColumn(name, F.col("_local") + F.col("_offset")).drop("_local", "_offset"))


def top_k(rows: DataFrame, *, group: Sequence[str], order: Sequence, k: int, split: Sequence,
          name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k, exact, in several steps.

    ``split`` is a list of finer keys, finest first (or one list of keys). Each step
    keeps the first ``k`` rows of each (group, keys) part; a coarser part's top ``k``
    is among those of its finer parts, so no step ranks more than ``k`` rows per part
    of the step before it, and the last, per-group ranking sees ``k`` per coarsest part.
    """
    levels = [list(split)] if split and isinstance(split[0], str) else [list(x) for x in split]
    current = rows
    for keys in levels:
        w = Window.partitionBy(*group, *keys).orderBy(*order)
        current = current.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
    return (current.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
            .where(F.col(name) <= k))
