"""Sums over regions that overlap and nest, without a row for each pair of site and region.

The starts and ends of all regions cut a chromosome into pieces. No region begins or ends inside a piece, so
values are first added up by piece. With running sums over the pieces of a chromosome, a region's sum is the one before
its end less the one before its start: two lookups for each region, however many sites or other regions it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpgfill.functions import bucket_of, normalise_chr
from cpgfill.functions.columns import DEFAULT_BUCKET_WIDTH
from cpgfill.operators import neighbours as nb

PIECE = "piece"


def _last_before(rows: DataFrame, marks: DataFrame, pos: str, or_at: bool, name: str) -> DataFrame:
    """Adds ``name``: the last position of ``marks`` (chr, mark) before each row's ``pos``, or at it.

    Positions are doubled to place a mark before or after a row at the same base.
    """
    both = rows.withColumn("_at", F.col(pos) * 2 + (1 if or_at else 0)).withColumn("_mark", F.lit(None).cast("long")).unionByName(
        marks.select("chr", (F.col("mark") * 2 + (0 if or_at else 1)).alias("_at"), F.col("mark").alias("_mark")), allowMissingColumns=True)
    found = nb.nearest_anchors(both.withColumn("_part", bucket_of("_at", 2 * DEFAULT_BUCKET_WIDTH)), series=("chr",), bucket="_part", pos="_at",
                               value="_mark", is_anchor=F.col("_mark").isNotNull())
    return found.where(F.col("_mark").isNull()).select(*rows.columns, F.col("b_meth").alias(name))


def placed(regions: DataFrame) -> DataFrame:
    """Regions with their chromosome spelled as in the site list."""
    return regions.withColumn("chr", normalise_chr("chr"))


def with_pieces(sites: DataFrame, regions: DataFrame) -> DataFrame:
    """Adds to each site the piece it lies in, named after its first base; null before the first region."""
    cuts = regions.select("chr", F.explode(F.array("start", "end")).alias("mark")).distinct()
    return _last_before(sites, cuts, "start", True, PIECE)


def region_sums(by_piece: DataFrame, pieces: DataFrame, regions: DataFrame, series: str, columns: list[str]) -> DataFrame:
    """Sums of ``columns`` per ``series`` and region_id, from sums per series, chromosome and piece.

    Every series must have a row for each of ``pieces`` (chr, piece). Regions without any piece have no rows.
    """
    bounds = regions.select("chr", F.explode(F.array("start", "end")).alias("bound")).distinct()
    bounds = _last_before(bounds, pieces.select("chr", F.col(PIECE).alias("mark")), "bound", False, PIECE)
    ends = regions.select("region_id", "chr", F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("end").alias("bound")),
                                                              F.struct(F.lit(-1).alias("sign"), F.col("start").alias("bound")))))
    lookups = ends.join(bounds.where(F.col(PIECE).isNotNull()), ["chr", "bound"]).groupBy("region_id", "chr", PIECE).agg(F.sum("sign").alias("sign"))
    so_far = Window.partitionBy(series, "chr").orderBy(PIECE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = by_piece.select(series, "chr", PIECE, *[F.sum(column).over(so_far).alias(column) for column in columns])
    # A region without sites has both lookups in one piece, where they cancel out.
    return running.join(lookups.where(F.col("sign") != 0), ["chr", PIECE]).groupBy(series, "region_id").agg(
        *[F.sum(F.col("sign") * F.col(column)).alias(column) for column in columns])
