"""CpG islands and their shores, from the sequence text of an assembly.

An island is made of windows rich in C and G in which CG is about as frequent as the two letters suggest. Sequences are
worked on in blocks of positions. Each block also gets the few bases beside it that its windows reach, so that
only the finished stretches, a few for each block, are joined across blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpgfill.operators.listbuild import placed_bases
from cpgfill.operators.sequences import KEY, by_block

WINDOW = 200
SHORE = 2000
BLOCK_BASES = 1_000_000


def island_bases(text: np.ndarray) -> np.ndarray:
    """Which letters (bytes; A, C, G, T or anything else) lie in a window that qualifies.

    At least half of a window is C or G, and CG stands there more than 0.6 times as often as expected by chance.
    """
    starts = len(text) - WINDOW + 1
    if starts <= 0:
        return np.zeros(len(text), bool)

    def counted(hits: np.ndarray, width: int) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])
        return (sums[width:] - sums[:-width])[:starts]

    is_c, is_g = text == ord("C"), text == ord("G")
    c, g = counted(is_c, WINDOW), counted(is_g, WINDOW)
    pairs = counted(is_c[:-1] & is_g[1:], WINDOW - 1)
    known = counted(is_c | is_g | (text == ord("A")) | (text == ord("T")), WINDOW)
    good = (known == WINDOW) & (2 * (c + g) >= WINDOW) & (5 * WINDOW * pairs > 3 * c * g)
    edges = np.zeros(len(text) + 1, np.int64)
    edges[:starts] += good
    edges[WINDOW:] -= good
    return np.cumsum(edges[:-1]) > 0


def _stretches(placed: DataFrame, block_bases: int) -> DataFrame:
    """Stretches of island bases within each block of a sequence."""
    reach = WINDOW - 1

    def found(chr: str, sequence: int, start: int, text: np.ndarray) -> pa.Table:
        inside = np.concatenate([[False], island_bases(text)[reach:-reach], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + start
        n = len(edges) // 2
        return pa.table({"chr": pa.array([chr] * n, pa.string()), "sequence": pa.array([sequence] * n, pa.int64()), "start": edges[::2], "end": edges[1::2]})

    return by_block(placed, found, "chr string, sequence long, start long, end long", block_bases, reach, reach)


def islands_and_shores(lines: DataFrame, block_bases: int = BLOCK_BASES) -> DataFrame:
    """Every island of the assembly, and the stretches at most ``SHORE`` bases from one: chr, start, end, kind.

    Sequences of the same name are handled each on its own, and equal rows appear once.
    """
    placed = placed_bases(lines)
    ordered = Window.partitionBy(*KEY).orderBy("start")
    opens = F.coalesce(F.col("start") > F.lag("end").over(ordered), F.lit(True))
    stretches = _stretches(placed, block_bases).withColumn("opens", opens.cast("long"))
    islands = stretches.withColumn("number", F.sum("opens").over(ordered)).groupBy(*KEY, "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))

    lengths = placed.groupBy(*KEY).agg(F.max(F.col("offset") + F.col("n")).alias("length"))
    between = islands.join(lengths, KEY).withColumns({"before": F.lag("end").over(ordered), "after": F.lead("start").over(ordered)})
    start, end = F.col("start"), F.col("end")
    # A gap that both islands' shores fill belongs to the island before it.
    joined = lambda gap: F.coalesce(gap <= 2 * SHORE, F.lit(False))
    left = F.when(~joined(start - F.col("before")), F.struct(F.greatest(start - SHORE, F.lit(0)).alias("start"), start.alias("end"), F.lit("shore").alias("kind")))
    right = F.struct(end.alias("start"), F.when(joined(F.col("after") - end), F.col("after")).otherwise(F.least(end + SHORE, "length")).alias("end"), F.lit("shore").alias("kind"))
    island = F.struct(start.alias("start"), end.alias("end"), F.lit("island").alias("kind"))
    return between.select("chr", F.inline(F.array_compact(F.array(island, left, right)))).where("start < end").distinct()
