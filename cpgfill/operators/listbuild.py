"""Building the two lists that every run needs: all CpG sites, and the sites to leave out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpgfill.functions import bucket_of, normalise_chr
from cpgfill.functions.columns import DEFAULT_BUCKET_WIDTH

EXCLUDING_KINDS = ("snp", "repeat", "blacklist_region", "low_mappability")
PIECE_BASES = 200
LINES_PER_BLOCK = 100_000


def placed_bases(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Short pieces of every sequence with their places, from sequence text (``line_no``, ``line``).

    A line starting with ``>`` opens a sequence, named up to the first white space; the lines
    up to the next one hold its bases, in either case. Lines before the first ``>`` are ignored.
    ``sequence`` tells sequences of the same name apart, ``offset`` is the place of the first of
    the piece's ``n`` bases, and ``text`` is the piece with the base after it, if its sequence goes on.

    Lines are cut into short pieces and worked on in blocks of line numbers. What a block needs
    from the others (bases before it, the open sequence, the base after it) comes from a summary
    of one row per block, so no task reads a whole sequence unless it stands on a single line.
    """
    is_header = F.col("line").startswith(">")
    bases = F.upper(F.translate("line", " \t\r", ""))
    pieces = F.when(is_header, F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(bases, F.lit(f"(?s).{{1,{PIECE_BASES}}}"), F.lit(0)))
    rows = (lines.select("line_no", F.floor(F.col("line_no") / lines_per_block).cast("long").alias("block"),
                         F.when(is_header, normalise_chr(F.regexp_extract("line", r"^>([^ \t\r]*)", 1))).alias("name"),
                         F.posexplode(pieces).alias("part", "piece"))
            .withColumn("n", F.length("piece").cast("long"))
            .withColumn("first", F.substring("piece", 1, 1)))
    ordered = Window.partitionBy("block").orderBy("line_no", "part")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("at", F.sum("n").over(so_far) - F.col("n"))
    opened = F.when(F.col("name").isNotNull(), F.struct("name", "at"))
    placed = (placed.withColumn("opened", F.last(opened, ignorenulls=True).over(so_far))
              .withColumn("next", F.lead("first").over(ordered)))

    in_order = F.struct("line_no", "part")
    summary = placed.groupBy("block").agg(
        F.sum("n").alias("total"), F.min_by("first", in_order).alias("block_first"),
        F.max_by("opened", in_order).alias("block_opened"))
    blocks = Window.orderBy("block")
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    last_opened = F.when(F.col("block_opened").isNotNull(), F.struct(
        F.col("block_opened.name").alias("name"), (F.col("block_opened.at") + F.col("before")).alias("at")))
    summary = summary.select("block", "before", F.last(last_opened, ignorenulls=True).over(earlier).alias("carried"),
                             F.lead("block_first").over(blocks).alias("after"))

    here = F.struct(F.col("opened.name").alias("name"), (F.col("opened.at") + F.col("before")).alias("at"))
    joined = (placed.join(summary, "block")
              .withColumn("sequence", F.when(F.col("opened").isNotNull(), here).otherwise(F.col("carried")))
              .withColumn("text", F.concat("piece", F.coalesce("next", "after", F.lit("")))))
    return joined.where((F.col("n") > 0) & F.col("sequence").isNotNull()).select(
        F.col("sequence.name").alias("chr"), F.col("sequence.at").alias("sequence"),
        (F.col("before") + F.col("at") - F.col("sequence.at")).alias("offset"), "n", "piece", "text")


def sites_of_assembly(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Every C directly followed by a G in the sequences of an assembly (see :func:`placed_bases`).

    Sites across line breaks count, sites across sequences do not. Sequences that share a name share their rows.
    """
    pairs = F.filter(F.sequence(F.lit(1), F.col("n").cast("int")),
                     lambda i: F.col("text").substr(i, F.lit(2)) == "CG")
    start = F.col("offset") + F.col("i") - 1
    return (placed_bases(lines, lines_per_block).where(F.col("text").contains("CG"))
            .select("chr", "offset", F.explode(pairs).alias("i"))
            .select("chr", start.alias("start"), (start + 2).alias("end")).distinct())


def sites_in_regions(sites: DataFrame, regions: DataFrame, kinds: Sequence[str] = EXCLUDING_KINDS,
                     bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Sites with a base in a region of one of the ``kinds``, with the kinds that touch them.

    A site is touched when, among the regions of a kind that start before its end, the greatest
    end lies beyond its start. That is a running maximum along the chromosome, so nested and
    repeated regions never multiply rows. It runs per bucket of positions; the maximum of the
    buckets before comes from a summary of one row per bucket.
    """
    kinds = sorted(set(kinds))
    reach = [f"_reach{i}" for i in range(len(kinds))]
    found = regions.where(F.col("kind").isin(*kinds) & (F.col("end") > F.col("start"))).select(
        normalise_chr("chr").alias("chr"), F.col("start").alias("_ord"), F.lit(False).alias("_site"),
        *[F.when(F.col("kind") == k, F.col("end")).alias(r) for k, r in zip(kinds, reach)])
    listed = sites.select("chr", "start", (F.col("end") - 1).alias("_ord"), F.lit(True).alias("_site"))
    stream = listed.unionByName(found, allowMissingColumns=True).withColumn("_bkt", bucket_of("_ord", bucket_width))

    earlier = Window.partitionBy("chr").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = (stream.groupBy("chr", "_bkt").agg(*[F.max(r).alias(r) for r in reach])
               .select("chr", "_bkt", *[F.max(r).over(earlier).alias(f"{r}_before") for r in reach]))
    so_far = (Window.partitionBy("chr", "_bkt").orderBy("_ord", "_site")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    here = stream.select("chr", "_bkt", "start", "_site", *[F.max(r).over(so_far).alias(r) for r in reach])
    touched = [F.coalesce(F.greatest(r, f"{r}_before") > F.col("start"), F.lit(False)).alias(r) for r in reach]
    per_site = (here.where("_site").join(carried, ["chr", "_bkt"]).select("chr", "start", *touched)
                .groupBy("chr", "start").agg(*[F.max(r).alias(r) for r in reach]))
    reasons = F.filter(F.array(*[F.when(F.col(r), F.lit(k)) for k, r in zip(kinds, reach)]), lambda x: x.isNotNull())
    return per_site.select("chr", "start", reasons.alias("reasons")).where(F.size("reasons") > 0)
