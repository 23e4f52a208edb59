"""The site list: which CpG sites the gap filling aligns to, and checks of the list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpgfill.functions import bucket_of, normalise_chr
from cpgfill.functions.columns import DEFAULT_BUCKET_WIDTH, SEX_CHROMOSOMES
from cpgfill.operators import neighbours as nb

SITE_RULES = ["duplicate_position", "width", "prefixed_chr", "overlap"]


def usable_sites(sites: DataFrame, excluded: DataFrame | None = None,
                 drop_chromosomes=SEX_CHROMOSOMES, normalise_names: bool = False) -> DataFrame:
    """Listed sites less the dropped chromosomes and less exactly matching exclusions.

    Matching is exact and case-sensitive, so an exclusion spelled ``chr5`` excludes
    nothing; with ``normalise_names`` both lists first lose their ``chr`` prefix, as the
    calls do. The anti join is left to the planner: it broadcasts the exclusion list
    while its file statistics are small, and shuffles both sides otherwise.
    """
    if normalise_names:
        sites = sites.withColumn("chr", normalise_chr("chr"))
        excluded = excluded.withColumn("chr", normalise_chr("chr")) if excluded is not None else None
    keep = sites.where(~F.col("chr").isin(*drop_chromosomes)) if drop_chromosomes else sites
    if excluded is not None:
        keep = keep.join(excluded.select("chr", "start"), ["chr", "start"], "left_anti")
    return keep.select("site_id", "chr", "start", "end")


def neighbouring_positions(sites: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each distinct listed position with the previous and next listed position of its chromosome.

    Uses the bucketed neighbour search, so no task holds a whole chromosome.
    """
    pos = (sites.select("chr", "start").distinct()
           .withColumn("_bkt", bucket_of("start", bucket_width)))
    found = nb.nearest_anchors(pos, series=("chr",), bucket="_bkt", pos="start", value="start",
                               is_anchor=F.lit(True), inclusive=False,
                               names={"b_start": "prev_start", "f_start": "next_start"})
    return found.select("chr", "start", "prev_start", "next_start")


def site_list_problems(sites: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Sites that break a rule of a clean site list, with the rules broken, in order.

    Neighbouring positions come from the bucketed neighbour search, so overlap
    detection never pairs the sites of a chromosome.
    """
    counts = sites.groupBy("chr", "start").agg(F.count(F.lit(1)).alias("_n_same"))
    near = neighbouring_positions(sites, bucket_width).join(counts, ["chr", "start"])
    df = sites.select("site_id", "chr", "start", "end").join(near, ["chr", "start"])
    checks = [
        ("duplicate_position", F.col("_n_same") > 1),
        ("width", F.col("end") != F.col("start") + 2),
        ("prefixed_chr", F.lower(F.col("chr")).startswith("chr")),
        ("overlap", F.coalesce(F.col("start") - F.col("prev_start") == 1, F.lit(False))
         | F.coalesce(F.col("next_start") - F.col("start") == 1, F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return (df.select("site_id", "chr", "start", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def site_list_summary(sites: DataFrame, excluded: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                      wide_gap: int = 1000) -> DataFrame:
    """Per chromosome of the site list: sites, exclusions, usable sites and wide spacing."""
    gaps = neighbouring_positions(sites, bucket_width).select(
        "chr", (F.col("start") - F.col("prev_start")).alias("gap"))
    gap_stats = gaps.groupBy("chr").agg(
        F.count(F.when(F.col("gap") > wide_gap, 1)).alias("n_gaps_over_1000"),
        F.max("gap").alias("max_gap"))
    excl = excluded.select("chr", "start").distinct().withColumn("_excl", F.lit(True))
    flagged = sites.join(excl, ["chr", "start"], "left")
    counts = flagged.groupBy("chr").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count(F.when(F.col("_excl"), 1)).alias("n_excluded"))
    usable = usable_sites(sites, excluded).groupBy("chr").agg(F.count(F.lit(1)).alias("n_usable"))
    return (counts.join(gap_stats, "chr").join(usable, "chr", "left")
            .select("chr", "n_sites", F.col("chr").isin(*SEX_CHROMOSOMES).alias("dropped"),
                    "n_excluded", F.coalesce(F.col("n_usable"), F.lit(0)).alias("n_usable"),
                    "n_gaps_over_1000", "max_gap"))


def exclusion_list_check(excluded: DataFrame, sites: DataFrame) -> DataFrame:
    """Exclusion entries that match no listed site or that are listed more than once."""
    entries = excluded.groupBy("chr", "start").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.array_sort(F.collect_set("reason")).alias("reasons"))
    listed = sites.select("chr", "start").distinct().withColumn("_listed", F.lit(True))
    return (entries.join(listed, ["chr", "start"], "left")
            .select("chr", "start", "n_entries",
                    F.coalesce(F.col("_listed"), F.lit(False)).alias("matches_site"),
                    F.lower(F.col("chr")).startswith("chr").alias("prefixed"),
                    "reasons")
            .where(~F.col("matches_site") | (F.col("n_entries") > 1)))
