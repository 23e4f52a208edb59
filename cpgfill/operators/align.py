"""Alignment of every sample to the usable site list, and the gap search on top of it.

The aligned table has one row per (sample, usable site): samples times sites rows,
mostly gaps. It is never shuffled. Sites and observations are each hash-partitioned
once by (chromosome, bucket), where a bucket is a run of 1 kb windows holding about a
fixed number of usable sites; the sample grid is made inside each site
partition by exploding the sample list, and the observations are merged into it by
a window over the union of both, partitioned by (sample, chromosome, bucket) and
ordered by position. Large cohorts are dealt into sample groups and every bucket is split
by group, so sites times samples per bucket stay bounded however many samples there are. The same sorted window stream then carries the neighbour search
(see :mod:`cpgfill.operators.neighbours`), so the grid is sorted exactly once.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpgfill.functions import bucket_of
from cpgfill.functions.columns import DEFAULT_BUCKET_WIDTH
from cpgfill.operators import neighbours as nb

SERIES = ("source_sample", "chr")
BUCKET = "_bkt"
PARTITION = ("chr", BUCKET)
OBS_FIELDS = ("strand", "avg", "sample", "total_coverage", "over")
ALIGNED_COLUMNS = ["source_sample", "chr", "start", "end", "strand", "avg", "sample", "total_coverage", "over"]

KIND_OBS = 1

FINE = "_fine"
FINE_WIDTH = 1_000
SITES_PER_BUCKET = 2_500
#: About how many sites the tasks of a run get each: several buckets, which evens out their sizes.
SITES_PER_TASK = 10_000
SAMPLES_PER_GROUP = 200
WINDOWS_PER_BLOCK = 1_000


def site_buckets_by_count(usable: DataFrame, sites_per_bucket: int = SITES_PER_BUCKET,
                          fine_width: int = FINE_WIDTH, windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """Maps each 1 kb window holding usable sites to a bucket of about ``sites_per_bucket`` sites.

    Buckets are runs of consecutive windows of one chromosome, cut by a running count
    of sites, so a bucket holds at most ``sites_per_bucket + fine_width`` sites however
    densely the sites cluster. The running count is taken in two steps, so no window
    spans a chromosome: within blocks of ``windows_per_block`` windows, plus each
    block's offset, a running sum over the per-block totals of the chromosome.
    """
    per_window = (usable.select("chr", F.floor(F.col("start") / fine_width).cast("long").alias(FINE))
                  .groupBy("chr", FINE).agg(F.count(F.lit(1)).alias("_n"))
                  .withColumn("_block", F.floor(F.col(FINE) / windows_per_block).cast("long")))
    within = F.coalesce(F.sum("_n").over(
        Window.partitionBy("chr", "_block").orderBy(FINE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = per_window.groupBy("chr", "_block").agg(F.sum("_n").alias("_total"))
    offsets = blocks.select("chr", "_block", F.coalesce(F.sum("_total").over(
        Window.partitionBy("chr").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    counted = per_window.withColumn("_within", within).join(offsets, ["chr", "_block"])
    before = F.col("_offset") + F.col("_within")
    return counted.select("chr", FINE, F.floor(before / sites_per_bucket).cast("long").alias(BUCKET))


def bucket_cuts(bucket_map: DataFrame, windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """The bucket map as one row per block of windows: where in the block each bucket begins.

    Its size depends on the length of the genome alone (about 3,000 rows for a human one),
    so it can always be broadcast.
    """
    block = F.floor(F.col(FINE) / windows_per_block).cast("long").alias("_block")
    starts = bucket_map.groupBy("chr", block, BUCKET).agg(F.min(FINE).alias("_from"))
    return starts.groupBy("chr", "_block").agg(
        F.array_sort(F.collect_list(F.struct("_from", BUCKET))).alias("_cuts"))


def with_bucket(df: DataFrame, cuts: DataFrame, fine_width: int = FINE_WIDTH,
                windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """Adds the bucket of each row's position, from the broadcast :func:`bucket_cuts`.

    Rows in blocks without usable sites are dropped: they can never meet a site.
    """
    fine = F.floor(F.col("start") / fine_width).cast("long")
    begun = F.filter("_cuts", lambda c: c["_from"] <= F.col(FINE))
    bucket = F.coalesce(F.try_element_at(begun, F.lit(-1))[BUCKET], F.col("_cuts")[0][BUCKET])
    return (df.withColumn(FINE, fine)
            .withColumn("_block", F.floor(F.col(FINE) / windows_per_block).cast("long"))
            .join(F.broadcast(cuts), ["chr", "_block"])
            .withColumn(BUCKET, bucket).drop(FINE, "_block", "_cuts"))


def partitioned(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partitions by (chromosome, bucket)."""
    return df.repartition(partitions, *PARTITION) if partitions else df.repartition(*PARTITION)


def split_sites(sites: DataFrame, groups: int) -> DataFrame:
    """Repeats every site once per sample group, each copy in that group's part of the bucket.

    Parts are numbered so that, within one group, they keep the order of the buckets.
    """
    group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_group")
    return sites.select("*", group).withColumn(BUCKET, F.col(BUCKET) * groups + F.col("_group")).drop("_group")


def split_observations(obs: DataFrame, groups: int) -> DataFrame:
    """Moves every observation to its sample group's part of the bucket."""
    group = F.crc32(F.col("source_sample").cast("binary")) % groups
    return obs.withColumn(BUCKET, F.col(BUCKET) * groups + group)


def bucketed(df: DataFrame, width: int, partitions: int | None = None) -> DataFrame:
    """Adds a fixed-width position bucket and hash-partitions by (chromosome, bucket).

    With an explicit partition count the partitioning is kept exactly (adaptive
    execution does not coalesce it), so cached sites, observations and carries stay
    co-partitioned.
    """
    return partitioned(df.withColumn(BUCKET, bucket_of("start", width)), partitions)


def masked(avg: Column, total_coverage: Column, over: Column, min_coverage: int) -> Column:
    """The value a site keeps for gap filling: null when coverage is too low or at the cap."""
    return (F.when(total_coverage < min_coverage, F.lit(None))
            .when(over >= 0, F.lit(None))
            .otherwise(avg))


def observations_on_list(sites_b: DataFrame, obs_b: DataFrame) -> DataFrame:
    """Observed sites whose (chr, start) is a usable site.

    Both inputs are partitioned by (chromosome, bucket), so this semi join is a
    window over their union and needs no shuffle of its own.
    """
    marks = sites_b.select("chr", BUCKET, "start", F.lit(True).alias("_site"))
    obs = obs_b.withColumn("_site", F.lit(False))
    both = obs.unionByName(marks, allowMissingColumns=True)
    listed = F.max(F.col("_site").cast("int")).over(Window.partitionBy("chr", BUCKET, "start"))
    return both.withColumn("_listed", listed).where(~F.col("_site") & (F.col("_listed") == 1)).drop(
        "_site", "_listed")


def _names(samples: Sequence[str], groups: int) -> Column:
    """The samples of a row's bucket: all of them, or those of its sample group."""
    def listed(names):
        return F.array(*[F.lit(s) for s in names]) if names else F.array().cast("array<string>")

    if groups == 1:
        return listed(samples)
    dealt = [[s for s in samples if zlib.crc32(s.encode()) % groups == g] for g in range(groups)]
    return F.array(*[listed(names) for names in dealt])[(F.col(BUCKET) % groups).cast("int")]


def sample_grid(sites_b: DataFrame, samples: Sequence[str], groups: int = 1) -> DataFrame:
    """Every usable site, with all its columns, once per sample; a narrow explode, so the partitioning stays."""
    return sites_b.select(F.explode(_names(samples, groups)).alias("source_sample"), *sites_b.columns)


def site_buckets(sites_b: DataFrame, samples: Sequence[str], groups: int = 1) -> DataFrame:
    """Every (sample, chromosome, bucket) that has usable sites: the carry domain."""
    return sites_b.select("chr", BUCKET).distinct().select(
        F.explode(_names(samples, groups)).alias("source_sample"), "chr", BUCKET)


def _stream(sites_b: DataFrame, obs_b: DataFrame, samples: Sequence[str], carries: DataFrame | None,
            groups: int) -> DataFrame:
    grid = (sample_grid(sites_b, samples, groups)
            .withColumn("_ord", F.col("start")).withColumn("_kind", F.lit(nb.KIND_ROW)))
    obs = (obs_b.select("source_sample", "chr", BUCKET, "start", *OBS_FIELDS)
           .withColumn("_ord", F.col("start")).withColumn("_kind", F.lit(KIND_OBS)))
    stream = grid.unionByName(obs, allowMissingColumns=True)
    if carries is not None:
        stream = stream.unionByName(carries, allowMissingColumns=True)
    return stream


def one_per_site(observed: DataFrame) -> DataFrame:
    """One observation per sample and position: the deepest, then the one of largest value and strand.

    Needed where strands are not merged, since two calls can then share a position. The
    choice comes before any search for neighbours, so all rows see the same anchor.
    """
    order = ["total_coverage", "avg", "strand"]
    rest = [c for c in observed.columns if c not in ("source_sample", "chr", "start", *order)]
    best = observed.groupBy("source_sample", "chr", "start").agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.select("source_sample", "chr", "start", "_best.*").select(*observed.columns)


# Observations are unique per site (see one_per_site); the further columns keep the order fixed.
MERGE_ORDER = ("_ord", "_kind", "total_coverage", "avg", "strand")


def _merge_observations(stream: DataFrame) -> DataFrame:
    """Moves each observation onto the grid row of the same site, drops the observation rows.

    An observation sorts directly before the grid row of its site, so ``lag`` finds it.
    The fill window that follows orders by a prefix of this order, so it needs no
    sort of its own.
    """
    w = Window.partitionBy(*SERIES, BUCKET).orderBy(*MERGE_ORDER)
    same = (F.lag("_kind").over(w) == KIND_OBS) & (F.lag("start").over(w) == F.col("start"))
    grid_row = F.col("_kind") == nb.KIND_ROW
    cols = [F.when(grid_row & same, F.lag(c).over(w)).otherwise(F.col(c)).alias(c) for c in OBS_FIELDS]
    others = [c for c in stream.columns if c not in OBS_FIELDS]
    return stream.select(*others, *cols).where(F.col("_kind") != KIND_OBS)


def aligned_sites(usable: DataFrame, observed: DataFrame, samples: Sequence[str],
                  bucket_width: int = DEFAULT_BUCKET_WIDTH, sites_b: DataFrame | None = None,
                  obs_b: DataFrame | None = None, groups: int = 1) -> DataFrame:
    """One row per (sample, usable site) with the sample's observation or nulls."""
    sites_b = sites_b if sites_b is not None else bucketed(usable, bucket_width)
    obs_b = obs_b if obs_b is not None else bucketed(observed, bucket_width)
    merged = _merge_observations(_stream(sites_b, obs_b, samples, None, groups))
    return merged.select(*ALIGNED_COLUMNS)


def find_gaps(usable: DataFrame, observed: DataFrame, samples: Sequence[str], *, min_coverage: int = 10,
              neighbours_before_mask: bool = False, bucket_width: int = DEFAULT_BUCKET_WIDTH,
              keep: Sequence[str] = (), sites_b: DataFrame | None = None,
              obs_b: DataFrame | None = None, partitions: int | None = None,
              groups: int = 1) -> DataFrame:
    """Aligns, masks unreliable sites and finds every row's nearest anchors.

    Fast mode (default): the mask comes first and anchors are the sites whose masked
    value is not null. With ``neighbours_before_mask`` (the machine-learning variant)
    every observed value is an anchor, so a masked site is its own neighbour, and the
    unmasked value is kept as ``methylation``. ``keep`` names extra grid columns to
    keep (``site_id``, or the bucket column for reports that group by site).
    ``sites_b`` / ``obs_b`` are the inputs already bucketed (see :func:`bucketed`)
    with ``partitions`` partitions, so the carries are partitioned to match; ``groups`` is
    the number of sample groups their buckets are split into.
    """
    sites_b = sites_b if sites_b is not None else bucketed(usable, bucket_width, partitions)
    obs_b = obs_b if obs_b is not None else bucketed(observed, bucket_width, partitions)

    def anchor_test(avg, cov, over):
        if neighbours_before_mask:
            return avg.isNotNull()
        return masked(avg, cov, over, min_coverage).isNotNull()

    listed = observations_on_list(sites_b, obs_b)
    anchors = listed.where(anchor_test(F.col("avg"), F.col("total_coverage"), F.col("over")))
    carries = nb.carry_rows(anchors, site_buckets(sites_b, samples, groups), SERIES, BUCKET, "start", "avg")
    carries = partitioned(carries, partitions)

    merged = _merge_observations(_stream(sites_b, obs_b, samples, carries, groups))
    is_anchor = (F.col("_kind") == nb.KIND_ROW) & anchor_test(F.col("avg"), F.col("total_coverage"), F.col("over"))
    pt = F.when(is_anchor, nb.point(F.col("start"), F.col("avg")))
    sources = (merged.withColumn("_b_src", F.coalesce(pt, F.col("_b_src")))
               .withColumn("_f_src", F.coalesce(pt, F.col("_f_src"))))
    filled = nb.finish(nb.fill_window(sources, SERIES, BUCKET, inclusive=True), "start")
    masked_avg = masked(F.col("avg"), F.col("total_coverage"), F.col("over"), min_coverage)
    extra = ["methylation"] if neighbours_before_mask else []
    if neighbours_before_mask:
        filled = filled.withColumn("methylation", F.col("avg"))
    return filled.withColumn("avg", masked_avg).select(
        "source_sample", "chr", "start", "end", "strand", "avg", *extra, "sample", "total_coverage", "over",
        "b_start", "f_start", "b_meth", "f_meth", "b_dist", "f_dist", *keep)


def anchor_distances(sites_b: DataFrame, obs_b: DataFrame, samples: Sequence[str], levels: Sequence[int], partitions: int,
                     groups: int = 1) -> DataFrame:
    """Every sample's usable sites with the distances to the nearest anchors for several minimum coverages at once.

    Column ``back{i}`` / ``ahead{i}`` belongs to the i-th of ``levels``: 0 at an anchor, null without an anchor on that side. All
    levels share one sort. As in :func:`find_gaps`, anchors beyond a bucket reach it by two carry rows.
    """
    numbers = range(len(levels))
    anchor = [masked(F.col("avg"), F.col("total_coverage"), F.col("over"), level).isNotNull() for level in levels]
    ends = observations_on_list(sites_b, obs_b).groupBy(*SERIES, BUCKET).agg(
        *[F.max(F.when(anchor[i], F.col("start"))).alias(f"_last{i}") for i in numbers],
        *[F.min(F.when(anchor[i], F.col("start"))).alias(f"_first{i}") for i in numbers])
    by_bucket = Window.partitionBy(*SERIES).orderBy(BUCKET)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = site_buckets(sites_b, samples, groups).join(ends, [*SERIES, BUCKET], "left").select(
        *SERIES, BUCKET, *[F.last(f"_last{i}", ignorenulls=True).over(earlier).alias(f"_b{i}") for i in numbers],
        *[F.expr(f"lead(_first{i}) IGNORE NULLS").over(by_bucket).alias(f"_f{i}") for i in numbers])
    places = F.array(F.struct(F.lit(nb.MIN_POS).alias("_ord"), F.lit(nb.KIND_CARRY_IN).alias("_kind")),
                     F.struct(F.lit(nb.MAX_POS).alias("_ord"), F.lit(nb.KIND_CARRY_OUT).alias("_kind")))
    carries = partitioned(carried.select("*", F.inline(places)), partitions)

    rows = _merge_observations(_stream(sites_b, obs_b, samples, carries, groups))
    here = [F.when((F.col("_kind") == nb.KIND_ROW) & anchor[i], F.col("start")) for i in numbers]
    w = Window.partitionBy(*SERIES, BUCKET).orderBy("_ord", "_kind")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The carry row before a bucket only tells of anchors before it, the one after it only of those after it.
    sources = rows.select("source_sample", "start", "_ord", "_kind", "chr", BUCKET, *[own.alias(f"_own{i}") for i, own in enumerate(here)],
                          *[F.coalesce(here[i], F.when(F.col("_kind") == nb.KIND_CARRY_IN, F.col(f"_b{i}"))).alias(f"_b{i}") for i in numbers],
                          *[F.coalesce(here[i], F.when(F.col("_kind") == nb.KIND_CARRY_OUT, F.col(f"_f{i}"))).alias(f"_f{i}") for i in numbers])
    found = sources.select("source_sample", "chr", "start", "_kind",
                           *[(F.col("start") - F.last(f"_b{i}", ignorenulls=True).over(so_far)).alias(f"back{i}") for i in numbers],
                           *[(F.coalesce(f"_own{i}", F.expr(f"lead(_f{i}) IGNORE NULLS").over(w)) - F.col("start")).alias(f"ahead{i}") for i in numbers])
    return found.where(F.col("_kind") == nb.KIND_ROW).drop("_kind")
