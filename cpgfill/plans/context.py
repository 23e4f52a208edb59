"""Shared building blocks of the jobs over one data folder.

Each property is a DataFrame built when it is first asked for. Most are lazy; the bucketed
sites and observations and the merged-site checkpoint are computed at once, so building a job
already runs a few Spark jobs.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.functions.columns import DEFAULT_BUCKET_WIDTH, bucket_of
from cpgfill.operators import align, calls, coverage, sites, strands
from cpgfill.session import checkpointed, parts_for
from cpgfill.sources import Tables


def _kept(df: DataFrame, version: str) -> DataFrame:
    """Persists and fills the cache at once.

    Only a filled cache reports its final hash partitioning to the plans that
    read it, which lets the window over the sample grid skip a shuffle. Spark reuses a
    cache for any equal plan, also after the files under it were replaced. ``version``
    becomes part of the plan (as a condition that is always true), so caches are shared
    only between runs that read the same version of the input.
    """
    df = df.where(F.lit(version).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


class NoSampleFiles(ValueError):
    """Raised when a run finds no call file to work on."""


class Run:
    """The inputs and intermediate tables of one run over a data folder."""

    def __init__(self, spark: SparkSession, folder: str, *, min_coverage: int = 10,
                 bucket_width: int = DEFAULT_BUCKET_WIDTH, sample_calls: DataFrame | None = None,
                 observed: DataFrame | None = None, samples: list[str] | None = None,
                 sites: DataFrame | None = None, excluded: DataFrame | None = None,
                 single_strand: str = "drop", cap_permille: int | None = coverage.CAP_PERMILLE,
                 sites_per_bucket: int | None = align.SITES_PER_BUCKET,
                 samples_per_group: int | None = align.SAMPLES_PER_GROUP, base: "Run | None" = None):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.min_coverage = min_coverage
        self.bucket_width = bucket_width
        self._sample_calls = sample_calls
        self._observed = observed
        self._samples = samples
        self._sites = sites
        self.sites_per_bucket = sites_per_bucket
        # None keeps all samples of a bucket together, for reports that compare them site by site.
        self.samples_per_group = samples_per_group
        self._version = uuid.uuid4().hex
        self._further_sites: list[DataFrame] = []
        # A run over the same folder whose site-list side (usable sites, bucket cuts,
        # bucketed sites) this run shares instead of building its own.
        self._base = base
        # Without a site count per bucket, buckets are fixed position windows.
        self._fixed_width = sites_per_bucket is None
        self.single_strand = single_strand
        self.cap_permille = cap_permille
        self._excluded = excluded

    @cached_property
    def sample_calls(self) -> DataFrame:
        """Current per-strand calls of every sample, chromosome normalised."""
        if self._sample_calls is not None:
            return self._sample_calls
        return calls.calls_for_imputation(self.tables.meth_calls())

    @cached_property
    def call_parts(self) -> int:
        """Into how many parts the calls are dealt to merge their strands."""
        return parts_for(self.tables.meth_calls() if self._sample_calls is None else self._sample_calls)

    @cached_property
    def samples(self) -> list[str]:
        if self._samples is not None:
            names = self._samples
        elif self._sample_calls is None:
            names = calls.delivered_samples(self.tables.meth_calls())
        else:
            names = calls.sample_names(self.sample_calls)
        if not names:
            raise NoSampleFiles("no '.bed' call file found")
        return names

    @cached_property
    def merged_sites(self) -> DataFrame:
        return strands.collapse_strands(self.sample_calls, self.single_strand, self.call_parts)

    @cached_property
    def observed(self) -> DataFrame:
        if self._observed is not None:
            return self._observed
        return coverage.observed_sites(self.merged_sites, self.cap_permille)

    def for_samples(self, sample_calls: DataFrame, samples: list[str]) -> "Run":
        """A run over other calls of the same folder, sharing this run's site-list side."""
        return Run(self.spark, self.tables.folder, min_coverage=self.min_coverage, bucket_width=self.bucket_width,
                   sample_calls=sample_calls, samples=samples, sites=self._sites, excluded=self._excluded,
                   single_strand=self.single_strand, cap_permille=self.cap_permille,
                   sites_per_bucket=self.sites_per_bucket, samples_per_group=self.samples_per_group,
                   base=self)

    def release(self) -> None:
        """Drops the caches this run made (not those of a shared base run)."""
        for name in ["observed_b", "merged_checkpoint", "sites_b"] + ([] if self._base else ["whole_sites_b", "bucket_cuts"]):
            df = self.__dict__.pop(name, None)
            shared = self._base is not None and df is self._base.__dict__.get("whole_sites_b")
            if df is not None and not shared:
                df.unpersist()
        while self._further_sites:
            self._further_sites.pop().unpersist()

    @cached_property
    def usable(self) -> DataFrame:
        if self._base is not None:
            return self._base.usable
        excluded = self._excluded if self._sites is not None else self.tables.excluded_sites()
        return sites.usable_sites(self.listed, excluded)

    @cached_property
    def listed(self) -> DataFrame:
        """The whole site list."""
        return self._sites if self._sites is not None else self.tables.cpg_sites()

    @cached_property
    def _n_listed(self) -> int:
        return self.listed.count()

    def _partitions_for(self, groups: int) -> int:
        if self._base is not None:
            return self._base._partitions_for(groups)
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-self._n_listed * groups // align.SITES_PER_TASK))

    @cached_property
    def partitions(self) -> int:
        """Into how many partitions the buckets are dealt: more for a longer site list, so that a task sorts no more rows."""
        return self._partitions_for(self.groups)

    @cached_property
    def site_version(self) -> str:
        """Names the state of the files that the site list is read from."""
        if self._base is not None:
            return self._base.site_version
        return self._version if self._sites is not None else self.tables.site_files_version()

    @cached_property
    def bucket_cuts(self) -> DataFrame:
        """Where on each chromosome the buckets begin (see ``align``)."""
        if self._base is not None:
            return self._base.bucket_cuts
        return _kept(align.bucket_cuts(align.site_buckets_by_count(self.usable, self.sites_per_bucket)),
                     self.site_version)

    @cached_property
    def groups(self) -> int:
        """How many sample groups each bucket is split into."""
        return -(-len(self.samples) // self.samples_per_group) if self.samples_per_group else 1

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if self._fixed_width:
            return df.withColumn(align.BUCKET, bucket_of("start", self.bucket_width))
        return align.with_bucket(df, self.bucket_cuts)

    @cached_property
    def whole_sites_b(self) -> DataFrame:
        """Usable sites bucketed and hash-partitioned by (chromosome, bucket), kept for the run.

        Persisted rather than checkpointed: a cached plan keeps its hash
        partitioning, so the sample grid built on it stays co-partitioned with the
        observations, and every branch of the plan reads the same copy.
        """
        if self._base is not None:
            return self._base.whole_sites_b
        return _kept(align.partitioned(self._with_bucket(self.usable), self._partitions_for(1)), self.site_version)

    @cached_property
    def sites_b(self) -> DataFrame:
        """The bucketed sites, with one copy per sample group when there are several."""
        if self.groups == 1:
            return self.whole_sites_b
        return _kept(align.partitioned(align.split_sites(self._with_bucket(self.usable), self.groups),
                                       self.partitions), self.site_version)

    @cached_property
    def merged_checkpoint(self) -> DataFrame:
        """The merged sites, checkpointed once to the shared folder.

        The calls are scanned and merged exactly once per run, and everything after
        reads the checkpoint, also after the loss of an executor.
        """
        return checkpointed(self.merged_sites)

    @cached_property
    def observed_b(self) -> DataFrame:
        """Observed sites bucketed like :attr:`sites_b`, kept for the run.

        Built from the merged-site checkpoint (the cap is read off it and joined back
        by broadcast, one row per sample), then partitioned and persisted like the
        sites. A run given its own observations buckets those instead.
        """
        if self._observed is not None:
            source = self._observed
        else:
            source = coverage.observed_sites(self.merged_checkpoint, self.cap_permille)
        source = self._with_bucket(source)
        if self.groups > 1:
            source = align.split_observations(source, self.groups)
        return _kept(align.partitioned(source, self.partitions), self._version)

    def kept_sites(self, sites: DataFrame) -> DataFrame:
        """A variant of :attr:`sites_b` with further columns, partitioned and kept like it."""
        self._further_sites.append(_kept(align.partitioned(sites, self.partitions), self._version))
        return self._further_sites[-1]

    def gaps(self, *, neighbours_before_mask: bool = False, min_coverage: int | None = None,
             keep=(), sites_b: DataFrame | None = None) -> DataFrame:
        """The gap search. ``keep`` names site columns to keep, also further ones of ``sites_b``,
        which then stands in for :attr:`sites_b` and must be partitioned like it."""
        mc = self.min_coverage if min_coverage is None else min_coverage
        return align.find_gaps(self.usable, self.observed, self.samples, min_coverage=mc,
                               neighbours_before_mask=neighbours_before_mask, bucket_width=self.bucket_width,
                               keep=keep, sites_b=self.sites_b if sites_b is None else sites_b, obs_b=self.observed_b,
                               partitions=self.partitions, groups=self.groups)

    @cached_property
    def gaps_fast(self) -> DataFrame:
        return self.gaps()

    @cached_property
    def gaps_ml(self) -> DataFrame:
        return self.gaps(neighbours_before_mask=True)

    @cached_property
    def listed_observations(self) -> DataFrame:
        """Observed sites on the usable list (with the bucket column ``_bkt``)."""
        return align.observations_on_list(self.sites_b, self.observed_b)

    def masked_value(self, min_coverage: int | None = None):
        mc = self.min_coverage if min_coverage is None else min_coverage
        return align.masked(F.col("avg"), F.col("total_coverage"), F.col("over"), mc)

    @cached_property
    def anchors(self) -> DataFrame:
        """Every sample's anchors: usable observed sites whose masked value is not null."""
        return self.listed_observations.where(self.masked_value().isNotNull())

    @cached_property
    def aligned(self) -> DataFrame:
        return align.aligned_sites(self.usable, self.observed, self.samples, self.bucket_width,
                                   sites_b=self.sites_b, obs_b=self.observed_b, groups=self.groups)
