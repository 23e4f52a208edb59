"""Delivered call rows: current deliveries, validation and delivery history.

A call file can be delivered more than once; a later delivery repeats the whole file
with revised values. Only the latest delivery of each file describes the sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpgfill.functions import is_bed_file, normalise_chr, sample_of_file
from cpgfill.session import parts_for

LATEST_CALL_COLUMNS = ["source_sample", "chr", "start", "end", "strand", "coverage",
                       "percent_methylated", "loaded_at"]


def latest_delivery_times(calls: DataFrame) -> DataFrame:
    """One row per file: the time its latest delivery landed.

    Partial aggregation reduces every scan split to one row per file before the
    shuffle, so the result has one row per delivered file whatever the data volume.
    """
    return calls.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))


def current_call_rows(calls: DataFrame, until=None) -> DataFrame:
    """Rows of the latest delivery of every ``.bed`` file, as stored, with ``source_sample``.

    With ``until`` (a timestamp), deliveries landing later are ignored: the folder as
    it was at that time. The latest-delivery table holds one row per file, so it is
    broadcast: the scan of the call rows is filtered in place, without a shuffle.
    """
    bed = calls.where(is_bed_file("file_name"))
    if until is not None:
        bed = bed.where(F.col("loaded_at") <= F.lit(until).cast("timestamp"))
    latest = latest_delivery_times(bed)
    return (bed.join(F.broadcast(latest), ["file_name", "loaded_at"], "left_semi")
            .withColumn("source_sample", sample_of_file("file_name")))


def latest_calls(calls: DataFrame) -> DataFrame:
    """Per-strand calls of every sample as its folder holds it now.

    Latest delivery of each ``.bed`` file only, exact repeats once, chromosome
    normalised; values are copied unchanged. The calls are dealt out before repeats are
    looked for, as a task that reads a large file would otherwise collect all its calls.
    """
    return (current_call_rows(calls)
            .select("source_sample", normalise_chr("chr").alias("chr"), "start", "end", "strand",
                    "coverage", "percent_methylated", "loaded_at")
            .repartition(parts_for(calls), "source_sample", "chr", "start")
            .dropDuplicates(LATEST_CALL_COLUMNS))


def calls_for_imputation(calls: DataFrame, until=None) -> DataFrame:
    """The columns of :func:`latest_calls` that strand merging needs.

    Exact repeats are not removed here: merging takes one value per strand position,
    and identical copies give the same value, which saves a shuffle over every column.
    """
    return current_call_rows(calls, until).select(
        "source_sample", normalise_chr("chr").alias("chr"), "start", "end", "strand", "coverage",
        "percent_methylated")


def delivered_samples(calls: DataFrame, until=None) -> list[str]:
    """The samples of every ``.bed`` file with a delivery (as of ``until``), in code point order.

    A file's latest delivery always has rows, so the files of the latest-delivery
    table (one row per file) are exactly the samples of the current calls.
    """
    bed = calls.where(is_bed_file("file_name"))
    if until is not None:
        bed = bed.where(F.col("loaded_at") <= F.lit(until).cast("timestamp"))
    rows = latest_delivery_times(bed).select(sample_of_file("file_name").alias("s")).collect()
    return sorted({r[0] for r in rows})


def sample_names(sample_calls: DataFrame) -> list[str]:
    """The distinct samples of a call table, in code point order.

    One name per delivered file comes back to the driver; that list decides which
    samples the job aligns, just as a file listing would.
    """
    rows = sample_calls.select("source_sample").distinct().collect()
    return sorted(r[0] for r in rows)


# Validation rules for a delivered call row, in reporting order.
CALL_RULES = ["strand", "coverage_null", "coverage_negative", "percent_null", "percent_range", "width"]


def call_problems(calls: DataFrame) -> DataFrame:
    """Every stored call row that breaks a rule, with the list of rules it breaks.

    Repeats are reported each time they are stored. Coverage 0 is valid.
    """
    checks = [
        ("strand", ~F.coalesce(F.col("strand").isin("+", "-"), F.lit(False))),
        ("coverage_null", F.col("coverage").isNull()),
        ("coverage_negative", F.coalesce(F.col("coverage") < 0, F.lit(False))),
        ("percent_null", F.col("percent_methylated").isNull()),
        ("percent_range", F.coalesce((F.col("percent_methylated") < 0)
                                     | (F.col("percent_methylated") > 100), F.lit(False))),
        ("width", F.col("end") != F.col("start") + 1),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return (calls.select("file_name", "loaded_at", "chr", "start", "strand", "coverage",
                         "percent_methylated", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def is_flagged():
    """Column that is true when a call row breaks any validation rule."""
    return (~F.coalesce(F.col("strand").isin("+", "-"), F.lit(False))
            | F.col("coverage").isNull()
            | F.coalesce(F.col("coverage") < 0, F.lit(False))
            | F.col("percent_methylated").isNull()
            | F.coalesce((F.col("percent_methylated") < 0) | (F.col("percent_methylated") > 100),
                         F.lit(False))
            | (F.col("end") != F.col("start") + 1))


def delivery_log(calls: DataFrame) -> DataFrame:
    """One row per delivery (file, landing time) with row counts and its place in the file's history."""
    per_delivery = calls.groupBy("file_name", "loaded_at").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct_rows = (calls.dropDuplicates().groupBy("file_name", "loaded_at")
                     .agg(F.count(F.lit(1)).alias("n_distinct_rows")))
    w = Window.partitionBy("file_name").orderBy("loaded_at")
    wall = Window.partitionBy("file_name")
    first = F.min("loaded_at").over(wall)
    seconds = F.unix_micros("loaded_at") - F.unix_micros(first)
    return (per_delivery.join(distinct_rows, ["file_name", "loaded_at"])
            .select("file_name", "loaded_at", "n_rows", "n_distinct_rows",
                    F.row_number().over(w).cast("int").alias("delivery_no"),
                    (F.col("loaded_at") == F.max("loaded_at").over(wall)).alias("is_latest"),
                    F.floor(seconds / F.lit(86_400_000_000)).cast("int").alias("days_after_first")))


def redelivery_changes(calls: DataFrame) -> DataFrame:
    """Calls that changed, appeared or disappeared between the two latest deliveries of a file.

    A call is identified by (chr as stored, start, strand); an identity changes when its
    set of (coverage, percentage) values differs between the deliveries.
    """
    deliveries = calls.select("file_name", "loaded_at").distinct()
    w = Window.partitionBy("file_name").orderBy(F.col("loaded_at").desc())
    ranked = deliveries.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    multi = ranked.groupBy("file_name").agg(F.max("rn").alias("n")).where(F.col("n") == 2)
    which = ranked.join(multi.select("file_name"), "file_name").select(
        "file_name", "loaded_at", F.when(F.col("rn") == 1, F.lit("new")).otherwise(F.lit("old")).alias("side"))
    rows = (calls.select("file_name", "loaded_at", "chr", "start", "strand", "coverage", "percent_methylated")
            .join(F.broadcast(which), ["file_name", "loaded_at"])
            .dropDuplicates(["file_name", "side", "chr", "start", "strand", "coverage", "percent_methylated"]))
    ident = ["file_name", "chr", "start", "strand"]
    # The value set of each identity, on each side, compared as a sorted array (nulls equal).
    val = F.struct(F.col("coverage"), F.col("percent_methylated"))
    sides = rows.groupBy(*ident).agg(
        F.array_sort(F.collect_list(F.when(F.col("side") == "old", val))).alias("old_vals"),
        F.array_sort(F.collect_list(F.when(F.col("side") == "new", val))).alias("new_vals"),
    )
    # Null-safe comparison of the two value sets, element by element.
    same = (F.size("old_vals") == F.size("new_vals")) & F.forall(
        F.arrays_zip("old_vals", "new_vals"),
        lambda z: z["old_vals"].eqNullSafe(z["new_vals"]))
    first_old = F.try_element_at(F.col("old_vals"), F.lit(1))
    first_new = F.try_element_at(F.col("new_vals"), F.lit(1))
    return (sides.where(~same)
            .select(*ident,
                    F.when(F.size("old_vals") == 0, F.lit("added"))
                    .when(F.size("new_vals") == 0, F.lit("removed"))
                    .otherwise(F.lit("changed")).alias("change"),
                    first_old["coverage"].alias("old_coverage"),
                    first_new["coverage"].alias("new_coverage"),
                    first_old["percent_methylated"].alias("old_percent"),
                    first_new["percent_methylated"].alias("new_percent")))


def duplicate_call_report(calls: DataFrame) -> DataFrame:
    """Per sample, strand positions of the current delivery that occur more than once."""
    pos = ["source_sample", "chr", "start", "strand"]
    # Hardly any position repeats, so grouping within the splits of the files would only fill the memory of their tasks.
    cur = current_call_rows(calls).select(
        "source_sample", normalise_chr("chr").alias("chr"), "start", "strand", "coverage",
        "percent_methylated").repartition(parts_for(calls), *pos)
    def varies(c):
        # Rows disagree on a column when two non-null values differ or only some are null.
        n_null = F.count(F.when(F.col(c).isNull(), 1))
        return F.coalesce(F.max(c) != F.min(c), F.lit(False)) | ((n_null > 0) & (n_null < F.count(F.lit(1))))

    per_pos = cur.groupBy(*pos).agg(
        F.count(F.lit(1)).alias("n"),
        (varies("coverage") | varies("percent_methylated")).alias("conflict"))
    return (per_pos.where(F.col("n") > 1).groupBy("source_sample").agg(
        F.count(F.lit(1)).alias("n_positions_repeated"),
        F.sum(F.col("n") - 1).alias("n_extra_rows"),
        F.count(F.when(F.col("conflict"), 1)).alias("n_conflicting")))


def chromosome_spelling_report(calls: DataFrame, sites: DataFrame) -> DataFrame:
    """How each sample file spells chromosomes and whether the spelling reaches the site list."""
    cur = current_call_rows(calls).select(
        "source_sample", F.col("chr").alias("raw_chr"), "start", "end", "strand", "coverage",
        "percent_methylated", "loaded_at").dropDuplicates()
    counts = cur.groupBy("source_sample", "raw_chr").agg(F.count(F.lit(1)).alias("n_calls"))
    listed = sites.select(F.col("chr").alias("normalised_chr")).distinct().withColumn("on_list", F.lit(True))
    return (counts.withColumn("normalised_chr", normalise_chr("raw_chr"))
            .join(listed, "normalised_chr", "left")
            .select("source_sample", "raw_chr", "normalised_chr", "n_calls",
                    F.coalesce(F.col("on_list"), F.lit(False)).alias("on_site_list")))


def _two_latest(calls: DataFrame) -> DataFrame:
    """(file_name, loaded_at, side) of the two latest deliveries of files delivered at least twice."""
    deliveries = calls.select("file_name", "loaded_at").distinct()
    w = Window.partitionBy("file_name").orderBy(F.col("loaded_at").desc())
    ranked = deliveries.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    multi = ranked.groupBy("file_name").agg(F.max("rn").alias("n")).where(F.col("n") == 2)
    return ranked.join(multi.select("file_name"), "file_name").select(
        "file_name", "loaded_at", F.when(F.col("rn") == 1, F.lit("new")).otherwise(F.lit("old")).alias("side"))


def redelivery_agreement(calls: DataFrame) -> DataFrame:
    """Per file delivered again: how well methylation agrees between its two latest deliveries.

    Calls are matched by (chr as stored, start, strand); a call's value in a delivery
    is the mean of its non-null percentages there. Only calls with a value in both
    deliveries count. ``pearson`` is null with fewer than two calls or a constant side.
    """
    rows = calls.join(F.broadcast(_two_latest(calls)), ["file_name", "loaded_at"])
    per_call = rows.groupBy("file_name", "chr", "start", "strand").agg(
        F.avg(F.when(F.col("side") == "old", F.col("percent_methylated"))).alias("o"),
        F.avg(F.when(F.col("side") == "new", F.col("percent_methylated"))).alias("n"))
    both = per_call.where(F.col("o").isNotNull() & F.col("n").isNotNull())
    o, n = F.col("o"), F.col("n")
    sums = both.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_shared"), F.avg(F.abs(n - o)).alias("mean_abs_diff"),
        F.sum(o).alias("so"), F.sum(n).alias("sn"), F.sum(o * o).alias("soo"), F.sum(n * n).alias("snn"),
        F.sum(o * n).alias("son"),
        ((F.min(o) == F.max(o)) | (F.min(n) == F.max(n))).alias("_constant"))
    k = F.col("n_shared")
    cov = k * F.col("son") - F.col("so") * F.col("sn")
    spread = (k * F.col("soo") - F.col("so") ** 2) * (k * F.col("snn") - F.col("sn") ** 2)
    pearson = F.when((k >= 2) & ~F.col("_constant"), F.try_divide(cov, F.sqrt(spread)))
    return sums.select("file_name", "n_shared", "mean_abs_diff", pearson.alias("pearson"))
