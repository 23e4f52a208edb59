"""Secrets in texts: passwords and keys by their form, and other random strings by tests of randomness.

A string is random if its characters are spread evenly over the alphabet of its encoding and around its
middle, rise above and fall below the middle as often as chance has it, and do not depend on the character before. Natural
words, paths and counters fail one of these tests. How small a p-value must be to count as a failure
is set by the Benjamini-Hochberg procedure over all strings of about one length, since short strings
say little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.llm.expressions import let
from cpgfill.session import checkpointed

ASSIGN = r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Forms of secrets: kind, pattern, and the group and length that a match needs.
FORMS = (
    ("assign", ASSIGN, 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Strings that are tested for randomness: long enough, and not part of a longer one.
STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_-])"
#: Alphabets of encodings, the smallest first: pattern of a string in it, and its characters. Letters stand by how common
#: they are in words, so that words keep to one side of the middle, which random strings do not.
DIGITS, LOWER = "0123456789", "enairstolducmhgpbfvwkyzqjx"
UPPER = LOWER.upper()
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[a-z]+=*$", LOWER),
    ("^[A-Z]+=*$", UPPER),
    ("^[A-Z2-7]+=*$", UPPER + "234567"),
    ("^[0-9a-z]+=*$", LOWER + DIGITS),
    ("^[0-9A-Z]+=*$", UPPER + DIGITS),
    ("^[A-Za-z]+=*$", LOWER + UPPER),
    ("^[0-9A-Za-z]+=*$", LOWER + UPPER + DIGITS),
    ("^[0-9A-Za-z+/]+=*$", LOWER + UPPER + DIGITS + "+/"),
    ("", LOWER + UPPER + DIGITS + "-_+/"),
)
#: Share of random strings that the tests may take for natural ones.
FALSE_DISCOVERIES = 0.05


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern as an array of (start, rank, end, kind, value), in characters."""
    rank = [form[0] for form in FORMS].index(kind) if kind in [form[0] for form in FORMS] else len(FORMS)
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    found = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + F.char_length(x["before"])
        return let(start, lambda start: let(start + F.char_length(x["match"]), lambda end: F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value")))).alias("spans"))))

    matches = F.filter(found, lambda x: x["match"].isNotNull())
    every = F.aggregate(matches, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda end: end["spans"])
    return F.when(text.rlike(pattern), F.filter(every, lambda s: F.char_length(s["value"]) >= least)).otherwise(empty)


def _two_sided(z: Column) -> Column:
    """Probability that a normal deviate is further from 0 than z (error below 0.0002)."""
    return 2 / (1 + F.exp(1.5976 * F.abs(z) + 0.070566 * F.pow(F.abs(z), F.lit(3))))


def randomness(value: Column) -> Column:
    """p-value of the four tests on a string of at least 20 characters: small if it is not random."""
    alphabet = F.coalesce(*[F.when(value.rlike(pattern), F.lit(chars)) for pattern, chars in ENCODINGS])

    def tests(places: Column, k: Column) -> Column:
        n = F.size(places).cast("double")
        total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, x: a + x)
        squares = total(F.transform(F.array_distinct(places), lambda c: F.pow(F.size(F.filter(places, lambda x: x == c)), F.lit(2.0))))
        uniform = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        pairs = F.slice(F.transform(places, lambda x, i: F.struct(x.alias("a"), F.get(places, i + 1).alias("b"))), F.lit(1), F.size(places) - 1)
        middle, spread = (k - 1) / 2, (k * k - 1) / 12
        level = total(F.transform(places, lambda x: x - middle)) / F.sqrt(n * spread)
        changes = total(F.transform(pairs, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("double")))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))) / spread / F.sqrt(n - 1)
        return F.least(F.lit(1.0), 4 * F.least(_two_sided(F.greatest(uniform, F.lit(0.0))), _two_sided(level), _two_sided(runs), _two_sided(serial)))

    return let(alphabet, lambda chars: let(F.transform(F.split(F.rtrim(value, F.lit("=")), ""), lambda c: F.instr(chars, c) - 1),
                                           lambda places: tests(places, F.char_length(chars).cast("double"))))


def _length_class(p: Column) -> Column:
    return F.floor(2 * F.log2(p)).cast("int")


def _limits(strings: DataFrame) -> dict[int, float]:
    """For each class of lengths, the largest p-value that counts as a failed test.

    p-values are counted in steps of a twentieth of a power of ten, so that there are at most a few thousand counts.
    """
    step = F.greatest(F.lit(-400), F.ceil(20 * F.log10(F.greatest("p", F.lit(1e-20))))).cast("int")
    counts: dict[int, dict[int, int]] = {}
    for row in strings.groupBy("length", step.alias("step")).count().collect():
        counts.setdefault(row["length"], {})[row["step"]] = row["count"]
    limits = {}
    for length, steps in counts.items():
        total, so_far, limits[length] = sum(steps.values()), 0, 0.0
        for one in sorted(steps):
            so_far += steps[one]
            if 10 ** (one / 20) <= FALSE_DISCOVERIES * so_far / total:
                limits[length] = 10 ** (one / 20)
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of each text: doc_id and spans, an array of (start, rank, end, kind) by start.

    Kinds are `assign` (a password, token or key that is given a value), `access` (access key ids), `hex`
    (long hexadecimal strings) and `random` (other strings that pass the tests of randomness and touch no
    span of another kind). Positions count characters; the end is exclusive. A null or empty text has
    no spans. Repeated rows give repeated rows; other columns of `docs` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    formed = F.array_sort(F.concat(*[_spans(text, *form) for form in FORMS]))
    found = docs.select(F.col("doc_id").cast("long"), formed.alias("formed"), _spans(text, "random", STRING, 0, 20).alias("strings"))
    free = F.filter("strings", lambda s: ~F.exists("formed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
    bare = lambda s: [s[name].alias(name) for name in ("start", "rank", "end", "kind")]
    tested = checkpointed(found.select(
        "doc_id", F.transform("formed", lambda s: F.struct(*bare(s))).alias("formed"),
        F.transform(free, lambda s: F.struct(*bare(s), _length_class(F.char_length(s["value"])).alias("length"), randomness(s["value"]).alias("p"))).alias("strings")))
    limits = _limits(tested.select(F.inline("strings")))
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<int,double>")
    random = F.transform(F.filter("strings", lambda s: s["p"] > F.element_at(limit, s["length"])), lambda s: F.struct(*bare(s)))
    return tested.select("doc_id", F.array_sort(F.concat("formed", random)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of those found by their form."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(form[0]) for form in FORMS],
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), joined("spans").alias("spans"))
