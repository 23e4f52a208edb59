"""A verdict on web addresses: a list of rules first, boosted trees for what no rule covers.

The trees look at the wording of an address only: its length and depth, the share of digits, the entropy of its
characters, its parameters, and how often addresses of hosts with the same ending were blocked.
They learn from addresses whose verdict is known.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.session import checkpointed

#: Labelled addresses that are fitted at most.
SAMPLE_ROWS = 50_000
TREES, DEPTH = 20, 4
#: Endings of hosts share so many counters, so that the table of counters stays small however many endings there are.
ENDINGS = 4096
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


#: The list for the pages table, made up for its example hosts.
PAGE_RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
              Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://` up to `/`, `?`, `#` or the end, in small letters, and the path after it; both empty without `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. Of equally long rules the one listed first wins."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _ending(url: Column) -> Column:
    return F.pmod(F.xxhash64(F.substring_index(host_and_path(url)[0], ".", -2)), F.lit(ENDINGS)).cast("int")


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe the wording of an address; a missing one is like an empty one."""
    url = F.coalesce(url, F.lit(""))
    length = F.char_length(url).cast("double")
    share = lambda letter: (length - F.char_length(F.replace(url, letter, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, letter: total - F.when(letter != "", share(letter) * F.log2(share(letter))).otherwise(0.0))
    host, path = host_and_path(url)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return {"length": length, "host_length": F.char_length(host).cast("double"), "host_labels": count(host, r"[^.]+"), "depth": count(path, r"/[^/]+"),
            "digits": F.coalesce(F.try_divide(count(url, "[0-9]"), length), F.lit(0.0)), "hyphens": count(host, "-"),
            "entropy": F.when(length > 0, entropy).otherwise(0.0), "parameters": count(url, r"[?&][^?&#=]+")}


@dataclass
class UrlModel:
    """Boosted trees with the counts they need for the endings of hosts."""

    trees: GBTClassificationModel | None
    endings: DataFrame
    share: float

    def blocked(self, urls: DataFrame) -> DataFrame:
        """`urls` with `score`, the probability that its column url is to be blocked."""
        if self.trees is None:
            return urls.withColumn("score", F.lit(self.share))
        scored = self.trees.transform(_described(urls.select("url", F.struct("*").alias("row")), self.endings, self.share))
        return scored.select("row.*", vector_to_array("probability")[1].alias("score"))


def _described(urls: DataFrame, endings: DataFrame, share: float) -> DataFrame:
    """Adds the column `features`. The table of endings has ENDINGS rows at most."""
    numbers = lexical_features(F.col("url"))
    known = urls.withColumn("ending", _ending(F.coalesce("url", F.lit("")))).join(F.broadcast(endings), "ending", "left")
    known = known.select("*", *[column.alias(name) for name, column in numbers.items()])
    known = known.fillna({"ending_blocked": share, "ending_rows": 0.0})
    return VectorAssembler(inputCols=[*numbers, "ending_blocked", "ending_rows"], outputCol="features").transform(known)


def fit_urls(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> UrlModel:
    """Trees that tell addresses to block from others. `labelled` has url and blocked (0 or 1); other labels are left out.

    Endings are counted over all labelled rows, trees fitted on the `sample_rows` different addresses that hash lowest.
    With labels of one class only, or none, every address gets the same score: the smoothed share of blocked ones.
    """
    known = labelled.select("url", F.col("blocked").cast("int").alias("blocked")).where(F.col("blocked").isin(0, 1))
    counts = known.groupBy(_ending(F.coalesce("url", F.lit(""))).alias("ending")).agg(F.count("*").alias("rows"), F.sum("blocked").alias("bad"))
    counts = checkpointed(counts)
    rows, bad = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    share = (bad + 1) / (rows + 2)
    endings = counts.select("ending", ((F.col("bad") + share) / (F.col("rows") + 1)).alias("ending_blocked"), F.log1p("rows").alias("ending_rows"))
    if bad in (0, rows):
        return UrlModel(None, endings, share)
    sample = known.distinct().orderBy(F.xxhash64("url"), "url", "blocked").limit(sample_rows)
    # Both classes weigh the same, as lists of rules rarely hold them in their true shares.
    weight = F.when(F.col("blocked") == 1, 0.5 / share).otherwise(0.5 / (1 - share)).alias("weight")
    training = checkpointed(_described(sample, endings, share).select("features", F.col("blocked").cast("double").alias("label"), weight))
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, weightCol="weight").fit(training)
    return UrlModel(fitted, endings, share)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], model: UrlModel | None = None) -> DataFrame:
    """Each row's verdict, `allow` or `block`: that of the longest fitting rule, else the model's.

    `pages` has page_id and url; rows count as often as they occur and other columns are ignored. A missing address
    has an empty host and path. Without `model`, one is fitted to the addresses that the rules decide.
    Returns page_id, host, path, rule (null if none fits), verdict and score (the model's probability of `block`).
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    decided = parts.withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        model = fit_urls(decided.where(F.col("by_rule").isNotNull()).select("url", (F.col("by_rule.verdict") == "block").cast("int").alias("blocked")))
    judged = model.blocked(decided)
    verdict = F.coalesce("by_rule.verdict", F.when(F.col("score") >= 0.5, F.lit("block")).otherwise(F.lit("allow")))
    return judged.select("page_id", "host", "path", F.col("by_rule.rule").alias("rule"), verdict.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the address of every page of the folder."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), PAGE_RULES)
