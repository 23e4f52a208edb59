"""Nearest neighbours of vectors by inner product, approximately.

Vectors are projected on a few random directions. As the directions are drawn from a normal (2-stable)
distribution, the squared distance of two projections, over that of the vectors, follows a chi-square
distribution. A kd-tree over the projections of a block of vectors yields a query's neighbours there from
near to far, and each is verified on the original vectors. The search stops when a vector nearer
than the k-th best found would, with probability CONFIDENCE, have been projected nearer than all that are left.

Largest inner products become smallest distances by one more component, which gives all
candidates the same length and is zero in queries.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgfill.session import checkpointed

DIRECTIONS, CONFIDENCE_DEVIATE = 8, 1.645  # the normal deviate of a confidence of 0.95
#: Distinct vectors in a block, queries in a group, and vectors in a leaf of a tree.
BLOCK_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 1024, 128


def chi_square_quantile(freedom: int, deviate: float) -> float:
    """Wilson and Hilferty's approximation, for the probability of a normal deviate."""
    return freedom * (1 - 2 / (9 * freedom) + deviate * (2 / (9 * freedom)) ** 0.5) ** 3


def kd_leaves(points: np.ndarray, size: int = LEAF_ROWS) -> list[np.ndarray]:
    """Leaves of a kd-tree, as row numbers; each split halves the points at the median of the widest direction."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


class Index:
    """A kd-tree over the projections of some vectors, for searches by largest inner product."""

    def __init__(self, vectors: np.ndarray, length: float, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        missing = np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(1)))
        self.directions = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1] + 1, DIRECTIONS))
        points = np.column_stack([vectors, missing]) @ self.directions
        self.leaves, self.length = kd_leaves(points), length
        self.low, self.high = (np.array([f(points[rows], axis=0) for rows in self.leaves]) for f in (np.min, np.max))
        self.reach = chi_square_quantile(DIRECTIONS, CONFIDENCE_DEVIATE)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the query, row number and inner product of about the k best vectors of each query; of equally good ones those with
        the smallest ids.

        All queries search at once, each its own nearest leaves first and twice as many in every turn, so that a leaf is compared with many queries
        in one step.
        """
        at, gaps = queries @ self.directions[:-1], np.zeros((len(queries), len(self.leaves)))
        for low, high, own in zip(self.low.T, self.high.T, at.T, strict=True):
            gaps += np.maximum(0, np.maximum(low - own[:, None], own[:, None] - high)) ** 2
        turns = np.zeros(gaps.shape, np.int64)
        np.put_along_axis(turns, gaps.argsort(1), np.frexp(np.arange(len(self.leaves)))[1][None], 1)
        lengths, least = (queries**2).sum(1) + self.length**2, np.full(len(queries), -np.inf)
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for turn in range(turns.max() + 1):
            open_ = (turns == turn) & (gaps <= self.reach * np.maximum(0, lengths - 2 * least)[:, None])
            found = [best]
            for rows, asking in zip(self.leaves, open_.T, strict=True):
                asking = np.flatnonzero(asking)
                scores = np.einsum("qd,vd->qv", queries[asking], self.vectors[rows])
                query, row = np.nonzero(scores >= least[asking, None])
                found.append((asking[query], rows[row], scores[query, row]))
            query, row, score = map(np.concatenate, zip(*found, strict=True))
            order = np.lexsort((self.ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            least[query[place == k - 1]] = score[place == k - 1]
            best = query[place < k], row[place < k], score[place < k]
        query, row, _ = best
        # Summed up row by row, equal products are exactly equal.
        return query, row, (self.vectors[row] * queries[query]).sum(1)


def nearest(vectors: DataFrame, queries, k: int = 20) -> DataFrame:
    """The k rows with the largest inner product for each query row, nearest first.

    `vectors` has vec_id and embedding; `queries` is a condition on vec_id. A query's own row is no candidate; ties go
    to the smaller vec_id; with fewer candidates all are returned. Vectors that are null, zero or hold a null or
    a number that is not finite take no part, and only vectors of one length are compared. Rows that
    repeat a vec_id and vector count once. Returns query_id, rank, vec_id and score, in double precision.

    Equal vectors are searched once. Of each such group the k + 1 smallest ids are enough for any answer.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0)).alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).withColumn("key", F.sha2(F.array_join("vector", ","), 256))
    first = Window.partitionBy("key").orderBy("vec_id")
    few = rows.groupBy("key", "vec_id").agg(F.any_value("vector").alias("vector")).withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    groups = few.groupBy("key").agg(F.any_value("vector").alias("vector"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
    asked = rows.where(queries).select("key", F.col("vec_id").alias("query_id")).distinct()
    groups = checkpointed(groups.join(asked.select("key").distinct().withColumn("asked", F.lit(True)), "key", "left"))

    shape = groups.agg(F.count(F.lit(1)), F.count("asked"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()
    blocks, parts, length = shape[0] // BLOCK_ROWS + 1, shape[1] // QUERY_ROWS + 1, shape[2] or 1.0
    place, size = F.xxhash64("key"), F.size("vector").alias("size")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = groups.select(size, F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(parts).alias("part"), "vector", "ids")
    sought = groups.where("asked").select(size, every(blocks).alias("block"), F.pmod(place, F.lit(parts)).cast("int").alias("part"), "key", "vector")

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        keys, ids, scores = [], [], []
        if candidates.num_rows and wanted.num_rows:
            stacked = lambda table: table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
            own = candidates.column("ids").to_pylist()
            index = Index(stacked(candidates), length, np.array([ids[0] for ids in own]))
            found = zip(*map(np.ndarray.tolist, index.search(stacked(wanted), k + 1)), strict=True)
            names = wanted.column("key").to_pylist()
            for query, rows in groupby(found, itemgetter(0)):
                best = sorted((-score, i) for _, row, score in rows for i in own[row])[: k + 1]
                keys += [names[query]] * len(best)
                ids += [i for _, i in best]
                scores += [-score for score, _ in best]
        return pa.table({"key": pa.array(keys, pa.string()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())})

    by = ("size", "block", "part")
    found = held.groupBy(*by).cogroup(sought.groupBy(*by)).applyInArrow(search, "key string, vec_id long, score double")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    answers = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return asked.join(answers, "key").select("query_id", F.posexplode(others).alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.order")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th vector of the embeddings table, among all vectors."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
