"""A quality score for documents, from a small convolutional network over their bytes.

Filters look at every run of WIDTH bytes of the text, in overlapping chunks that cover all of it.
Each filter's largest and average response over the whole text, with the text's length, make one
probability. Filters and output weights are learned together from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.llm.labelled import in_fold, sample

FILTERS, WIDTH, CHUNK = 12, 4, 1 << 14
#: Labelled documents of each class that are fitted at most.
SAMPLE_ROWS = 1500
ACCEPTED = 0.7


def _bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes with zeros at both ends, so that every text has a full run."""
    pad = b"\0" * (WIDTH - 1)
    return np.frombuffer(pad + (text or "").encode("utf-8", "replace") + pad, np.uint8)


class ByteConvNet:
    """`filters[j, byte]` holds what a byte at place j of a run adds to each filter's response."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.weights = rng.normal(0, 0.1, 2 * FILTERS + 1).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text's features, and the place where each filter responds most."""
        runs = len(data) - WIDTH + 1
        most, where, total = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64), np.zeros(FILTERS)
        for start in range(0, runs, CHUNK):
            chunk = data[start : start + CHUNK + WIDTH - 1]
            n = len(chunk) - WIDTH + 1
            response = self.filters[0].take(chunk[:n], 0)
            for j in range(1, WIDTH):
                response += self.filters[j].take(chunk[j : j + n], 0)
            at = response.argmax(0)
            best = response[at, np.arange(FILTERS)]
            where = np.where(best > most, at + start, where)
            most = np.maximum(most, best)
            total += response.sum(0, dtype=np.float64)
        return np.concatenate([most, total / runs, [np.log(runs) / 10]]).astype(np.float32), where

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.pooled(_bytes(text))[0] @ self.weights + self.bias[0], -30, 30))))

    def fit(self, texts: list[str], labels: list[int], passes: int = 14, batch: int = 32, rate: float = 0.01) -> ByteConvNet:
        """Adam on the logistic loss. With labels of one class only, the score is their smoothed share."""
        if len(set(labels)) < 2:
            self.weights[:] = 0
            self.bias[:] = np.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))
            return self
        rng, data = np.random.default_rng(2), [_bytes(text) for text in texts]
        shares = [np.bincount(d, minlength=256).astype(np.float32) / len(d) for d in data]
        parts = [self.filters, self.weights, self.bias]
        first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
        for turn in range(passes):
            order = rng.permutation(len(data))
            for some in np.array_split(order, max(1, len(order) // batch)):
                slopes = [np.zeros_like(p) for p in parts]
                for i in some:
                    features, where = self.pooled(data[i])
                    wrong = 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias[0], -30, 30))) - labels[i]
                    slopes[1] += wrong * features
                    slopes[2] += wrong
                    for j in range(WIDTH):
                        slopes[0][j, data[i][where + j], np.arange(FILTERS)] += wrong * self.weights[:FILTERS]
                        slopes[0][j] += np.outer(shares[i], wrong * self.weights[FILTERS : 2 * FILTERS])
                step += 1
                for p, m, v, slope in zip(parts, first, second, slopes, strict=True):
                    slope = slope / len(some) + 1e-4 * p
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    p -= rate * (1 - turn / passes) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def score_quality(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """(doc_id, score) of each row of `docs`; a null text is scored like an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """The rows of `docs`, all columns, whose text scores ACCEPTED or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(text.as_py()) >= ACCEPTED for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteConvNet:
    """A network fitted to `labels.quality` (1: good), without the held-out quarter of the ids."""
    return ByteConvNet().fit(*sample(docs, labels, "quality", in_fold(F.col("doc_id"), 4, 2), SAMPLE_ROWS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.7 on)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
