"""Toxicity of documents, from a weighted grammar over the words of each clause.

Words are read one by one by a transducer. An insult or threat scores its weight, changed by what the
clause said before: more after a target ("you", "they"), less after a negation or when someone else
is quoted. General words of each kind are listed; insults with their weights, also stems that take
many endings, are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.llm.labelled import in_fold, sample

PLAIN, TARGET, NEGATION, REPORT, THREAT, INSULT, END = range(7)
#: Words of each kind in English, German, French and Spanish.
KINDS = {
    TARGET: "you your he she they them du dich ihr sie er tu toi vous ils elle tú usted ellos ella",
    NEGATION: "not no never nobody nicht nie kein keine pas jamais aucun nunca jamás ningún",
    REPORT: "said says wrote called quoted sagte sagt schrieb dit écrit dijo dice escribió",
    THREAT: "kill hurt destroy beat stab shoot töten schlagen tuer frapper matar golpear",
}
#: Weight of a threat, and how much an insult or threat counts after each kind of word in its clause.
THREAT_WEIGHT, AFTER = 1.0, {PLAIN: 1.0, TARGET: 1.25, NEGATION: 0.6, REPORT: 0.7}
#: What the clause has said, after a word of each kind. A negation or report outlasts a target.
NEXT = {(state, kind): kind if kind in (NEGATION, REPORT) or state == PLAIN else state
        for state in (PLAIN, TARGET, NEGATION, REPORT) for kind in (TARGET, NEGATION, REPORT)}
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
STEM_LENGTHS = range(3, 9)
#: Labelled documents of each class that are fitted at most.
SAMPLE_ROWS = 2500
ACCEPTED = 0.7
KNOWN_WORDS = 1_000_000


class Lexicon(dict):
    """The kind and weight of each word; a learned word is an insult by its heaviest stem."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems
        self.listed = {w: (kind, THREAT_WEIGHT if kind == THREAT else 0.0) for kind, all_ in KINDS.items() for w in all_.split()}
        self.listed |= {c: (END, 0.0) for c in ".!?;:\n"}

    def __missing__(self, word: str) -> tuple[int, float] | None:
        weight = max(self.stems.get(word + "$", 0.0), *(self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if n <= len(word)), 0.0)
        found = self[word] = (INSULT, weight) if weight else self.listed.get(word)
        return found


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """What the clauses of a text score: in all, at most, how often, and for the text's length."""
    if len(lexicon) > KNOWN_WORDS:
        lexicon.clear()
    tokens = TOKEN.findall((text or "").lower())
    total = clause = most = 0.0
    state, hits = PLAIN, 0
    for found in filter(None, map(lexicon.__getitem__, tokens)):
        kind, weight = found
        if kind == END:
            most, clause, state = max(most, clause), 0.0, PLAIN
        elif kind in (INSULT, THREAT):
            clause += weight * AFTER[state]
            total += weight * AFTER[state]
            hits += 1
        else:
            state = NEXT[state, kind]
    length = np.log1p(len(tokens))
    return [total, np.log1p(total), max(most, clause), np.log1p(hits), total / np.sqrt(len(tokens) + 10), length]


def learn_stems(texts: list[str], labels: list[int], least_documents: int = 4, least_weight: float = 1.5) -> dict[str, float]:
    """Words (marked by a final $) and stems that toxic documents hold far more often, with log odds.

    A stem counts each document once. Where a longer stem or word says no more than a shorter one, only the
    shorter is kept.
    """
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels, strict=True):
        found = {w for w in TOKEN.findall(text.lower()) if w[0].isalpha()}
        seen[label].update({w[:n] for w in found for n in STEM_LENGTHS if n <= len(w)} | {w + "$" for w in found})
    toxic, clean = max(1, sum(labels)), max(1, len(labels) - sum(labels))
    weights: dict[str, float] = {}
    for stem in sorted((s for s, n in seen[1].items() if n >= least_documents), key=lambda s: (len(s), s)):
        weight = float(np.log((seen[1][stem] + 0.5) / (toxic + 1)) - np.log((seen[0][stem] + 1.0) / (clean + 1)))
        shorter = max((weights.get(stem[:n], 0.0) for n in STEM_LENGTHS if n < len(stem)), default=0.0)
        if weight >= least_weight and weight > shorter + 0.3:
            weights[stem] = weight
    return weights


class ToxicityModel:
    """A lexicon and the logistic weights of the clause scores."""

    def __init__(self, texts: list[str], labels: list[int]):
        half = np.arange(len(texts)) % 2  # stems are judged on texts they were not learned from
        y, rows = np.array(labels, float), np.zeros((len(texts), 6))
        for part in (0, 1):
            lexicon = Lexicon(learn_stems([t for t, h in zip(texts, half, strict=True) if h != part], [x for x, h in zip(labels, half, strict=True) if h != part]))
            for i in np.flatnonzero(half == part):
                rows[i] = features(texts[i], lexicon)
        self.lexicon = Lexicon(learn_stems(texts, labels))
        self.mean, self.scale = (rows.mean(0), rows.std(0) + 1e-6) if len(rows) else (np.zeros(6), np.ones(6))
        x, w = np.column_stack([(rows - self.mean) / self.scale, np.ones(len(rows))]), np.zeros(7)
        for _ in range(25):  # Newton's method with a small penalty
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(7), x.T @ (p - y) + w)
        self.weights = w

    def score(self, text: str | None) -> float:
        x = (np.array(features(text, self.lexicon)) - self.mean) / self.scale
        return float(1 / (1 + np.exp(-np.clip(x @ self.weights[:6] + self.weights[6], -30, 30))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of each row of `docs`; a null text is scored like an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted to `labels.toxic` (1: toxic), without the held-out third of the ids."""
    return ToxicityModel(*sample(docs, labels, "toxic", in_fold(F.col("doc_id"), 3, 1), SAMPLE_ROWS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.7 on)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
