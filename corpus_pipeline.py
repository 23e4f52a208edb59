"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept and the folder with the
tables `labels` and `benchmark`, and returns a DataFrame. Between stages the documents are written
as Parquet and read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.llm import decontamination, linechunks, packing, quality, simhash
from cpgfill.session import shared_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below its threshold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that stand in an earlier document, too."""
    shorter = linechunks.remove_repeated_chunks(docs)
    return shorter.withColumn("n_chars", F.char_length("text").cast("long"))


def by_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a key of doc_id and text, as ids may be missing or stand for several texts, and the key's name, which no column has."""
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, or one without an id if none has any."""
    keyed, key = by_row(docs)
    groups = simhash.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    grouped = keyed.select(key, "doc_id").join(groups.select(F.col("doc_id").alias(key), "component_id").distinct(), key)
    first = F.min(F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", key))
    kept = grouped.groupBy("component_id").agg(first.alias("first")).select(f"first.{key}")
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    keyed, key = by_row(docs)
    found = decontamination.benchmark_matches(keyed.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return keyed.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return packing.pack(docs, packing.tokenizer_definition())


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` in `folder`; returns the packed pieces."""
    out, docs = shared_dir(spark, f"corpus-{uuid.uuid4().hex}"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
