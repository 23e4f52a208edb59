"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Links are found by meeting in the middle: two fingerprints within `max_bits` of each other
share a third one within half that distance of both. So every fingerprint emits all its
variants within half the radius, and those that emit a common variant are linked. All that
share a variant are within the radius of one another, which makes a link to the smallest of
them enough, however many they are.

Most fingerprints have no neighbour at all. They are set aside first by the same idea on
parts of the fingerprint (see `_with_possible_neighbour`), which needs far fewer variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgfill.llm.components import connected_components
from cpgfill.session import checkpointed

#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: The three parts of a fingerprint, as (lowest bit, number of bits).
PARTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer; 0 without words.

    Words are separated by ASCII white space and compared with A-Z in lower case. A bit is
    set if it is set in over half the shingles' XXH64 hashes (seed 42), repeats included.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: -shingle_words] + 1).tolist()]
    ends = ends[shingle_words - 1 :].tolist() or [len(joined)]
    hashed, bits, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(ends)
    for i in range(0, n, BLOCK):
        hashes = np.array([hashed(joined[s:e], 42) for s, e in zip(starts[i : i + BLOCK], ends[i : i + BLOCK], strict=True)], ">u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of each row of `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _masks(bits: list[int], radius: int) -> list[int]:
    """All patterns with at most `radius` of the given bits set, as signed 64-bit integers."""
    return [_signed(sum(1 << b for b in chosen)) for n in range(radius + 1) for chosen in combinations(bits, n)]


def _variants(value, masks: list[int]):
    return F.explode(F.transform(F.lit(np.array(masks)), lambda m: m.bitwiseXOR(value)))


def _with_possible_neighbour(prints: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that may have another one within `max_bits`; none that has one is left out.

    Of three parts, some two together differ in at most two thirds of the bits. Fingerprints
    that are so close on two parts share a variant within half that distance there.
    """
    radius = (max_bits * 2 // 3 + 1) // 2
    keys = None
    for part, kept in enumerate(combinations(PARTS, 2)):
        bits = [b for low, n in kept for b in range(low, low + n)]
        both_parts = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        one = prints.select("fingerprint", F.lit(part).cast("byte").alias("part"),
                            _variants(both_parts, _masks(bits, radius)).alias("variant"))
        keys = one if keys is None else keys.union(one)
    met = F.count(F.lit(1)).over(Window.partitionBy("variant", "part"))
    return keys.select("fingerprint", met.alias("met")).where("met > 1").select("fingerprint").distinct()


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `max_bits` of each other."""
    near = checkpointed(_with_possible_neighbour(prints.select("fingerprint").distinct(), max_bits))
    masks = _masks(list(range(64)), (max_bits + 1) // 2)
    variants = near.select("fingerprint", _variants(F.col("fingerprint"), masks).alias("variant"))
    least = F.min("fingerprint").over(Window.partitionBy("variant"))
    pairs = variants.select(F.col("fingerprint").alias("b"), least.alias("a")).where("a <> b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it belongs to.

    `max_bits` is even. Returns doc_id, fingerprint (16 hexadecimal digits) and component_id,
    the smallest doc_id that can be reached over links, its own included. Texts that are null
    or without words have fingerprint zero and are linked like others. Repeated rows give
    repeated rows; other columns of `docs` are ignored.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that a fingerprint halfway always exists")
    prints = checkpointed(fingerprints(docs, shingle_words))
    roots = connected_components(links(prints, max_bits))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = checkpointed(grouped.join(ids, "root").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table: 4-word shingles, up to 4 differing bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
