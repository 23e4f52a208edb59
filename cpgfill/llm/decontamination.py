"""Documents that hold items of a benchmark, which must not be trained on.

An item is compared with every window of a document that has the item's size. Windows and items are
reduced to 64-bit SimHash fingerprints. These are looked up block by block: of 8 blocks of 8 bits, one
differs in at most 2 bits if all differ in at most RADIUS, so that no fingerprint within the radius is missed. The
weighted similarity of the shingles themselves then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import InitVar, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.llm import words

SHINGLE_WORDS = 5
RADIUS = 23
#: Benchmark items that one pass over the documents looks for. More items take more passes.
ITEMS_PER_PASS = 20_000

MATCHES = "doc_id long, item_id long, similarity double, first_word long, n_words long"
_BITS = np.arange(63, -1, -1, dtype=np.uint64)


def _bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Row i: how many of the first i shingles have each bit set."""
    sums = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum((shingles[:, None] >> _BITS) & np.uint64(1), axis=0, out=sums[1:])
    return sums


def _fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each run of `size` shingles, as 8 bytes."""
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1)


@dataclass
class Benchmark:
    """Shingles and fingerprints of benchmark items."""

    ids: np.ndarray
    shingles: list[np.ndarray]  # sorted, of each item
    short: dict[tuple[int, int], list[int]]  # items under SHINGLE_WORDS words: (words, hash) to numbers
    holders: InitVar[dict[int, int]]  # in how many items of the whole benchmark each shingle stands
    total: int  # items of the whole benchmark

    def __post_init__(self, holders: dict[int, int]):
        self.sizes = np.array([len(s) for s in self.shingles], np.int64)
        every = np.concatenate([np.unique(s) for s in self.shingles]) if self.shingles else np.zeros(0, np.uint64)
        self.known, held = np.unique(every, return_counts=True)
        self.weights = 1 + np.log(self.total / np.array([holders[s] for s in self.known.tolist()], float))
        self.most = 1 + np.log(max(1, self.total))
        owners = np.repeat(np.arange(len(self.shingles)), [len(np.unique(s)) for s in self.shingles])
        order = np.argsort(every, kind="stable")
        self.owners, self.first = owners[order], np.concatenate([[0], np.cumsum(held)])
        self.prints = np.concatenate([_fingerprints(_bit_sums(s), np.zeros(1, np.int64), len(s)) if len(s) else np.zeros((1, 8), np.uint8) for s in self.shingles] or [np.zeros((0, 8), np.uint8)])
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // 8
        self.blocks = [np.packbits(near[:, self.prints[:, b]], axis=1) for b in range(8)]  # items near each value of a block

    def within_radius(self, prints: np.ndarray, item: int) -> np.ndarray:
        """Which fingerprints are within the radius of an item's."""
        byte, bit = item // 8, 0x80 >> item % 8
        near = np.zeros(len(prints), bool)
        for b in range(8):
            near |= self.blocks[b][prints[:, b], byte] & bit > 0
        near[near] = np.bitwise_count(prints[near] ^ self.prints[item]).sum(1) <= RADIUS
        return near

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weight of the shingles in common over the weight of all, repeats included.

        The fewer items hold a shingle, the more it weighs; one that is not in this item weighs most.
        """
        values, inverse = np.unique(np.concatenate([window, self.shingles[item]]), return_inverse=True)
        a, b = np.bincount(inverse[: len(window)], minlength=len(values)), np.bincount(inverse[len(window) :], minlength=len(values))
        weight = np.full(len(values), self.most)
        weight[b > 0] = self.weights[np.searchsorted(self.known, values[b > 0])]
        return float((np.minimum(a, b) * weight).sum() / (np.maximum(a, b) * weight).sum())

    def matches(self, shingles: np.ndarray, least: float) -> Iterator[tuple[int, float, int, int]]:
        """(item, similarity, first shingle, shingles) of each item's best window in a document."""
        at = np.searchsorted(self.known, shingles)
        hits = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] == shingles) if len(self.known) else at[:0]
        if not len(hits):
            return
        # A window without any shingle of an item has similarity 0, so only windows around common ones matter.
        counts = self.first[at[hits] + 1] - self.first[at[hits]]
        places = np.repeat(hits, counts)
        owners = self.owners[np.repeat(self.first[at[hits]], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)]
        sums = None
        for item in np.unique(owners):
            size = min(self.sizes[item], len(shingles))
            seen = places[owners == item]
            starts = np.unique(np.clip((seen[:, None] - np.arange(size)).ravel(), 0, len(shingles) - size)) if len(seen) * size < 1 << 20 else np.arange(len(shingles) - size + 1)
            inside = np.searchsorted(seen, starts + size) - np.searchsorted(seen, starts)
            starts = starts[inside * self.most >= least * size]  # fewer cannot weigh enough
            if not len(starts):
                continue
            sums = _bit_sums(shingles) if sums is None else sums
            starts = starts[self.within_radius(_fingerprints(sums, starts, size), item)]
            best = max(((self.similarity(shingles[s : s + size], item), -s) for s in starts.tolist()), default=(0, 0))
            if best[0] >= least:
                yield int(item), best[0], -best[1], int(size)


def _item_shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes and sorted shingles of each item."""
    split = words.split(texts, lower=True)
    hashes = split.hashes()
    for start, end in zip(split.first, split.first[1:], strict=False):
        yield hashes[start:end], np.sort(words.run_hashes(hashes[start:end], SHINGLE_WORDS))


def _read_benchmark(ids: list[int], texts: list[str | None], holders: dict[int, int], total: int) -> Benchmark:
    shingles, short = [], {}
    for i, (own, runs) in enumerate(_item_shingles(pa.array(texts, pa.string()))):
        shingles.append(runs)
        if 0 < len(own) < SHINGLE_WORDS:
            short.setdefault((len(own), int(words.run_hashes(own, len(own))[0])), []).append(i)
    return Benchmark(np.array(ids, np.int64), shingles, short, holders, total)


def _shingle_holders(items: DataFrame) -> DataFrame:
    """Per shingle of the benchmark: how many items hold it, and the passes that look for these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (_, shingles), number in zip(_item_shingles(batch.column("text")), batch.column("pass"), strict=True):
                own = np.unique(shingles).view(np.int64)
                yield pa.RecordBatch.from_pydict({"shingle": own, "pass": pa.array([number.as_py()] * len(own), pa.int64())})

    return items.mapInArrow(run, "shingle long, pass long").groupBy("shingle").agg(F.count("*").alias("items"), F.collect_set("pass").alias("passes"))


def benchmark_matches(docs: DataFrame, items: DataFrame, least: float = 0.8, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """The documents that hold an item of `items` (item_id, text), one row per document and item.

    Words are separated by ASCII white space and compared with A-Z in lower case. A match is a
    window of the item's size (or a shorter document as a whole) with a weighted similarity of 5-word shingles
    of `least` or more; its best similarity, first word and number of words are returned. An item
    of fewer than 5 words only matches a document that has just these words; one without words or
    without text matches none. Rows without a doc_id keep a null there. How many items one pass looks for
    bounds the memory of a task and has no effect on the result.
    """
    rows = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    total = rows.count()
    passes = -(-total // items_per_pass) or 1
    rows = rows.withColumn("pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    holders, found = _shingle_holders(rows), None
    for number in range(passes):
        part = rows.where(F.col("pass") == number).orderBy("item_id", "text").collect()
        counts = holders.where(F.array_contains("passes", F.lit(number).cast("long"))).select("shingle", "items").toArrow()
        held = dict(zip(counts["shingle"].to_numpy().view(np.uint64).tolist(), counts["items"].to_pylist(), strict=True))
        one = _matches(docs, _read_benchmark([r.item_id for r in part], [r.text for r in part], held, total), least)
        found = one if found is None else found.union(one)
    return found


def _matches(docs: DataFrame, benchmark: Benchmark, least: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch, "text"):
                yield _found(block, benchmark, least)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, MATCHES)


def _found(block: pa.RecordBatch, benchmark: Benchmark, least: float) -> pa.RecordBatch:
    split = words.split(block.column("text"), lower=True)
    hashes, ids, rows = split.hashes(), block.column("doc_id"), []
    shingles = words.run_hashes(hashes, SHINGLE_WORDS)
    at = np.minimum(np.searchsorted(benchmark.known, shingles), max(0, len(benchmark.known) - 1))
    hit = np.flatnonzero(benchmark.known[at] == shingles) if len(benchmark.known) else at[:0]
    with_hits = set((np.searchsorted(split.first, hit, "right") - 1).tolist())
    lengths = np.diff(split.first)
    for i in sorted(with_hits | (set(np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS)).tolist()) if benchmark.short else set())):
        start, end = int(split.first[i]), int(split.first[i + 1])
        if end - start < SHINGLE_WORDS:
            whole = (end - start, int(words.run_hashes(hashes[start:end], end - start)[0]))
            rows += [(ids[i].as_py(), int(benchmark.ids[item]), 1.0, 0, end - start) for item in benchmark.short.get(whole, ())]
            continue
        rows += [(ids[i].as_py(), int(benchmark.ids[item]), similarity, first, size + SHINGLE_WORDS - 1)
                 for item, similarity, first, size in benchmark.matches(shingles[start : end - SHINGLE_WORDS + 1], least)]
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "item_id", "similarity", "first_word", "n_words"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
