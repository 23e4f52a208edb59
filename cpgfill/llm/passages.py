"""Removal of word passages that stand more than once in a corpus.

Suffix automata hold the reference text, and matching statistics along each document tell which
passages stand elsewhere, too. The corpus is its own reference, so sending every document past an
automaton of every shard would grow with the square of the corpus. Two steps avoid that:

1. A sieve finds the windows of WINDOW words whose hash occurs twice. Documents are dealt into
   chunks, and each chunk sends every hash it holds once to the bucket for that range of hashes, as
   32 bits. A bucket answers with one bit per hash. Equal windows have equal hashes, so none is
   lost; the few different ones that share a hash are told apart in the second step.
2. The windows left are cut into short passages and sent to shards chosen by their own words: by the
   smallest hash among a window's runs of GRAM words. Equal windows meet in one shard, whatever
   stands around them. Each shard builds the automaton of its passages and reads the matching
   statistics of each passage off it, word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.llm import words
from cpgfill.llm.automaton import SuffixAutomaton

WINDOW = 35
#: Words of the runs whose smallest hash chooses the shard of a window.
GRAM = 8
#: Bytes of text in a chunk of documents, and bytes of text whose hashes meet in a bucket.
CHUNK_BYTES, BUCKET_BYTES = 3 << 20, 12 << 20
#: Bytes of text for each shard. Only its repeated passages enter the automaton, each text once.
SHARD_BYTES = 2 << 20


def _in_order(group: pa.Table) -> pa.Table:
    """The documents of a chunk in an order that does not depend on how they arrived."""
    return group.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _windows(texts: pa.ChunkedArray, length: int) -> tuple[words.Words, np.ndarray]:
    """Words of some texts, and the first word of each window that lies in one text."""
    split = words.split(texts.cast(pa.large_string()).combine_chunks())
    owner = split.text_of_word()
    return split, np.flatnonzero(owner[: max(0, len(owner) - length + 1)] == owner[length - 1 :])


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _sieve_hashes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash in the upper half, and the 32 bits that are sent there in the lower."""
    return _bucket_of(hashes, buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _smallest_within(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each `span` consecutive values."""
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Each document without the words of any window of `length` words that also starts elsewhere.

    A word is a run of characters other than ASCII white space. Windows are judged on the texts as
    they come in, and a window that occurs twice in one document is repeated, too. Returns doc_id,
    n_words, n_removed and kept, the words left joined by single spaces. A null text has no words.
    Repeated rows are separate documents; other columns of `docs` are ignored.
    """
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets, shards = total // CHUNK_BYTES + 1, total // BUCKET_BYTES + 1, total // SHARD_BYTES + 1
    gram = min(GRAM, length)
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"), F.col("doc_id").cast("long"), "text")

    def held(key: tuple, group: pa.Table) -> pa.Table:
        split, starts = _windows(group.column("text"), length)
        hashes = np.unique(_sieve_hashes(words.run_hashes(split.hashes(), length)[starts], buckets))
        used, first = np.unique(hashes >> np.uint64(32), return_index=True)
        parts = [part.tobytes() for part in np.split(hashes.astype("<u4"), first[1:])] if len(used) else []
        return pa.table({"bucket": pa.array(used, pa.int64()), "chunk": pa.array([key[0].as_py()] * len(used), pa.int64()), "hashes": pa.array(parts, pa.binary())})

    def met(key: tuple, group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), "<u4") for x in group.column("hashes")]
        every = np.sort(np.concatenate(parts))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        ends = np.append(repeated, np.uint32(0))  # past the last hash, where nothing is found
        bits = [np.packbits(ends[np.searchsorted(repeated, part)] == part).tobytes() for part in parts]
        return pa.table({"chunk": group.column("chunk"), "bucket": group.column("bucket"), "bits": pa.array(bits, pa.binary())})

    def sifted(key: tuple, group: pa.Table, answers: pa.Table) -> pa.Table:
        """Passages of windows that passed the sieve, with the windows (by number) where each one begins."""
        split, starts = _windows(_in_order(group).column("text"), length)
        word_hashes = split.hashes()
        distinct, inverse, count = np.unique(_sieve_hashes(words.run_hashes(word_hashes, length)[starts], buckets), return_inverse=True, return_counts=True)
        repeated, bucket = count > 1, distinct >> np.uint64(32)
        for number, bits in zip(answers.column("bucket").to_pylist(), answers.column("bits").to_pylist(), strict=True):
            first, end = np.searchsorted(bucket, [number, number + 1])
            repeated[first:end] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=end - first).astype(bool)
        left = np.flatnonzero(repeated[inverse])
        places = defaultdict(list)
        if len(left):
            route = _smallest_within(words.run_hashes(word_hashes, gram), length - gram + 1)[starts[left]]
            begins = np.append(True, (np.diff(starts[left]) != 1) | (route[1:] != route[:-1]) | (np.diff(left) != 1))
            begin = np.flatnonzero(begins)
            end = np.append(begin[1:], len(left)) - 1
            from_byte, to_byte = split.starts[starts[left[begin]]], split.ends[starts[left[end]] + length - 1]
            for shard, place, a, b in zip(_bucket_of(words.mix(route[begin]), shards).tolist(), left[begin].tolist(), from_byte.tolist(), to_byte.tolist(), strict=True):
                places[shard, b" ".join(split.data[a:b].tobytes().split())].append(place)
        return pa.table({"shard": pa.array([shard for shard, _ in places], pa.int64()), "chunk": pa.array([key[0].as_py()] * len(places), pa.int64()),
                         "passage": pa.array([passage for _, passage in places], pa.binary()),
                         "places": pa.array([np.array(p, np.int64).tobytes() for p in places.values()], pa.binary())})

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each place of a passage, one bit per window: whether it stands elsewhere, too."""
        number, times, held_by = {}, [], []
        for batch in batches:
            for chunk, passage, places in zip(*(batch.column(c).to_pylist() for c in ("chunk", "passage", "places")), strict=True):
                own = number.setdefault(passage, len(number))
                if own == len(times):
                    times.append(0)
                times[own] += len(places) // 8
                held_by.append((own, chunk, places))
        automaton = SuffixAutomaton()
        for passage, count in zip(number, times, strict=True):
            automaton.add(passage.split(b" "), count)
        automaton.count_places()
        verdicts = []
        for passage in number:
            matched = np.array(automaton.repeated_lengths(passage.split(b" "))[length - 1 :])
            verdicts.append((len(matched), np.packbits(matched >= length).tobytes()))
        for first in range(0, len(held_by), 10_000):
            rows = held_by[first : first + 10_000]
            yield pa.record_batch({"chunk": pa.array([chunk for _, chunk, _ in rows], pa.int64()), "places": pa.array([places for _, _, places in rows], pa.binary()),
                                   "windows": pa.array([verdicts[own][0] for own, _, _ in rows], pa.int64()), "bits": pa.array([verdicts[own][1] for own, _, _ in rows], pa.binary())})

    def cut(key: tuple, group: pa.Table, verdicts: pa.Table) -> pa.Table:
        group = _in_order(group)
        split, starts = _windows(group.column("text"), length)
        repeated = np.zeros(len(starts), bool)
        for places, windows, bits in zip(*(verdicts.column(c).to_pylist() for c in ("places", "windows", "bits")), strict=True):
            verdict = np.unpackbits(np.frombuffer(bits, np.uint8), count=windows).astype(bool)
            for place in np.frombuffer(places, np.int64).tolist():
                repeated[place : place + windows] = verdict
        edges = np.zeros(len(split.starts) + 1, np.int64)
        starts = starts[repeated]
        edges[starts] += 1
        np.subtract.at(edges, starts + length, 1)
        stays = np.cumsum(edges[:-1]) == 0
        removed = np.concatenate([[0], np.cumsum(~stays)])[split.first]
        kept = []
        for text, first, end, gone in zip(group.column("text"), split.first, split.first[1:], np.diff(removed), strict=False):
            own = (text.as_py() or "").encode().split()
            kept.append(b" ".join([w for w, stay in zip(own, stays[first:end].tolist(), strict=True) if stay] if gone else own))
        return pa.table({"doc_id": group.column("doc_id"), "n_words": pa.array(np.diff(split.first), pa.int64()), "n_removed": pa.array(np.diff(removed), pa.int64()),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    hashes = dealt.groupBy("chunk").applyInArrow(held, "bucket long, chunk long, hashes binary")
    answers = hashes.groupBy("bucket").applyInArrow(met, "chunk long, bucket long, bits binary")
    passages = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(sifted, "shard long, chunk long, passage binary, places binary")
    verdicts = passages.groupBy("shard").applyInArrow(judged, "chunk long, places binary, windows long, bits binary")
    return dealt.groupBy("chunk").cogroup(verdicts.groupBy("chunk")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages of 35 words: counts and a SHA-256 digest."""
    left = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
