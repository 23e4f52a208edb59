"""How well bisulfite reads can be placed at each CpG site of an assembly.

Bisulfite treatment turns C into T, so different places of a genome may give reads of the same text. Every possible read of both strands
is grouped by its treated letters: texts are compared in full, and a read is unique if its group has no other.

Successive reads differ in one letter at each end, so they are shuffled as one stretch of letters as long as they share a mark, which depends on a read's
letters alone. They are only written out one by one where they are grouped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpgfill.operators.listbuild import placed_bases
from cpgfill.operators.sequences import KEY, by_block

BLOCK_BASES = 200_000
#: Reads that a task groups, on average.
READS_PER_TASK = 500_000
#: Length of the words that give a read its mark, and how many reads a stretch has at most.
WORD_BASES, MOST_READS = 20, 256
_CODES = np.full(256, 255, np.uint8)
_CODES[np.frombuffer(b"ACGT", np.uint8)] = [0, 2, 1, 2]  # C reads as T
_COMPLEMENT = np.zeros(256, np.uint8)
_COMPLEMENT[np.frombuffer(b"ACGT", np.uint8)] = np.frombuffer(b"TGCA", np.uint8)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - width + span], values[width - span :])


def treated_stretches(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Mark, first start, number and letters of successive reads that share a mark.

    A read is a run of ``length`` letters that are all A, C, G or T. Its mark is the lowest hash of the short words in it, so equal reads have equal marks.
    """
    codes = _CODES[text]
    if len(codes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), []
    unknown, word = np.concatenate([[0], np.cumsum(codes == 255)]), min(length, WORD_BASES)
    hashes = np.zeros(len(codes) - word + 1, np.uint64)
    for i in range(word):
        hashes = hashes << np.uint64(2) | (codes[i : i + len(hashes)] & 3)
    for _ in range(2):
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    starts = np.flatnonzero(unknown[length:] == unknown[:-length])
    marks = _lowest(hashes, length - word + 1)[starts].view(np.int64)
    new = (np.diff(starts, prepend=-2) != 1) | (np.diff(marks, prepend=0) != 0) | (starts % MOST_READS == 0)
    first = np.flatnonzero(new)
    counts, letters = np.diff(first, append=len(starts)), codes.tobytes()
    return marks[first], starts[first], counts, [letters[at : at + n + length - 1] for at, n in zip(starts[first].tolist(), counts.tolist(), strict=True)]


def unique_reads(placed: DataFrame, length: int, block_bases: int = BLOCK_BASES, parts: int | None = None) -> DataFrame:
    """The reads that no other read of either strand equals, as bits of ``found``, by sequence, block and ``word``.

    Bit ``b`` of a word ``w`` is the read from position ``32 * w + b // 2``, on one strand if ``b`` is even and on the other if it is odd.
    A place may have several rows, with different bits. Sequences are told apart by number alone, which keeps the rows short.
    """

    def reads(chr: str, sequence: int, start: int, text: np.ndarray) -> pa.Table:
        mark, ahead, n, letters = treated_stretches(text, length)
        other_mark, back, other_n, other_letters = treated_stretches(_COMPLEMENT[text[::-1]], length)
        first = np.concatenate([2 * (ahead + start), 2 * (len(text) - length - back + start) + 1])
        return pa.table({"mark": np.concatenate([mark, other_mark]), "sequence": np.full(len(first), sequence), "first": first,
                         "step": np.repeat([2, -2], [len(ahead), len(back)]), "n": np.concatenate([n, other_n]),
                         "letters": pa.array(letters + other_letters, pa.binary())})

    stretches = by_block(placed, reads, "mark long, sequence long, first long, step long, n long, letters binary", block_bases, 0, length - 1)
    # Equal reads are in one part from here on, so neither grouping moves them again.
    dealt = stretches.repartition(parts, "mark") if parts else stretches.repartition("mark")
    every = dealt.select("mark", "sequence", "first", "step", "letters", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)).alias("i")).select(
        "mark", "sequence", (F.col("first") + F.col("i") * F.col("step")).alias("place"), F.substring("letters", F.col("i") + 1, F.lit(length)).alias("letters"))
    unique = (every.groupBy("mark", "letters").agg(F.count("*").alias("reads"), F.min("sequence").alias("sequence"), F.min("place").alias("place"))
              .where("reads = 1"))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    return unique.groupBy("mark", "sequence", F.floor(F.col("place") / (2 * block_bases)).alias("block"), F.floor(F.col("place") / 64).alias("word")).agg(
        F.bit_or(bit).alias("found")).drop("mark")


def site_mappability(lines: DataFrame, length: int = 100, block_bases: int = BLOCK_BASES) -> DataFrame:
    """Per CpG site of an assembly: the reads of ``length`` bases that hold both its bases, and how many of them are unique.

    ``mappability`` is the unique reads' share, null where the sequence is too short for a read. Sites at the same place of sequences that share
    a name are counted together.
    """
    placed = placed_bases(lines)
    lengths = placed.groupBy(*KEY).agg(F.max(F.col("offset") + F.col("n")).alias("length"))

    def found(chr: str, sequence: int, start: int, text: np.ndarray) -> pa.Table:
        at = np.flatnonzero((text[:-1] == ord("C")) & (text[1:] == ord("G"))) + start
        return pa.table({"chr": pa.array([chr] * len(at), pa.string()), "sequence": pa.array([sequence] * len(at), pa.int64()), "start": at})

    sites = by_block(placed, found, "chr string, sequence long, start long", block_bases, 0, 1).join(lengths, KEY)
    # A read holds the site if it starts from `first` to `last`.
    first, last = F.greatest(F.col("start") + 2 - length, F.lit(0)), F.least(F.col("start"), F.col("length") - length)
    sites = sites.select(*KEY, "start", first.alias("first"), last.alias("last"), F.explode(F.sequence(F.floor(first / block_bases), F.floor(F.col("start") / block_bases))).alias("block"))
    bases = lines.agg(F.sum(F.length("line"))).first()[0] or 0
    unique = unique_reads(placed, length, block_bases, max(lines.sparkSession.sparkContext.defaultParallelism, 2 * bases // READS_PER_TASK))

    def counted(sites: pa.Table, reads: pa.Table) -> pa.Table:
        row, bit = np.nonzero(np.unpackbits(reads.column("found").to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        places = np.sort(reads.column("word").to_numpy()[row] * 32 + bit // 2)
        first, last = sites.column("first").to_numpy(), sites.column("last").to_numpy()
        n = np.searchsorted(places, last, "right") - np.searchsorted(places, first)
        return pa.table({"chr": sites.column("chr"), "sequence": sites.column("sequence"), "start": sites.column("start"),
                         "n_reads": np.maximum(0, 2 * (last - first + 1)), "n_unique": np.maximum(0, n)})

    by = ["sequence", "block"]
    parts = sites.groupBy(*by).cogroup(unique.groupBy(*by)).applyInArrow(counted, "chr string, sequence long, start long, n_reads long, n_unique long")
    # A site near the start of a block has a row in the block before, too, with the same reads but other unique ones.
    each = parts.groupBy(*KEY, "start").agg(F.max("n_reads").alias("n_reads"), F.sum("n_unique").alias("n_unique"))
    total = each.groupBy("chr", "start").agg(F.sum("n_reads").alias("n_reads"), F.sum("n_unique").alias("n_unique"))
    return total.withColumn("mappability", F.try_divide(F.col("n_unique"), F.col("n_reads")))
