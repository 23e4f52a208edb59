"""Removal of repeated runs of lines, such as notices, menus and quoted passages.

The lines that hold text are looked at two by two, each with the one after it. A pair depends on no line
around it, so that every run of two or more lines that two places share consists of common pairs,
whatever stands beside it. The lines of a pair that the corpus holds more than once stay where the pair
comes first and are removed elsewhere, after their bytes have been compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgfill.llm.expressions import let
from cpgfill.session import checkpointed


def line_pairs(text: Column) -> Column:
    """Each line with text and the next one, in order: places (from 0) and hashes of both. Blank lines between them do not count."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, at: F.struct(at.alias("at"), F.when(line.rlike("\\S"), F.xxhash64(line)).alias("hash")))

    def pairs(held: Column) -> Column:
        return F.transform(F.slice(held, F.lit(1), F.greatest(F.size(held) - 1, F.lit(0))), lambda one, k: let(F.get(held, k + 1), lambda two: F.struct(
            one["at"].alias("start"), two["at"].alias("end"), one["hash"].alias("upper"), two["hash"].alias("lower"))))

    return let(F.filter(lines, lambda line: line["hash"].isNotNull()), pairs)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """`docs` without the runs of two or more lines that stand elsewhere, too.

    Of equal runs, the one in the document with the smallest doc_id stays, or the first one there. Every line that is
    removed still stands in an earlier place. A single line is no run, and blank lines go only with the lines around
    them. Should different lines ever share a hash, the pairs that hold them stay. A text of which nothing stays becomes
    empty; a null text stays null. Rows that repeat both doc_id and text count as one document and are treated alike.
    All columns are kept.
    """
    taken = {c.lower() for c in docs.columns}
    key, gone, joined = (next(n for i in range(len(taken) + 1) if (n := f"{name}_{i}") not in taken) for name in ("row_key", "lines_gone", "row_of"))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    pairs = keyed.select("doc_id", F.col(key).alias("row"), F.inline(line_pairs(F.col("text"))))
    places = checkpointed(pairs.select("upper", "lower", "end", F.struct("doc_id", "row", "start").alias("place")))
    repeated = places.groupBy("upper", "lower").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
    marked = checkpointed(places.join(repeated, ["upper", "lower"]).select("upper", "lower", "place.row", "place.start", "end", (F.col("place") == F.col("first")).alias("stays")))

    marks = marked.groupBy("row").agg(F.array_union(F.collect_set("start"), F.collect_set("end")).alias("marks"))
    texts = keyed.select(F.col(key).alias("row"), "text").join(marks, "row").select(F.explode(let(
        F.split("text", "\n", -1), lambda lines: F.transform("marks", lambda at: F.get(lines, at)))).alias("line"))
    lines = texts.groupBy(F.xxhash64("line").alias("hash")).agg(F.min("line").alias("least"), F.max("line").alias("most"))
    unlike = checkpointed(lines.where("least <> most").select("hash"))
    equal = marked.where("not stays").join(unlike, F.col("upper") == F.col("hash"), "left_anti").join(unlike, F.col("lower") == F.col("hash"), "left_anti")
    removed = equal.groupBy(F.col("row").alias(joined)).agg(F.collect_set(F.struct("start", "end")).alias(gone))

    every = lambda lines: F.sequence(F.lit(0), F.size(lines) - 1)
    cut = F.flatten(F.transform(gone, lambda pair: F.sequence(pair["start"], pair["end"])))
    rest = let(F.split("text", "\n", -1), lambda lines: F.array_join(F.transform(F.array_except(every(lines), cut), lambda at: F.get(lines, at)), "\n"))
    return keyed.join(removed, F.col(key) == F.col(joined), "left").withColumn(
        "text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(rest)).select(*docs.columns)


def documents_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id and text of the whole documents table, without repeated runs of lines."""
    return remove_repeated_chunks(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
