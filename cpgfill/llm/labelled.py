"""Labelled documents for fitting a classifier, with a part held out to judge it by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id's decimal digits."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int) -> tuple[list[str], list[int]]:
    """Whole texts and 0/1 labels of up to `rows` labelled documents of each class outside `held_out`.

    The documents are those whose ids hash lowest, so that the choice is repeatable and follows no
    order. `held_out` is a condition on the column doc_id.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(~held_out & F.col("label").isin(0, 1))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = None
    for value in (0, 1):
        one = usable.where(F.col("label") == value).orderBy(*order).limit(rows)
        chosen = one if chosen is None else chosen.union(one)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    found.sort(key=lambda row: (row.doc_id, row.label, row.text or ""))
    return [row.text or "" for row in found], [row.label for row in found]
