"""Work on long sequences in blocks of positions, each with the bases beside it that it needs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["chr", "sequence"]


def by_block(placed: DataFrame, work: Callable[[str, int, int, np.ndarray], pa.Table], schema: str, block_bases: int, before: int, after: int) -> DataFrame:
    """The rows that ``work`` makes of each block of every sequence in ``placed`` (see ``listbuild.placed_bases``).

    ``work`` gets the sequence's two keys, the position where the block starts, and the letters as bytes: ``before`` ones ahead of the
    block, the block, and ``after`` ones behind it. Letters other than A, C, G and T are N, and places outside the sequence are 0.
    """
    first = F.floor(F.greatest(F.col("offset") - after, F.lit(0)) / block_bases)
    last = F.floor((F.col("offset") + F.col("n") - 1 + before) / block_bases)
    pieces = placed.select(*KEY, "offset", F.regexp_replace("piece", "[^ACGT]", "N").alias("piece"), F.explode(F.sequence(first, last)).alias("block"))

    def run(group: pa.Table) -> pa.Table:
        start = group.column("block")[0].as_py() * block_bases
        text = np.zeros(before + block_bases + after, np.uint8)
        for offset, piece in zip(group.column("offset").to_pylist(), group.column("piece").to_pylist(), strict=True):
            at = offset - start + before
            part = np.frombuffer(piece.encode(), np.uint8)[max(0, -at) : max(0, len(text) - at)]
            text[max(0, at) : max(0, at) + len(part)] = part
        return work(*(group.column(name)[0].as_py() for name in KEY), start, text)

    return pieces.groupBy(*KEY, "block").applyInArrow(run, schema)
