"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpgfill.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has two long columns, `a` and `b`; direction, repeats and self-links do not
    matter. Returns one row (node, root) for each node that is linked to another one.

    In each pass every node merges into its smallest neighbour, and links between merged
    nodes remain. A node with very many links is only ever aggregated or joined, never
    gathered, and the number of passes grows with the logarithm of a component's size.
    """
    links = checkpointed(links.select("a", "b").where("a <> b").distinct())
    merged = None
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                            .select("node", F.least("node", "root").alias("root")))
        if merged is None:
            merged = step
        else:
            onward = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            merged = checkpointed(merged.join(onward, "root", "left")
                                  .select("node", F.coalesce("next", "root").alias("root")))
        a = step.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        b = step.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = checkpointed(links.join(a, "a").join(b, "b").where("root_a <> root_b")
                             .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
    if merged is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return merged
