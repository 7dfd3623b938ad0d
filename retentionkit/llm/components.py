"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.columns import written


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is connected with, for every node of `edges` (`a`, `b`).

    Every round hangs each node's neighbours below the smallest of them, first
    the larger neighbours, then the smaller ones, until only stars are left.
    The number of rounds grows with the logarithm of the longest path.  Nodes
    with many edges are reduced before they are shuffled, and each round is
    written, so nothing is recomputed from the start.
    """

    def downward(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = written(downward(edges), "edges")
    before = state(current)
    while before[0]:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = downward(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        current = written(downward(small), "edges")
        after = state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
