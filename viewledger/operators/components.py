"""Connected components of a graph held in a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.sources.staging import discard, staged


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (``a``, ``b``), as ``node`` and ``root``.

    ``root`` is the component's smallest node.  Each step ties every node's
    neighbours to the smallest node around it, first the larger neighbours, then
    the smaller ones; the graph thus shrinks to one star per component, in a
    number of steps that grows with the logarithm of its longest path.
    Nothing is collected but the sum that shows whether a step changed anything.
    """
    spark = edges.sparkSession

    def tied(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.where("a != b")
        if larger:
            both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            both = both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        # Joined back rather than collected per node: a node may have any number of neighbours.
        found = both.join(lowest, "a")
        moved = found.where("b > a" if larger else "b != low").select(F.col("b").alias("a"),
                                                                      F.col("low").alias("b"))
        if not larger:
            moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
        return moved.where("a != b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = staged(spark, edges.select("a", "b").where("a != b").distinct(), "edges")
    before, after = None, state(now)
    while before != after:
        last, now = now, staged(spark, tied(tied(now, True), False), "edges")
        discard(last)
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
