"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of steps.

    ``links`` has columns ``a`` and ``b``; nodes without links, and the smallest
    of each component, don't appear.
    Each step moves links towards the smallest neighbour, first those of
    larger neighbours, then those of smaller ones, until every node points at
    its component; the links never grow in number and are checkpointed.
    """
    current = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    state = None
    while True:
        current = lower_neighbours(upper_neighbours(current)).checkpoint()
        before, state = state, current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38)"))).first()
        if state == before:
            return current.select("node", F.col("to").alias("component"))


def upper_neighbours(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour or itself."""
    both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    moved = both.join(least, "node").where(F.col("to") > F.col("node"))
    return moved.select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()


def lower_neighbours(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    pair = lambda node: F.struct(node.alias("node"), F.col("least").alias("to"))
    moved = links.join(least, "node").select(F.explode(F.array(pair(F.col("node")), pair(F.col("to")))).alias("link"))
    return moved.select("link.*").where("node > to").distinct()
