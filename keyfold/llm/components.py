"""Connected components of a graph given as links, by repeated min-label joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import cut_lineage, free_shuffles


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Links (a, b) with the smallest of a and all its b; summed up before any row of a busy node is joined."""
    lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.join(lowest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest
    one, then its smaller neighbours and itself. The rounds grow with the logarithm of the nodes.
    Self-links, repeated links and both directions are fine; without links the result is empty.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = _lowest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        down = _lowest_neighbour(larger)
        links = cut_lineage(
            down.select(F.col("b").alias("a"), F.col("low").alias("b")).union(down.select("a", F.col("low").alias("b"))).where("a != b").distinct()
        )
        free_shuffles(links.sparkSession)
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
