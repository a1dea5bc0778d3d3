"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdelta.llm.storage import written


def _with_lowest(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Each link with the lowest neighbour of its end ``a``; a hot end is split by adaptive execution."""
    return links.join(lowest, "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every higher neighbour of a node to the node's lowest neighbour."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _with_lowest(both, lowest).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its lower neighbours to the lowest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    lower = _with_lowest(links, lowest).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lower.union(lowest.select("a", "low")).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two bigint columns ``a`` and ``b``; order and repeats do not
    matter and links of a node to itself add nothing.  Returns (node,
    component) for the nodes that are not themselves the smallest of their
    component.  Alternating star steps halve the depth of the graph each
    round; each round is written to shared storage and none of it is collected.
    """
    current = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        current = written(_small_star(_large_star(current)), "links")
