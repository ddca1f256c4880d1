"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.session import reuse


def _hang(edges: DataFrame) -> DataFrame:
    """Hang each node's neighbours, and the node itself, on the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest, "a")


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step; ``edges`` holds a > b."""
    both = edges.union(edges.select("b", "a"))
    large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
    hung = _hang(large)
    return (hung.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(hung.select("a", "low")).where("a > b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge, as (node, root).

    ``edges`` has two columns of one ordered type.  Each step only aggregates and
    joins, and never holds a node's neighbours together; the number of edges does
    not grow, and the steps needed grow with the logarithm of the longest chain.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges, before = reuse(edges), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        edges, before = reuse(_contract(edges)), state
