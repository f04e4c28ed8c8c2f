"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.batches import store


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each node can reach: ``(node, component)``.

    ``edges`` holds links between the integer nodes in columns ``a`` and ``b``,
    in any direction, repeated or not. Links with a null or to the node itself
    are ignored; nodes without any other link have no row, nor has a component's
    smallest node. Each pass works on one row per link and never gathers the
    neighbours of a node.
    """
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    mark = None
    while True:
        edges = store(_small_star(_large_star(edges)), "components")
        found = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(a % 1000003 + b % 999983)")).first()
        if found == mark or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = found
