"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is the component's least node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to its least neighbour.  Every step is a
    grouped minimum and a join on edges, so a node with very many neighbours is
    reduced before the shuffle and its join partition can be split; the number
    of steps grows with the logarithm of the longest path.  Self-loops and
    repeated edges change nothing, and an edge with a null end is ignored.
    """
    pairs = edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    nodes = pairs
    pairs = pairs.where("u > v").distinct()
    before = None
    while True:
        both = pairs.select("u", "v").union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        pairs = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "components")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(nodes.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
                       .join(roots, "node", "left_anti")).distinct()
