"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelgate.llm.tables import written


def _linked_to_least(edges: DataFrame, towards_larger: bool) -> DataFrame:
    """Link the neighbours of each node on one side to the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    if towards_larger:
        moved = both.filter("b > a").join(least, "a").select("b", "least")
    else:
        smaller = both.filter("b < a").join(least, "a")
        moved = smaller.select("b", "least").union(smaller.select("a", "least"))
    return moved.toDF("b", "a").filter("a <> b").select("a", "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Give every node of the edges ``(a, b)`` the least node that it is connected to.

    Alternates two steps that link larger, then smaller neighbours of every
    node to the least node around it, until each component is a star. Every
    step is a partial aggregation and a join; the number of rounds grows with
    the logarithm of the longest chain. Returns ``(node, component)``, with no
    row for nodes without an edge to another node.
    """
    star = written(edges.select("a", "b").filter("a <> b")
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "edges")
    while True:
        # In a star forest no node is both a centre and a leaf, and no leaf has two centres.
        leaves = star.groupBy("b").agg(F.count("*").alias("centres"))
        loose = (leaves.filter("centres > 1").select("b")
                 .union(star.join(leaves.select(F.col("b").alias("a")), "a", "left_semi").select("a")))
        if loose.isEmpty():
            break
        star = written(_linked_to_least(_linked_to_least(star, True), False), "edges")
    nodes = star.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.union(star.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
