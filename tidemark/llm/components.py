"""Connected components of a link table, by alternating star contractions.

Every round is two joins on node ids, so a node with very many links is
pre-aggregated for its smallest neighbour and split like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    rest = edges.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rest.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); component is the smallest node id.

    Self links and repeated links are harmless; no links give an empty table.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        edges = stored(small_star(large_star(edges)), "links")
        parents = edges.groupBy("a").agg(F.count("*").alias("parents"))
        unfinished = (edges.select(F.col("b").alias("a")).distinct().join(parents, "a").select("a")
                      .union(parents.where("parents > 1").select("a")))
        if unfinished.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
