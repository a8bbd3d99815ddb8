"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliokit.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """Smallest node (`root`) that each node (`id`) with an edge is connected to.

    `edges` has columns `a` and `b`.  Every pass ties the neighbours of a node
    to the smallest of them, first the larger and then the smaller ones, until
    each component is a star; the number of passes grows with the logarithm of
    its size.  No node's neighbours are gathered in one row or task.
    """
    edges = saved(_distinct(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "edges")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = mark
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = _distinct(both.join(least, F.col("a") == F.col("of")).where("b > a").select(
            F.col("b").alias("a"), F.col("root").alias("b")))
        least = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("root"))
        smaller = larger.join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = saved(_distinct(smaller.union(least.select("of", "root"))), "edges")


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").distinct()
