"""Connected components of a graph that is kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (long ``a``, ``b``) is connected with.

    Returns ``node`` and ``component``. Nodes without an edge, or only one to
    themselves, are not listed. Each round merges every node into its first
    neighbour and drops edges that became loops. Neighbours are ordered by number and by
    hash in turn: the first collapses stars around a small number at once, the
    second halves long chains. The number of rounds therefore grows with the
    logarithm of the graph's size, and only edge tables are shuffled.
    """
    edges = stored(edges.filter("a <> b").select("a", "b").distinct(), "edges")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = (lambda c: F.xxhash64(c, F.lit(turn))) if turn % 3 == 0 else F.col
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min_by("b", rank("b")).alias("b"))
        parents = stored(first.filter(rank("b") < rank("a")), "parents")
        moved = edges
        for end in ("a", "b"):
            to = parents.select(F.col("a").alias(end), F.col("b").alias("to"))
            moved = moved.join(to, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        labels = labels.join(parents.select(F.col("a").alias("root"), F.col("b").alias("to")), "root", "left")
        labels = stored(labels.select("node", F.coalesce("to", "root").alias("root")), "labels")
        edges = stored(moved.filter("a <> b").select("a", "b").distinct(), "edges")
    least = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(least, "root").select("node", "component")
