"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from telegrid.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of longs, each node but the roots, and its root: the smallest node it reaches.

    Alternates two steps until every node hangs on its root: neighbours of a node are
    hung on the smallest of them, first the larger ones, then the smaller ones.  Each step
    is a grouped minimum and a join, and the number of steps grows with the logarithm of
    the longest path.  Null ends are left out; an empty table gives an empty result.
    """
    now = written(edges.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "components")
    state = None
    while True:
        both = now.union(now.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = both.where("root > node").join(least, "node").select(
            F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        now = written(small.where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                      .union(least.select("node", "least")).distinct(), "components")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return now
