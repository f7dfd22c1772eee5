"""Connected components of an edge table by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.store import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)`` but the components' own smallest.

    ``component`` is the smallest node reachable. Each pass joins every node to
    the smallest of its neighbours, first upwards and then downwards, until the
    edges form stars around the smallest nodes. The number of edges never grows,
    and a node with many neighbours is only ever aggregated by a minimum. Rows
    with null or equal ends are ignored.
    """
    current = scratch.save(edges.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    signature = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if found == signature or not found[0]:
            return current.select(F.col("v").alias("node"), F.col("u").alias("component"))
        signature = found
        both = current.unionByName(current.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        # Every larger neighbour of v moves to the smallest node around v.
        up = current.select(F.col("u").alias("v"), F.col("v").alias("w")).join(least, "v").select(F.col("w").alias("v"), F.col("m").alias("u"))
        up = up.unionByName(least.where("m < v").select("v", F.col("m").alias("u"))).distinct()
        up = scratch.save(up)
        # Then the smaller neighbours of a node move to the smallest of them.
        low = up.groupBy("v").agg(F.min("u").alias("m"))
        down = up.join(low, "v").where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        following = scratch.save(low.select("v", F.col("m").alias("u")).unionByName(down).distinct())
        scratch.drop(current, up)
        current = following
