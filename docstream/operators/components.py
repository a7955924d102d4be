"""Connected components of a graph given by its links, for ids that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.session import scratch_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest id it is linked with, directly or through others.

    Nodes that are the smallest of their component, or linked only to themselves, are left out.

    Each pass hangs all larger neighbours of a node, then the node and its smaller ones, on the
    smallest neighbour (the "large-star" and "small-star" steps), which needs few passes also
    for long chains. Neighbours are never gathered: a node with very many of them costs one
    running minimum and a join. Every pass is checkpointed, so lost executors don't restart it.
    """
    scratch_root(links.sparkSession)
    u, v = F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    edges, seen = links.select(u, v).where("node <> component").distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == seen:
            return edges
        seen = state
        both = edges.union(edges.select("component", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").select("other", "least").where("other <> least")
        edges = small.union(least).toDF("node", "component").distinct().checkpoint()
