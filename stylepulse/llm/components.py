"""Connected components of a graph, found by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stylepulse.llm.corpus import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``links`` (a, b).

    Each round links all larger neighbours of a node to the smallest one around it, then does so
    for the smaller neighbours. This keeps the components and ends when only stars are left,
    after a number of rounds that grows with the logarithm of the number of nodes. Each round
    is checkpointed, and hubs are reduced to their smallest neighbour before anything is joined.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("component", "node"))
        smallest = both.groupBy("node").agg(F.min("component").alias("low")).select(F.col("node").alias("hub"), F.least("node", "low").alias("low"))
        large = edges.join(smallest, F.col("component") == F.col("hub")).select("node", F.col("low").alias("component")).distinct()
        smallest = large.groupBy("node").agg(F.min("component").alias("low"))
        linked = large.join(smallest, "node")
        edges = checkpointed(
            linked.select(F.col("component").alias("node"), F.col("low").alias("component"))
            .union(smallest.select("node", "low")).where("node <> component").distinct()
        )
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == before:
            return edges
