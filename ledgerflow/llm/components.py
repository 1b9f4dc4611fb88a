"""Connected components of a large graph, by alternating large-star and small-star steps.

Each step points the neighbours of a node at the smallest one among them (Kiveris et al., 2014). The
graph shrinks to stars around the smallest node of each component in a few rounds. Every step is a
grouped minimum and a join, so a node with very many neighbours is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def _star(edges: DataFrame, keep: Column) -> DataFrame:
    """Point the neighbours of each ``node`` that satisfy ``keep`` at the smallest of all of them."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    linked = edges.join(least.select("node", F.least("least", "node").alias("least")), "node").where(keep)
    return linked.select(F.col("other").alias("node"), F.col("least").alias("other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component's name is its smallest node."""
    edges = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .where("node != other").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges = stored(_star(both, F.col("other") > F.col("node")).where("node != other").distinct(), "large-star")
        nodes = edges.select("node", F.col("node").alias("other"))
        edges = stored(_star(edges.unionByName(nodes), F.lit(True)).where("node != other").distinct(), "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
