"""Connected components of a graph given as links, by alternating star contractions.

Each round first ties every larger neighbour of a node to its smallest neighbour, then every
smaller one.  Paths shrink quickly and end as stars around the smallest node.  All steps are
group-wise minima and joins, so neither a hub node nor a large component lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.llm.shared import stored


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node next to it (or to the node itself)."""
    around = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        around = around.union(links.select(F.col("b"), F.col("a")))
    least = around.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    tied = around.join(least, "u")
    out = tied.where(F.col("v") > F.col("u")) if larger else tied
    out = out.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger:
        out = out.union(least.select("u", "m"))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Links to oneself, repeated links and links with a null end add nothing.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        links = stored(_contract(_contract(links, larger=True), larger=False), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
