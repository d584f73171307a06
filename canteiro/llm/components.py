"""Connected components of a table of links, in the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of every node to the smallest of them (the node itself
    included): its larger neighbours, or its smaller ones and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    smallest = both.groupBy("a").agg(F.min("b").alias("_least")).select(
        F.col("a").alias("_node"), F.least("a", "_least").alias("_least"))
    near = both.join(smallest, both["a"] == smallest["_node"])
    if larger:
        tied = near.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
    else:
        tied = near.select("b", "_least").unionByName(smallest.select(F.col("_node").alias("b"), "_least")) \
            .select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return tied.filter(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node
    in ``links`` (columns ``a`` and ``b``, of one orderable type).

    Neighbours are tied to ever smaller nodes, alternating between larger and
    smaller neighbours, until each component is a star around its smallest
    node. A node's links are reduced to one minimum before they meet, and
    rounds grow with the logarithm of the longest chain. Null ends and loops
    are ignored; nodes without a link to another node do not appear.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a != b").distinct().checkpoint())
    seen = None
    while True:
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
