"""Connected components of a large graph, each named by its smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import free_unused, materialized


def _hooked(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node among them and itself.

    With ``larger`` only neighbours above the node move, otherwise the node and
    its smaller neighbours do.
    """
    if larger:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = near.join(least, "a").select("a", "b", "low")
    if larger:
        pairs = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        pairs = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b")))
    return pairs.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the undirected ``edges`` (a, b).

    Nodes are hooked onto their smallest neighbour in alternating large and
    small steps until each component is a star around its smallest node; the
    number of rounds grows with the logarithm of the longest path.  Every round
    is checkpointed, and what the one before it left on disk is freed.  Nodes
    without edges are not listed.
    """
    links, before = edges.where("a <> b").select("a", "b").distinct(), None
    while True:
        links = materialized(_hooked(_hooked(links, larger=True), larger=False))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
        free_unused(edges.sparkSession)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
