"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.session import checkpoint_root


def _to_smallest(edges: DataFrame, onward: bool) -> DataFrame:
    """Hang neighbours on the smallest one around: larger neighbours (``onward``), or the smaller ones and the node."""
    if onward:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(smallest, "a")
    if onward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionByName(smallest.select("a", F.col("least").alias("b")))
    return moved.distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it (``root``), for every node of ``links`` (a, b) but the roots.

    Alternating star contraction: each round hangs nodes closer to their component's
    smallest, until all hang on it directly. A node with very many links is only ever
    aggregated and joined, never gathered. Rounds are checkpointed.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = _to_smallest(_to_smallest(edges, True), False).checkpoint()
