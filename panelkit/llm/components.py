"""Connected components of a link table, by repeated large-star and small-star steps on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.lineage import stored


def _to_lowest(links: DataFrame, keep: str) -> DataFrame:
    """Link each node's selected neighbours to the lowest node among it and its neighbours."""
    lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.join(lowest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    A node with very many links is no bottleneck: its lowest neighbour comes from a partial
    aggregate, and the join back splits where it is skewed. Each step is stored, so a lost executor
    repeats that step alone. Links with a null end and links of a node to itself are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges, before = stored(edges.distinct()), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_lowest(both, "b > a").where("a > b").distinct()
        small = _to_lowest(large, "b > low").unionByName(large.groupBy("a").agg(F.min("b").alias("b")))
        edges = stored(small.where("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
