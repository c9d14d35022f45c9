"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.common import checkpointed


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node `a` to the least node among them and `a`."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = edges.join(least, "a")
    if larger_only:
        return joined.filter("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    hooked = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own)
    return hooked.filter("a <> b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node of `edges` (a > b) either has one link, to a lesser node, or is linked to."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end")).select("end.*")
    links = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return links.filter("up > 1 or (up = 1 and least = 0)").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Returns (node, component) for every node of `links` (a, b); component is the least node.

    Alternates two steps until each component is a star around its least node: hook larger neighbours to the least
    neighbour, then hook smaller neighbours to it. Each step keeps at most as many links as
    there were, so nothing grows, and a hub with many neighbours is only ever aggregated
    or joined, never collected. The number of rounds grows with the logarithm of the
    longest chain. Self-links and nulls are ignored; an empty table gives an empty table.
    """
    edges = checkpointed(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hook(both, larger_only=True)
        edges = checkpointed(_hook(edges, larger_only=False))
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)
