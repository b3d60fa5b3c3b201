"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.sources.shared import stored


def _towards_least(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Link neighbours of each node to the least node around it.

    keep_larger: the neighbours above the node (pairs hold both directions);
    otherwise those below it and the node itself. The least node comes from an
    aggregate, so a node with very many neighbours is summed up before the join.
    """
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = pairs.where("b > a") if keep_larger else pairs
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not keep_larger:
        linked = linked.union(least.select("a", "least"))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and component (its least reachable node) for every node of edges (a, b).

    Alternates two steps that hang nodes below ever smaller neighbours until
    every component is a star around its least node. Each round is written to
    the shared folder. Nodes without an edge to another node are absent.
    """
    stars = stored(edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = stars.union(stars.select("b", "a"))
        larger = _towards_least(both, keep_larger=True)
        stars = stored(_towards_least(larger, keep_larger=False), "links")
