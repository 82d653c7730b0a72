"""Connected components of a graph whose edges are a DataFrame.

Alternates two steps until the edges stop changing. The *large star* links
every larger neighbour of a node to the smallest node around it, the *small
star* does the same with the smaller neighbours. Each step is one aggregate
and one join, never a node's neighbour list, so a hub with millions of
edges is combined before the shuffle and split by the skew join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node ``a`` to the smaller ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(least.select("a", F.col("m").alias("b"))).filter("a <> b").distinct()


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (columns ``a``, ``b``, both long) but the roots.

    ``root`` is the smallest node reachable. Repeated edges, both
    directions of an edge and loops change nothing; edges with a null end
    are left out; no edges give no rows.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        edges = materialize(edges, job)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        edges = _small_star(_large_star(edges))
