"""Connected components of a large graph: union-find as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.stored import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_on_smallest(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node instead of to the node itself.

    With ``only_smaller`` a node moves its smaller neighbours and itself,
    otherwise its larger neighbours.  Both keep the components, and in turns
    they flatten every component to a star.
    """
    around = _both_ways(edges)
    if only_smaller:
        around = around.where("b < a")
    roots = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = around.join(roots, "a")
    if only_smaller:
        linked = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            roots.select("a", F.col("root").alias("b"))
        )
    else:
        linked = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Loops, repeated and reversed edges do no harm.  The number of rounds grows
    with the logarithm of the longest path.  A node without edges is not
    listed; no edges give an empty table.
    """
    edges, seen = stored(edges.where("a != b").select("a", "b").distinct(), "links"), None
    while True:
        edges = stored(_hang_on_smallest(_hang_on_smallest(edges, only_smaller=False), only_smaller=True), "links")
        # The number of edges and their hashes' sum stay the same once nothing moves.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
