"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node of ``edges`` (``a``, ``b``: bigint) can reach.

    Returns ``node``, ``component`` with one row per node that has an edge; rows with a
    null end are ignored and an edge from a node to itself makes it its own component.
    Works by alternating star steps: every node hands its neighbours to the smallest one,
    until all edges point at component minima.  The number of steps grows with the
    logarithm of the longest path, each step is a partial aggregate and a join, and
    reliable checkpoints cut the lineage (``spark.checkpoint.dir`` must be set).
    """
    kept = edges.where("a IS NOT NULL AND b IS NOT NULL").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    state, before = kept.checkpoint(), None
    tasks = 1 + state.count() // EDGES_PER_TASK
    state = state.coalesce(tasks)
    while True:
        both = state.union(state.select("lo", "hi")).toDF("u", "v")
        state = _to_smallest(both, "v > u").coalesce(tasks)
        state = _to_smallest(state.toDF("u", "v"), "true").coalesce(tasks).checkpoint()
        now = state.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo") % 1_000_000_007)).first()
        if now == before:
            break
        before = now
    pairs = state.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return pairs.union(pairs.select("component", "component")).groupBy("node").agg(
        F.min("component").alias("component"))


def _to_smallest(links: DataFrame, moved: str) -> DataFrame:
    """Join every node's neighbours ``v`` (those that ``moved`` selects) to its smallest one."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = links.join(least, "u")
    far = joined.where(moved).select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    own = least.select(F.col("u").alias("hi"), F.col("m").alias("lo"))
    return far.union(own).where("hi >= lo").distinct()
