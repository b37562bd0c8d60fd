"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Every link (node, other) with ``low``: the least node next to or equal to ``node``."""
    least = links.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("low"))
    return links.join(least, "node")


def stars(edges: DataFrame) -> DataFrame:
    """Reduce edges (a, b) to (node, root): each node with the least node it can reach.

    Roots themselves and nodes without an edge are not listed.  The method
    alternates two steps until nothing changes: every node passes its least
    neighbour to its larger neighbours, then to its smaller ones.  The number
    of rounds grows with the logarithm of the graph's size, not with its
    diameter.  Minima combine before the shuffle and no neighbour list is ever
    gathered, so a node linked to a third of all others is no special case.
    """
    current = stored(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .where("node <> other")
        .distinct(),
        "components",
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select("node", F.col("other").alias("root"))
        before = state
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        outward = (
            _nearest(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .distinct()
        )
        lowered = _nearest(outward)
        inward = (
            lowered.select(F.col("other").alias("node"), F.col("low").alias("other"))
            .unionByName(lowered.select("node", F.col("low").alias("other")))
            .where("node <> other")
            .distinct()
        )
        current = stored(inward, "components")
