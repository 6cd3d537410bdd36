"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    ``links`` has bigint columns ``a`` and ``b``; the result has one row
    (``node``, ``component``) per node that has a link to another node. Links from a node
    to itself and links with nulls are ignored.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. The number of
    links never grows, a hub's links are split by the joins, and the number of
    rounds grows with the logarithm of the graph. Each round is stored, so a
    lost executor repeats one round at most.
    """
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    edges = stored(edges, "links")
    seen = _digest(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "nearest")
        large = (both.join(nearest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u")
                 .select(F.explode(F.array(
                     F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
                     F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u <> v").distinct())
        edges = stored(small, "links")
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free hash of the links; equal digests mean equal sets."""
    low = F.xxhash64("u", "v")
    row = edges.agg(F.count("*"), F.sum(low.cast("decimal(38,0)")), F.bit_xor(low)).first()
    return tuple(row)
