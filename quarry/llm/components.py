"""Connected components of links between rows, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from every node of ``links`` (a, b).

    Each round hangs the larger neighbours of every node on its smallest neighbour, then the
    smaller ones too, until nothing changes. The number of rounds grows with the logarithm of the
    longest chain. Minima are aggregated before the shuffle, so a node with very many links costs
    no task more than others. Nodes without links are not listed; links with a null end are
    ignored.
    """
    ordered = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = links.filter("a <> b").select(*ordered).distinct()
    edges = stored(edges, "components")
    before = None
    while (now := _fingerprint(edges)) != before:
        edges, before = stored(_hang(_hang(edges, True), False), "components"), now
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return members.union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest one: of every node the larger ones, or the smaller ones."""
    down = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    up = edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    around = down.union(up) if larger else down
    lowest = around.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.withColumn("lowest", F.least("node", "lowest"))
    if larger:
        hung = up.join(lowest, "node").select(F.col("lowest").alias("low"), F.col("other").alias("high"))
    else:
        hung = down.join(lowest, "node").select(F.col("lowest").alias("low"), F.col("other").alias("high"))
        own = lowest.select(F.col("lowest").alias("low"), F.col("node").alias("high"))
        hung = hung.union(own)
    return hung.filter("low <> high").distinct()
