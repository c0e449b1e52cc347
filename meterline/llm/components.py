"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` has two columns of comparable ids, in any direction and with repeats. Returns ``node``
    and ``component``; nodes without a link to another node are not listed. Each round points larger
    neighbours, then smaller ones, at a node's smallest neighbour until every component is a star.
    A hub costs one aggregated row and a join that adaptive execution can split, and each round is
    stored, so no lineage builds up.
    """
    a, b = links.columns
    edges = stored(_distinct(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))), "links")
    before = None
    while (now := _signature(edges)) != before:
        edges, before = stored(_contract(edges), "links"), now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("high > low").distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _contract(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    larger = _distinct(both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low"))
    least = larger.groupBy("high").agg(F.min("low").alias("least"))
    smaller = larger.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return _distinct(smaller.union(least.select("high", "least")))
