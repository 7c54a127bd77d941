"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.rounds import RoundTable


def _to_smallest(links: DataFrame) -> DataFrame:
    """Every link (``a``, ``b``) with the smallest of ``a`` and all its partners as ``low``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(smallest, "a").select("a", "b", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``links`` has the columns ``a`` and ``b``, of any type that sorts.

    Alternately links the larger and the smaller partners of each node to the
    smallest of them, until every node is linked to its component alone.
    Partners are never collected: their smallest is found by an aggregate that
    each task prepares, and joined back to the links, where adaptive execution
    splits a node with very many of them.
    """
    table = RoundTable("links")
    links = table.write(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    # Links are distinct, so their number and the XOR of their hashes tell whether any changed.
    summary = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    before = links.agg(*summary).first()
    while True:
        both = links.union(links.select("b", "a"))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), "low")
        larger = larger.where("a <> low").distinct().withColumnRenamed("low", "b")
        smaller = _to_smallest(larger)
        smaller = smaller.select("b", "low").union(smaller.select("a", "low")).toDF("a", "b")
        links = table.write(smaller.where("a <> b").distinct())
        after = links.agg(*summary).first()
        if before == after:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
