"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.staging import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Every link (``a``, ``b``) with the smallest of ``a`` and all its partners as ``low``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(smallest, "a").select("a", "b", F.least("a", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    Alternately links the larger and the smaller partners of each node to the
    smallest of them, until every node is linked to its component alone.
    Partners are never collected, so a node may have any number of them.
    """
    links = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    while True:
        both = links.union(links.select("b", "a"))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), "low")
        larger = larger.where("a <> low").distinct().withColumnRenamed("low", "b")
        smaller = _to_smallest(larger)
        smaller = smaller.select("b", "low").union(smaller.select("a", "low"))
        turned = stored(
            smaller.toDF("a", "b").where("a <> b").distinct(), "links"
        )
        if links.count() == turned.count() and links.exceptAll(turned).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = turned
