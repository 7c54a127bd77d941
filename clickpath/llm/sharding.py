"""Deal rows to weighted shards down a tree of regions, racks and shards.

At every level each child of the node reached so far draws a number from the
row's key, scaled by the child's weight, and the smallest draw wins.  A node
weighs as much as the shards below it, so every shard gets its share of the
keys, and a row's place depends on its key and the tree alone.

A draw depends only on the key, the child's name and the child's weight.  When
weights change, rows therefore move only into subtrees that grew and out of
subtrees that shrank; inside every other subtree nothing moves.  A shard added
as a region of its own takes rows only into itself.

Everything is DataFrame expressions.  Placing rows needs no shuffle; numbering
them inside their shards cuts each shard into cells of bounded size, so no
task sorts a whole shard.

Defined results: rows with equal keys get the same shard, null keys included;
shards that weigh nothing get no rows; an empty table stays empty; other
columns pass through unchanged, whatever their names.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.staging import documents

# Rows that one task numbers at a time.
ROWS_PER_CELL = 200_000


class Shard(NamedTuple):
    """A shard's place in the tree and its weight."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Shards 0, 1, ... of equal weight in regions of equally many racks."""
    per_region = racks * shards_per_rack
    return [
        Shard(f"region-{s // per_region}", f"rack-{s % per_region // shards_per_rack}", s)
        for s in range(shards)
    ]


def _nodes(tree: Iterable[tuple], path: str = "") -> Column:
    """A level of the tree as an array of (name, weight, below) literals.

    The tree holds tuples of names that end with shard number and weight;
    ``below`` is the next level, or the shard's number.
    """
    nodes = []
    for name, members in itertools.groupby(sorted(tree), key=lambda place: place[0]):
        rest = [place[1:] for place in members]
        full = f"{path}/{name}"
        weight = float(sum(place[-1] for place in rest))
        below = _nodes(rest, full) if len(rest[0]) > 1 else F.lit(name)
        if weight > 0:
            nodes.append(
                F.struct(F.lit(full).alias("name"), F.lit(weight).alias("weight"), below.alias("below"))
            )
    return F.array(*nodes)


def _winner(nodes: Column, key: Column) -> Column:
    """What lies below the node with the smallest weighted draw."""

    def draw(node: Column) -> Column:
        # Evenly between 0 and 1, neither included.
        even = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 12) + F.lit(0.5)) / F.lit(2.0**52)
        return F.struct((-F.log(even) / node["weight"]).alias("draw"), node.alias("node"))

    return F.array_min(F.transform(nodes, draw))["node"]["below"]


def shard_of(key: Column, tree: Iterable[Shard]) -> Column:
    """The shard that the tree gives to a key."""
    tree = list(tree)
    if not any(place.weight > 0 for place in tree) or any(place.weight < 0 for place in tree):
        raise ValueError("weights must not be negative, and one at least must be above 0")
    racks = _winner(_nodes(tree), key)
    return _winner(_winner(racks, key), key)


def place(docs: DataFrame, tree: Iterable[Shard], key: str = "doc_id") -> DataFrame:
    """Every row's place: ``doc`` (the whole row as a struct), ``shard`` and ``slot``.

    Slots number the rows of a shard from 0 without gaps.  They follow from the
    rows alone, so reruns agree; which of two equal rows comes first makes no
    difference.
    """
    cells = docs.count() // ROWS_PER_CELL + 1
    placed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        shard_of(docs[key], tree).alias("shard"),
        F.pmod(F.xxhash64(F.lit("cell"), docs[key]), F.lit(cells)).alias("cell"),
    )
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "cell")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "cell", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    )
    in_cell = Window.partitionBy("shard", "cell").orderBy(f"doc.{key}", F.xxhash64("doc"))
    return (
        placed.withColumn("place", F.row_number().over(in_cell) - 1)
        .join(starts, ["shard", "cell"])
        .select("doc", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size and checksum, its shard of 16 and slot, and its shard of 17.

    The seventeenth shard is a region of its own.
    """
    tree = even_tree(16)
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return place(sized, tree).select(
        "doc.doc_id",
        "doc.size",
        "doc.text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc.doc_id"), [*tree, Shard("region-new", "rack-0", 16)]).alias("grown_shard"),
    )
