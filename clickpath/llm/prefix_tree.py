"""The tree of all conversation beginnings, measured along its Euler tour.

Conversations that open with the same turns share work: whatever is computed
for a common beginning serves all of them.  Every distinct sequence of first
turns is a node; below the root, which stands for no turns, each node extends
its parent by one turn.  A node is known by the smallest id of the
conversations that begin with it, and by its depth.

What lies below a node is summed without walking the tree:

1. every node gets an arc that enters and an arc that leaves it, and each arc
   knows which one follows it in the tour around the tree;
2. all arcs learn their position at once by list ranking: in every round each
   one asks the arc it points to, and then points twice as far;
3. running sums over the positions give, as the difference between a node's
   two arcs, the leaves and savings of its subtree.

A conversation with very many turns, a node with very many children and the
tour itself are scanned in chunks, so none of them lands in one task.

Defined results: a null role or text counts as empty; rows without a
conversation id are left out; turns are taken in order of ``turn``, null
first, and equal ones in an order that follows from role and text; repeated
rows are turns of their own; other columns are not looked at; an empty table
gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.mixing import word_count
from clickpath.llm.staging import stored
from clickpath.operators.scan import ordered_scan
from clickpath.rounds import RoundTable

# Rows of one conversation, one family of nodes or the tour that a task scans at a time.
CHUNK = 100_000
# A beginning is told apart by this many sums of 32-bit hashes.
PARTS = 4


def _chunk(position: Column) -> Column:
    return F.coalesce(F.floor(position / CHUNK), F.lit(-(1 << 62)))


def _prefix(depth: Column, sums: list[Column]) -> Column:
    """A beginning as a pair of numbers."""
    return F.struct(*[F.xxhash64(F.lit(i), depth, *sums).alias(f"part{i}") for i in range(2)])


def beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``depth``, ``words``, and the beginnings ``prefix`` and ``parent``.

    A beginning is hashed as the sum of what its turns and their places hash
    to, which a running sum gives for all turns of a conversation.
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    short = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"),
        turns["turn"].cast("long").alias("turn"),
        F.xxhash64(F.lit(0), role, text).alias("hash0"),
        F.xxhash64(F.lit(1), role, text).alias("hash1"),
        word_count(text).alias("words"),
    )
    placed = ordered_scan(
        short,
        key=["conv_id"],
        order=[F.col("turn"), F.col("hash0"), F.col("hash1")],
        chunk=_chunk(F.col("turn")),
        sums={"depth": F.lit(1).cast("long")},
    )
    own = [f"own{i}" for i in range(PARTS)]
    hashed = placed.select(
        "conv_id",
        "depth",
        "words",
        *[
            F.xxhash64(F.lit(i), "depth", "hash0", "hash1").bitwiseAND(0xFFFFFFFF).alias(own[i])
            for i in range(PARTS)
        ],
    )
    summed = ordered_scan(
        hashed,
        key=["conv_id"],
        order=[F.col("depth")],
        chunk=_chunk(F.col("depth")),
        sums={f"sum{i}": F.col(own[i]) for i in range(PARTS)},
    )
    sums = [F.col(f"sum{i}") for i in range(PARTS)]
    before = [F.col(f"sum{i}") - F.col(own[i]) for i in range(PARTS)]
    return summed.select(
        "conv_id",
        "depth",
        "words",
        _prefix(F.col("depth"), sums).alias("prefix"),
        _prefix(F.col("depth") - 1, before).alias("parent"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each run of equal prefixes, comma-joined.

    A run is hashed as it streams by and never held whole.
    """
    current, digest = None, hashlib.sha256()

    def finished() -> pa.RecordBatch:
        row = {"prefix": dict(zip(("part0", "part1"), current)), "ends_sha256": digest.hexdigest()}
        return pa.RecordBatch.from_pylist([row], SHA_SCHEMA)

    for batch in batches:
        if not batch.num_rows:
            continue
        first, second = (part.to_numpy(zero_copy_only=False) for part in batch["prefix"].flatten())
        changes = np.flatnonzero((first[1:] != first[:-1]) | (second[1:] != second[:-1])) + 1
        ids = batch["conv_id"].to_pylist()
        for start, end in zip([0, *changes], [*changes, len(ids)]):
            key = (int(first[start]), int(second[start]))
            joined = ",".join(map(str, ids[start:end]))
            if key == current:
                digest.update(f",{joined}".encode())
            else:
                if current is not None:
                    yield finished()
                current, digest = key, hashlib.sha256(joined.encode())
    if current is not None:
        yield finished()


SHA_SCHEMA = pa.schema(
    [
        ("prefix", pa.struct([("part0", pa.int64()), ("part1", pa.int64())])),
        ("ends_sha256", pa.string()),
    ]
)


def tour_positions(arcs: DataFrame) -> DataFrame:
    """Each arc's ``position`` in a list given as ``arc`` and ``next``; the last arc has position 0.

    Positions count up to the end, so all others are negative.  ``next`` is
    null for the last arc.
    """
    table = RoundTable("tour")
    ends = F.col("next").isNull()
    arcs = table.write(
        arcs.select("arc", "next", F.when(ends, 0).otherwise(-1).cast("long").alias("position"))
    )
    for _ in range((arcs.count() - 1).bit_length()):
        ahead = arcs.select(
            F.col("arc").alias("next"), F.col("next").alias("after"), F.col("position").alias("more")
        )
        moved = (
            arcs.where(~ends)
            .join(ahead, "next")
            .select("arc", F.col("after").alias("next"), (F.col("position") + F.col("more")).alias("position"))
        )
        arcs = table.write(moved.union(arcs.where(ends)))
    return arcs.select("arc", "position")


def _arc(conv_id: str, depth: Column, leaves: bool) -> Column:
    return F.struct(
        F.col(conv_id).alias("conv_id"), depth.alias("depth"), F.lit(leaves).alias("leaves")
    )


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every node's subtree, by ``conv_id`` and ``depth``."""
    depth = F.col("depth")
    entered = F.when(
        F.col("first_child").isNotNull(), _arc("first_child", depth + 1, False)
    ).otherwise(_arc("conv_id", depth, True))
    left = F.when(F.col("sibling").isNotNull(), _arc("sibling", depth, False)).when(
        depth > 0, _arc("parent_conv_id", depth - 1, True)
    )
    arcs = nodes.select(
        F.explode(
            F.array(
                F.struct(_arc("conv_id", depth, False).alias("arc"), entered.alias("next")),
                F.struct(_arc("conv_id", depth, True).alias("arc"), left.alias("next")),
            )
        ).alias("step")
    ).select("step.*")
    leaf = F.when(F.col("first_child").isNull(), 1).otherwise(0).cast("long")
    own = nodes.select("conv_id", "depth", leaf.alias("leaf"), "saving")
    placed = (
        tour_positions(arcs)
        .select("arc.*", "position")
        .join(own, ["conv_id", "depth"])
        .withColumn("tour", F.lit(0))
    )
    counted = {
        name: F.when(F.col("leaves"), 0).otherwise(F.col(name)) for name in ("leaf", "saving")
    }
    summed = ordered_scan(
        placed,
        key=["tour"],
        order=[F.col("position")],
        chunk=_chunk(F.col("position")),
        sums={f"{name}_so_far": value for name, value in counted.items()},
        rows_per_task=CHUNK,
    )

    def below(name: str) -> Column:
        so_far = F.col(f"{name}_so_far")
        return F.sum(F.when(F.col("leaves"), so_far).otherwise(F.col(name) - so_far))

    return summed.groupBy("conv_id", "depth").agg(
        below("leaf").alias("n_leaves"), below("saving").alias("saved_tokens")
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree.

    Args:
        turns: ``conv_id``, ``turn``, ``role`` and ``text``.
        conversations: ``conv_id`` of all conversations, needed only where
            some have no turns; those belong to the root alone.

    Returns:
        ``conv_id`` (the smallest of the conversations that begin with the
        node), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
        ``n_children``, ``n_leaves`` (childless nodes of the subtree),
        ``saved_tokens`` (words of the subtree's turns that need not be read
        again, since another conversation has them) and ``ends_sha256`` (of
        the ids of the conversations that end at the node, comma-joined).
    """
    turns = stored(beginnings(turns), "beginnings")
    last = turns.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"))
    nothing = _prefix(F.lit(0).cast("long"), [F.lit(0).cast("long")] * PARTS)
    if conversations is not None:
        every = conversations.where(conversations["conv_id"].isNotNull()).select(
            conversations["conv_id"].cast("long").alias("conv_id")
        )
        last = every.distinct().join(last, "conv_id", "full_outer").withColumn(
            "prefix", F.coalesce("prefix", nothing)
        )
    last = stored(last, "conversation-ends")
    ends = (
        last.repartition("prefix").sortWithinPartitions("prefix", "conv_id")
        .mapInArrow(_digests, "prefix struct<part0:long,part1:long>, ends_sha256 string")
    )
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    smallest = root.first()["conv_id"]

    grouped = turns.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"),
        F.first("words").alias("words"),
    )
    grouped = stored(grouped, "beginning-groups")
    parents = grouped.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top = grouped.where("depth = 1").withColumn("parent_conv_id", F.lit(smallest).cast("long"))
    deeper = grouped.where("depth > 1").join(parents, "parent").select(*top.columns)
    below = ordered_scan(
        top.union(deeper).withColumn("rank", -F.col("conv_id")),
        key=["parent_conv_id", "depth"],
        order=[F.col("rank")],
        chunk=_chunk(F.col("rank")),
        lasts_before={"sibling": F.col("conv_id")},
    ).drop("rank", "parent")
    above = root.where("n_convs > 0").select(
        nothing.alias("prefix"),
        "conv_id",
        F.lit(0).cast("long").alias("depth"),
        "n_convs",
        F.lit(0).cast("long").alias("words"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(None).cast("long").alias("sibling"),
    )
    nodes = stored(below.unionByName(above), "nodes")
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")
    ).agg(F.count(F.lit(1)).alias("n_children"), F.min("conv_id").alias("first_child"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").withColumn(
        "saving", (F.col("n_convs") - 1) * F.col("words")
    )
    nodes = stored(nodes.join(ends, "prefix", "left"), "nodes")
    return nodes.join(_subtree_sums(nodes), ["conv_id", "depth"]).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
