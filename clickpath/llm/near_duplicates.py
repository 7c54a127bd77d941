"""Group documents whose word-shingle sets are nearly equal.

Two documents are linked if the Jaccard similarity of their sets of word
shingles reaches a threshold; a group is a connected component of links.

Candidates come from an LSH forest.  Each set has a MinHash signature of
``HASHES`` values, and each of ``TREES`` trees sorts the signatures in an order
of its own, starting at another value.  A region of a tree is the run of
signatures that agree in their first ``DEPTH`` values.  Within a region the
neighbours in sorted order, which share the longest prefixes, are candidates,
however deep that prefix is.  In a crowd of variants of one text, neighbours
are mostly other variants; so the member next to the region's commonest values,
which is the text they all vary, is a candidate for every member too.  A member
that may be too far from it meets the members most like itself.

Candidates are confirmed on the full shingle sets.  The most similar candidate
of every document comes first; after that only pairs that would join two
groups need to be looked at.  Last, every region that still holds members of
several groups is searched in full: all its pairs that would join two groups
and whose signatures allow it are compared, in blocks, and never written out.

Equal sets are one class from the start and take part once.  A region with more
than ``PART`` members is cut where its sorted order goes on to other values, so
its parts agree in longer prefixes.  The parts' central members and those at
their borders meet in a second round.

Defined results: a text with fewer words than a shingle is one shingle; a text
without words, or null, has an empty set and is linked with nothing; repeated
rows have equal sets; an empty table has no groups; other columns pass through
:func:`keep_one` unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.components import components
from clickpath.llm.runs import bounds, whole_groups
from clickpath.llm.staging import documents, stored
from clickpath.llm.words import hash_words, joined, mixed

SHINGLE = 5
# Percent of the union that must be shared.
THRESHOLD = 80

HASHES, TREES, DEPTH = 128, 20, 4
# Largest part of a region that is read at once.
PART = 4096
# Shingles of the members that meet in one block of the full search.
SHINGLES = 1 << 22
# A member that is not surely similar to the centre also meets its closest members.
CLOSEST = 3

_FACTORS = np.random.default_rng(23).integers(0, 1 << 63, HASHES, np.uint64) * 2 + 1
# Texts are read in groups of about this many bytes.
_AT_ONCE = 1 << 22


def shingle_sets(texts: list[bytes | None], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    start = 0
    while start < len(texts):
        end, total = start, 0
        while end < len(texts) and (end == start or total < _AT_ONCE):
            total += len(texts[end] or b"")
            end += 1
        data, places = joined(texts[start:end])
        words = hash_words(data)
        cuts = np.searchsorted(words.starts, places)
        for first, last in zip(cuts, cuts[1:], strict=False):
            own = words.hashes[first:last]
            shingles = own[: max(len(own) - size + 1, min(len(own), 1))].copy()
            for i in range(1, min(size, len(own))):
                shingles = mixed(shingles) + own[i : i + len(shingles)]
            yield np.unique(mixed(shingles))
        start = end


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    smallest = np.full(HASHES, 0xFFFFFFFF, np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[start : start + 2048] * _FACTORS[:, None]
        np.minimum(smallest, part.min(axis=1) >> np.uint64(32), out=smallest)
    return smallest.astype(">u4")


def sketched(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id, n_shingles``, the identity of the shingle set, and its signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures = [], [], []
            for own in shingle_sets(batch["text"].cast(pa.binary()).to_pylist(), size):
                counts.append(len(own))
                sums = np.array([own.sum(), mixed(own ^ _FACTORS[0]).sum(), len(own)], np.uint64)
                keys.append(sums.tobytes())
                signatures.append(signature(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(counts, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(signatures, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, signature binary"
    )


def _centre(values: np.ndarray) -> int:
    """The member that has the commonest value most often."""
    common = np.empty(values.shape[1], values.dtype)
    for i, column in enumerate(np.sort(values, axis=0).T):
        edges = bounds(column)
        common[i] = column[edges[np.diff(edges).argmax()]]
    return int((values == common).sum(axis=1).argmax())


def _agreement(threshold: int, deviations: int) -> float:
    """The share of equal signature values so many standard deviations from the threshold."""
    share = threshold / 100
    return share + deviations * (share * (1 - share) / HASHES) ** 0.5


def _region_pairs(threshold: int, marked: bool = False):
    """Candidates in parts of regions.

    With ``marked`` also some members as pairs with themselves: each part's central
    one, alike 1, and the first and last in sorted order, alike 0.
    """

    least_alike, surely_alike = _agreement(threshold, -4), _agreement(threshold, 2)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            region, node = table["region"].to_numpy(), table["node"].to_numpy()
            size, tree = table["n_shingles"].to_numpy(), table["tree"].to_numpy()
            raw = b"".join(table["signature"].to_pylist())
            values = np.frombuffer(raw, ">u4").reshape(-1, HASHES).astype(np.uint32)
            edges = bounds(table["part"].to_numpy())
            left, right, centres, borders = [], [], [], []
            for first, last in zip(edges, edges[1:], strict=False):
                members = np.arange(first, last)
                if len(members) > 2:
                    own = values[first:last]
                    middle = _centre(own)
                    centre = members[middle]
                    far = np.flatnonzero((own == own[middle]).mean(axis=1) < surely_alike)
                    for i in range(0, len(far), 16):
                        alike = (own[far[i : i + 16], None] == own).mean(axis=2)
                        alike[np.arange(len(alike)), far[i : i + 16]] = 0
                        for _ in range(min(CLOSEST, len(own) - 1)):
                            best = alike.argmax(axis=1)
                            left.append(members[far[i : i + 16]])
                            right.append(members[best])
                            alike[np.arange(len(alike)), best] = 0
                    start = _start(int(tree[first]))
                    turned = np.roll(own, -start, axis=1).astype(">u4")
                    order = np.argsort(turned.view(f"S{4 * HASHES}").ravel(), kind="stable")
                    members = members[order]
                    left.append(np.full(len(members), centre))
                    right.append(members)
                else:
                    centre = first
                left.append(members[:-1])
                right.append(members[1:])
                if marked:
                    centres.append(centre)
                    borders += [members[0], members[-1]]
            a, b = np.concatenate(left), np.concatenate(right)
            alike = np.concatenate(
                [
                    (values[a[i : i + 4096]] == values[b[i : i + 4096]]).mean(axis=1)
                    for i in range(0, len(a), 4096)
                ]
                or [np.zeros(0)]
            )
            small, large = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
            good = (alike >= least_alike) & (100 * small >= threshold * large) & (a != b)
            marks = np.array(centres + borders, np.int64)
            a, b = np.append(a[good], marks), np.append(b[good], marks)
            alike = np.concatenate([alike[good], np.ones(len(centres)), np.zeros(len(borders))])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(region[a]),
                    pa.array(np.minimum(node[a], node[b])),
                    pa.array(np.maximum(node[a], node[b])),
                    pa.array(alike),
                ],
                ["region", "a", "b", "alike"],
            )

    return pairs


def _start(tree: int) -> int:
    """The signature value with which a tree's order begins."""
    return tree * HASHES // TREES


def _in_parts(part: int):
    """Number the parts of sorted regions, each of at most ``part`` neighbours."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            region = batch["region"].to_numpy()
            edges = bounds(region)
            position = np.arange(len(region)) - np.repeat(edges[:-1], np.diff(edges))
            if region[0] == last:
                position[: edges[1]] += held
            last, held = region[-1], position[-1] + 1
            columns = [pa.array(region + position // part), *(batch[c] for c in _MEMBER[1:])]
            yield pa.RecordBatch.from_arrays(columns, _MEMBER)

    return cut


_MEMBER = ["part", "region", "tree", "node", "n_shingles", "signature"]


def _placed(classes: DataFrame) -> DataFrame:
    """The ``region`` of every class in each ``tree``."""
    starts = F.array(
        *[
            F.xxhash64(F.lit(t), F.substring("signature", 4 * _start(t) + 1, 4 * DEPTH))
            for t in range(TREES)
        ]
    )
    return classes.select("*", F.posexplode(starts).alias("tree", "region")).drop("signature")


def candidates(classes: DataFrame, threshold: int = THRESHOLD, part: int = PART) -> DataFrame:
    """Pairs of ``classes`` (``node, n_shingles, signature``) that may be similar enough.

    A pair whose signatures agree less than four standard deviations below the
    threshold is left out.
    """
    placed = _placed(classes).select("node", "tree", "region")
    shared = placed.groupBy("region").agg(F.count("*").alias("members")).where("members > 1")
    members = placed.join(shared, "region").join(classes, "node").withColumn("part", F.col("region"))
    schema = "region long, a long, b long, alike double"

    def met_in(parts: DataFrame, marked: bool) -> DataFrame:
        return (
            parts.select(_MEMBER)
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(_region_pairs(threshold, marked), schema)
        )

    found = stored(met_in(members.where(F.col("members") <= part), False), "candidates")
    crowded = stored(members.where(F.col("members") > part).select(_MEMBER), "crowded")
    if not crowded.isEmpty():
        start = f"4 * int(tree * {HASHES} div {TREES})"
        turned = F.expr(f"concat(substring(signature, {start} + 1), substring(signature, 1, {start}))")
        order = ["region", "turned", "node"]
        in_parts = stored(
            crowded.withColumn("turned", turned)
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .mapInArrow(_in_parts(part), crowded.schema)
            .mapInArrow(_region_pairs(threshold, True), schema),
            "candidates",
        )
        # The centre among the parts' centres is that of the region and meets all its
        # members; the last of a part and the first of the next are neighbours here.
        marks = in_parts.where("a = b").select("region", F.col("a").alias("node")).distinct()
        among = stored(met_in(marks.join(crowded, ["region", "node"]), True), "centres")
        centres = among.where("a = b AND alike = 1").select("region", F.col("a").alias("centre"))
        met = crowded.join(centres, "region").select(
            "region",
            F.least("node", "centre").alias("a"),
            F.greatest("node", "centre").alias("b"),
            F.lit(threshold / 100).alias("alike"),
        )
        found = found.union(in_parts).union(among).union(met)
    return found.where("a <> b").groupBy("a", "b").agg(F.max("alike").alias("alike"))


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full ``sets`` (``node``, ``shingles``) are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                a = np.frombuffer(left.as_buffer(), np.uint64)
                b = np.frombuffer(right.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= threshold * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return (
        pairs.select("a", "b").join(first, "a").join(second, "b").mapInArrow(compare, "a long, b long")
    )


def _in_blocks(classes: DataFrame, part: int) -> DataFrame:
    """The members of regions that hold several groups, dealt into blocks.

    ``classes`` has the ``component`` of each node.  All members of a region but
    those of its largest group ask (``asks``), and every member is met (``meets``)
    by each of them in exactly one block.
    """
    placed = _placed(classes)
    regions = (
        placed.groupBy("region", "component")
        .agg(F.count("*").alias("own"), F.sum("n_shingles").alias("shingles"))
        .groupBy("region")
        .agg(
            F.max(F.struct("own", "shingles", "component")).alias("main"),
            F.sum("own").alias("members"),
            F.sum("shingles").alias("shingles"),
        )
        .where("members > main.own")
    )

    def parts(members: str, shingles: str) -> str:
        return f"greatest(ceil(2 * ({members}) / {part}), ceil(2 * ({shingles}) / {SHINGLES}))"

    regions = regions.select(
        "region",
        F.col("main.component").alias("main"),
        F.expr(parts("members", "shingles")).alias("blocks"),
        F.expr(parts("members - main.own", "shingles - main.shingles")).alias("tiles"),
    )
    return (
        placed.join(regions, "region")
        .withColumn("own_block", F.expr("pmod(xxhash64(node), blocks)"))
        .withColumn("own_tile", F.expr("if(component = main, -1L, pmod(xxhash64(node, 1), tiles))"))
        .withColumn(
            "cell",
            F.explode(
                F.expr(
                    """array_union(
                        transform(sequence(0L, tiles - 1), t -> struct(t AS tile, own_block AS block)),
                        if(own_tile < 0, array(),
                           transform(sequence(0L, blocks - 1), b -> struct(own_tile AS tile, b AS block))))"""
                )
            ),
        )
        .select(
            F.xxhash64("region", "cell").alias("cell"),
            "tree",
            "node",
            "component",
            (F.col("cell.tile") == F.col("own_tile")).alias("asks"),
            (F.col("cell.block") == F.col("own_block")).alias("meets"),
        )
    )


_CELL = "cell long, tree int, node long, component long, asks boolean, meets boolean"
# The signature values that make up each tree's regions.
_REGION_VALUES = np.array([[_start(t) + i for i in range(DEPTH)] for t in range(TREES)])


def _may_join(
    rows: dict[str, np.ndarray], values: np.ndarray, threshold: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Each asking member of a block with those of other groups that may be similar enough.

    Two members are compared only in the first tree in which they share a region.
    Groups joined in ``component`` meanwhile count as one.
    """
    least = _agreement(threshold, -4) * HASHES
    # One byte of each value: equal values agree in it, so nothing is missed.
    low = np.ascontiguousarray(values.astype(np.uint8).T)
    component, size, meets = rows["component"], rows["n_shingles"], rows["meets"]
    earlier = _REGION_VALUES[: rows["tree"][0]]
    for one in np.flatnonzero(rows["asks"]):
        other = meets & (component != component[one])
        if not other.any():
            continue
        agree = (low == low[:, one, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        near = np.flatnonzero(other & (agree >= least))
        small, large = np.minimum(size[near], size[one]), np.maximum(size[near], size[one])
        near = near[100 * small >= threshold * large]
        same = values[near] == values[one]
        near = near[(same.sum(axis=1) >= least) & ~same[:, earlier].all(axis=2).any(axis=1)]
        if len(near):
            yield int(one), near


def _blocks_of(batches: Iterator[pa.RecordBatch]):
    """Each block's rows as a table, as columns, and their signatures."""
    for table in whole_groups(batches, "cell"):
        edges = bounds(table["cell"].to_numpy())
        for first, last in zip(edges, edges[1:], strict=False):
            block = table.slice(first, last - first)
            names = ["tree", "component", "n_shingles", "asks", "meets"]
            rows = {name: block[name].to_numpy().copy() for name in names}
            raw = b"".join(block["signature"].to_pylist())
            yield block, rows, np.frombuffer(raw, ">u4").reshape(-1, HASHES).astype(np.uint32)


def _searched(threshold: int):
    """The members of blocks that have a partner in another group worth comparing."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, values in _blocks_of(batches):
            wanted = np.zeros(len(values), bool)
            for one, near in _may_join(rows, values, threshold):
                wanted[one] = wanted[near] = True
            if wanted.any():
                chosen = block.select(["cell", "tree", "node", "component", "asks", "meets"])
                yield from chosen.filter(pa.array(wanted)).combine_chunks().to_batches()

    return search


def _joined(threshold: int):
    """Links between members of different groups, enough to join all groups that have one."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, values in _blocks_of(batches):
            sets = [np.frombuffer(own, np.uint64) for own in block["shingles"].to_pylist()]
            codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
            size = np.array([len(own) for own in sets])
            codes = np.split(codes, np.cumsum(size)[:-1])
            has = np.zeros(1 + max(int(own.max()) for own in codes), np.int64)
            component, links = rows["component"], []
            for one, near in _may_join(rows, values, threshold):
                has[codes[one]] = 1
                starts = np.cumsum([0, *size[near[:-1]]])
                shared = np.add.reduceat(has[np.concatenate([codes[i] for i in near])], starts)
                has[codes[one]] = 0
                similar = 100 * shared >= threshold * (size[near] + size[one] - shared)
                for other in near[similar]:
                    if component[other] != component[one]:
                        component[component == component[other]] = component[one]
                        links.append((one, other))
            if links:
                node = block["node"].to_numpy()
                a, b = node[np.array(links).T]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return join


def missing_links(
    classes: DataFrame, grouped: DataFrame, full_sets, threshold: int = THRESHOLD, part: int = PART
) -> DataFrame:
    """Links (``a``, ``b``) that join the components ``grouped`` further.

    ``full_sets`` gives the ``shingles`` of a table of nodes.
    """
    labelled = classes.join(grouped, "node", "left").select(
        "node", "n_shingles", "signature", F.coalesce("component", "node").alias("component")
    )

    def in_order(cells: DataFrame) -> DataFrame:
        return cells.repartition("cell").sortWithinPartitions("cell")

    sketches = classes.select("node", "n_shingles", "signature")
    near = stored(
        in_order(_in_blocks(labelled, part).join(sketches, "node")).mapInArrow(
            _searched(threshold), _CELL
        ),
        "near-groups",
    )
    sets = full_sets(near.select("node").distinct())
    return in_order(near.join(sketches, "node").join(sets, "node")).mapInArrow(
        _joined(threshold), "a long, b long"
    )


def groups(
    docs: DataFrame, size: int = SHINGLE, threshold: int = THRESHOLD, part: int = PART
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per document; the id is the group's smallest."""
    sketches = stored(sketched(docs, size), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = stored(
        filled.groupBy("set_key").agg(
            F.min("doc_id").alias("node"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("signature").alias("signature"),
        ),
        "classes",
    ).where("node IS NOT NULL")
    pairs = stored(candidates(classes, threshold, part), "pairs")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            sets = [own.tobytes() for own in shingle_sets(texts, size)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sets, pa.binary())], ["node", "shingles"]
            )

    def full_sets(nodes: DataFrame) -> DataFrame:
        ends = stored(nodes.withColumnRenamed("node", "doc_id"), "ends")
        return stored(
            docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .join(ends, "doc_id")
            .mapInArrow(read, "node long, shingles binary"),
            "sets",
        )

    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    either = pairs.union(pairs.select("b", "a", "alike"))
    closest = (
        either.groupBy("a")
        .agg(F.max(F.struct("alike", "b")).alias("best"))
        .select(F.least("a", "best.b").alias("a"), F.greatest("a", "best.b").alias("b"))
        .distinct()
    )
    links = stored(confirmed(closest, sets, threshold), "confirmed")
    grouped = components(links)
    of_a = grouped.select(F.col("node").alias("a"), F.col("component").alias("of_a"))
    of_b = grouped.select(F.col("node").alias("b"), F.col("component").alias("of_b"))
    open_pairs = (
        pairs.join(closest, ["a", "b"], "left_anti")
        .join(of_a, "a", "left")
        .join(of_b, "b", "left")
        .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    )
    links = stored(links.union(confirmed(open_pairs, sets, threshold)), "confirmed")
    grouped = components(links)
    missing = stored(missing_links(classes, grouped, full_sets, threshold, part), "missing")
    if not missing.isEmpty():
        grouped = components(links.union(missing))
    of_class = classes.join(grouped, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component")
    )
    return sketches.join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one(
    docs: DataFrame,
    size: int = SHINGLE,
    threshold: int = THRESHOLD,
    texts: DataFrame | None = None,
) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest id stays.

    Groups are found among ``texts`` (``doc_id`` and ``text`` of the same
    documents), by default among ``docs`` itself.
    Of rows that repeat an id one stays; documents without an id all stay.
    """
    grouped = groups(docs if texts is None else texts, size, threshold)
    dropped = stored(
        grouped.groupBy("doc_id")
        .agg(F.min("component_id").alias("component_id"), F.count("*").alias("copies"))
        .where("component_id <> doc_id OR copies > 1")
        .select("doc_id", (F.col("component_id") == F.col("doc_id")).alias("repeated")),
        "dropped",
    )
    kept = docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = dropped.where("repeated").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(
        docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by its word pairs."""
    return groups(documents(spark, folder), size=2).select(
        "doc_id",
        "n_shingles",
        "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"),
    )
