"""Find and remove long byte strings that the corpus already holds.

A string of ``length`` bytes that also starts earlier (in a document with a
smaller id, or further up in the same one) is a repeat, and every byte covered
by one goes.

Sorting the suffixes of a whole corpus is not needed to find them.  Each
string of ``length`` bytes is represented by an anchor, the ``ANCHOR`` bytes
in it with the smallest hash.  Equal strings have equal anchors at equal
offsets, so they can only meet where an anchor repeats.  What surrounds an
anchor as far as one of its strings reaches is its context.

* Anchors with equal contexts are copies: all but the earliest are repeats as
  a whole.  They are settled within a task first, so a passage that fills a
  large part of the corpus reaches the shuffle once per task.
* Where one anchor has several contexts, an enhanced suffix array is built
  over them: the suffixes from the anchor on, sorted, with the lengths of
  their common prefixes.  A stack scan yields the tree of common-prefix
  intervals.  Each interval is a string with all its occurrences; where these
  are preceded by different bytes, a second scan over their reversed left
  sides tells how far each one agrees with an earlier one.

Defined results: a null or empty text has no bytes; texts shorter than
``length`` keep everything; matches never run across documents; rows that
repeat an id are treated as one document each, in the order of their texts; an
empty table gives no rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.runs import bounds, whole_groups
from clickpath.llm.staging import documents
from clickpath.llm.words import mixed

LENGTH = 100
ANCHOR = 16
_CHUNK = 1 << 17

_BYTES = np.random.default_rng(31).integers(0, 1 << 63, 256, np.uint64) * 2 + 1
_FACTOR = 0xD1342543DE82EF95


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_FACTOR, n, 1 << 64))


def _run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes at every position (``size`` is a power of two)."""
    runs, length = _BYTES[data], 1
    while length < size:
        runs = runs[:-length] * _power(length) + runs[length:]
        length *= 2
    return mixed(runs)


def anchors(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Positions of the anchors of all strings of ``length`` bytes.

    ``data`` holds texts one after another, each up to one of ``ends``; strings
    do not run across them.
    """
    within = np.ones(len(data), bool)
    for end in ends.tolist():
        within[max(end - length + 1, 0) : end] = False
    window, low_bits = length - ANCHOR + 1, np.uint64((1 << 18) - 1)
    positions = [np.zeros(0, np.int64)]
    for start in range(0, max(len(data) - length + 1, 0), _CHUNK):
        own = _run_hashes(data[start : start + _CHUNK + length - 1], ANCHOR)
        # The position in the low bits makes the first of equal hashes the smallest.
        lowest, size = (own & ~low_bits) | np.arange(len(own), dtype=np.uint64), 1
        while size * 2 <= window:
            lowest = np.minimum(lowest[:-size], lowest[size:])
            size *= 2
        if size < window:
            lowest = np.minimum(lowest[: size - window], lowest[window - size :])
        at = (lowest & low_bits).astype(np.int64)[within[start : start + len(lowest)]] + start
        positions.append(at[np.diff(at, prepend=-1) != 0])
    at = np.concatenate(positions)
    return at[np.diff(at, prepend=-1) != 0]


def merged_spans(
    starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined, in order, but not across ``cuts``."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > reach[:-1]])
    if cuts is not None:
        first[1:] |= np.diff(np.searchsorted(cuts, starts, "right")) > 0
    return starts[first], reach[np.append(np.flatnonzero(first)[1:] - 1, len(reach) - 1)]


def _sorted_with_prefixes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``texts``, and how many bytes each shares with the one before it there."""
    order = np.array(sorted(range(len(texts)), key=texts.__getitem__))
    shared = np.zeros(len(texts), np.int64)
    for i in range(1, len(texts)):
        shared[i] = _common(texts[order[i - 1]], texts[order[i]])
    return order, shared


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    x = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (x.bit_length() + 7) // 8


def intervals(shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals ``(length, first, last + 1)`` of a sorted list, by a stack scan.

    ``shared[i]`` is the common prefix of elements ``i - 1`` and ``i``.
    """
    stack: list[tuple[int, int]] = []
    for i in range(1, len(shared) + 1):
        length, first = int(shared[i]) if i < len(shared) else 0, i - 1
        while stack and stack[-1][0] > length:
            deepest, first = stack.pop()
            yield deepest, first, i
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def _closest_earlier(ranks: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each element the longest prefix it shares with one of a smaller rank."""
    longest = np.zeros(len(ranks), np.int64)
    for step in (1, -1):
        stack: list[list[int]] = []
        for i in range(len(ranks))[::step]:
            # Common prefix with the neighbour that was visited before this one.
            least = int(shared[i] if step == 1 else shared[i + 1] if i + 1 < len(shared) else 0)
            while stack and stack[-1][0] > ranks[i]:
                least = min(least, stack.pop()[1])
            if stack:
                longest[i] = max(longest[i], least)
            stack.append([int(ranks[i]), least])
    return longest


def repeated_parts(
    lefts: list[bytes], rights: list[bytes], length: int = LENGTH
) -> Iterator[tuple[int, int, int]]:
    """What contexts of one anchor share with earlier ones.

    Context ``i`` is ``lefts[i]``, reversed, before the anchor's start and
    ``rights[i]`` from it on; contexts are given from the earliest to the
    latest.  Yields ``(i, before, after)``: so many bytes on both sides of the
    anchor's start, at least ``length`` together, also occur earlier.
    """
    by_right, right_shared = _sorted_with_prefixes(rights)
    by_left, left_shared = _sorted_with_prefixes(lefts)
    left_rank = np.empty(len(lefts), np.int64)
    left_rank[by_left] = np.arange(len(lefts))
    for after, first, end in intervals(right_shared):
        members = by_right[first:end]
        places = np.sort(left_rank[members])
        members = by_left[places]
        # Neighbours within the interval share the least of what lies between them.
        shared = np.zeros(len(members), np.int64)
        shared[1:] = [left_shared[a + 1 : b + 1].min() for a, b in zip(places, places[1:])]
        before = _closest_earlier(members, shared)
        earliest = members.min()
        for i, reach in zip(members.tolist(), before.tolist(), strict=True):
            if i != earliest and reach + after >= length:
                yield i, reach, after


_OCCURRENCES = (
    "anchor long, context long, doc_id long, copy int, at long, before int, after int"
)
_SPANS = "doc_id long, copy int, start long, end long"


def _find_anchors(length: int):
    """Anchors of each document; copies settled in the task come as spans with ``before`` -1."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for part in _slices(batch):
                texts = part["text"].to_pylist()
                data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([*map(len, texts)])
                at = anchors(data, ends, length)
                text = np.searchsorted(ends, at, "right")
                first_byte = ends[text] - np.array([len(t) for t in texts])[text]
                # A context reaches as far as the strings of an anchor do.
                before = np.minimum(at - first_byte, length - ANCHOR)
                after = np.minimum(ends[text] - at, length)
                own = _range_hashes(data, at, at + ANCHOR)
                context = _range_hashes(data, at - before, at + after)
                context = mixed(context ^ mixed((before * 4096 + after).astype(np.uint64)))

                keys, first = np.unique(context, return_index=True)
                fresh = np.zeros(len(at), bool)
                fresh[first[~np.isin(keys, seen, assume_unique=True)]] = True
                seen = np.union1d(seen, keys)
                doc_id, copy = part["doc_id"].to_numpy(), part["copy"].to_numpy()
                yield _occurrences(
                    own[fresh], context[fresh], doc_id[text[fresh]], copy[text[fresh]],
                    (at - first_byte)[fresh], before[fresh], after[fresh],
                )
                # Texts follow each other, so spans of different ones never overlap.
                starts, stops = merged_spans((at - before)[~fresh], (at + after)[~fresh], ends)
                text = np.searchsorted(ends, starts, "right")
                first_byte = ends[text] - np.array([len(t) for t in texts])[text]
                # Any key will do for these: they only pass through.
                key = mixed((starts + doc_id[text] * 1_000_003).astype(np.uint64))
                yield _occurrences(
                    key, key, doc_id[text], copy[text], starts - first_byte,
                    np.full(len(starts), -1), stops - starts,
                )

    return find


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, a few megabytes of text at a time."""
    sizes = np.cumsum([len(text.as_buffer()) for text in batch["text"]])
    edges = np.unique(np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, 1 << 22)))
    for first, last in zip(edges, [*edges[1:], batch.num_rows], strict=True):
        yield batch.slice(first, last - first)


def _occurrences(anchor, context, doc_id, copy, at, before, after) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array(anchor.view(np.int64)),
            pa.array(context.view(np.int64)),
            pa.array(doc_id.astype(np.int64)),
            pa.array(copy.astype(np.int32)),
            pa.array(at.astype(np.int64)),
            pa.array(before.astype(np.int32)),
            pa.array(after.astype(np.int32)),
        ],
        [field.split()[0] for field in _OCCURRENCES.split(", ")],
    )


@functools.lru_cache(maxsize=1)
def _weights(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse."""
    both = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        powers = np.full(size, factor, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def _range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each range; starts ascend and ranges are shorter than a chunk."""
    hashes = np.zeros(len(starts), np.uint64)
    weights, back = _weights(2 * _CHUNK)
    for first in range(0, len(data), _CHUNK):
        i, j = np.searchsorted(starts, [first, first + _CHUNK])
        if i == j:
            continue
        part = _BYTES[data[first : first + 2 * _CHUNK]]
        # Sums weighted by powers; the inverse power moves a range to the origin.
        sums = np.concatenate([[np.uint64(0)], np.cumsum(part * weights[: len(part)])])
        a, b = starts[i:j] - first, ends[i:j] - first
        hashes[i:j] = (sums[b] - sums[a]) * back[a]
    return mixed(hashes)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per anchor: later equal contexts as spans, and first ones if there are several contexts."""
    names = [field.split()[0] for field in _OCCURRENCES.split(", ")]
    for table in whole_groups(batches, "anchor"):
        rows = {name: table[name].to_numpy() for name in names}
        order = np.lexsort((rows["at"], rows["copy"], rows["doc_id"], rows["context"], rows["anchor"]))
        rows = {name: column[order] for name, column in rows.items()}
        passing = rows["before"] < 0
        anchor, context = rows["anchor"], rows["context"]
        first = np.ones(len(order), bool)
        first[1:] = (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1])
        edges = bounds(anchor)
        contexts = np.repeat(np.add.reduceat(first.astype(int), edges[:-1]), np.diff(edges))
        spans = ~first & ~passing
        rows["at"] = np.where(spans, rows["at"] - rows["before"], rows["at"])
        rows["after"] = np.where(spans, rows["after"] + rows["before"], rows["after"])
        rows["before"] = np.where(spans, -1, rows["before"])
        kept = passing | spans | (contexts > 1)
        yield pa.RecordBatch.from_arrays([pa.array(rows[n][kept]) for n in names], names)


_CONTEXTS = "anchor long, doc_id long, copy int, at long, left binary, right binary"


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes on both sides of each anchor that has several contexts."""
    for batch in batches:
        columns: list[list] = [[] for _ in range(6)]
        for doc_id, copy, text, found in zip(
            batch["doc_id"].to_pylist(),
            batch["copy"].to_pylist(),
            batch["text"],
            batch["found"].to_pylist(),
            strict=True,
        ):
            data = text.as_py()
            for o in found:
                if o["copy"] != copy:
                    continue
                at = o["at"]
                left, right = data[at - o["before"] : at][::-1], data[at : at + o["after"]]
                row = (o["anchor"], doc_id, copy, at, left, right)
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
            ["anchor", "doc_id", "copy", "at", "left", "right"],
        )


def _compare(length: int):
    """Spans that contexts of one anchor share with earlier ones."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            table = table.sort_by(
                [("anchor", "ascending"), ("doc_id", "ascending"), ("copy", "ascending"), ("at", "ascending")]
            )
            lefts, rights = table["left"].to_pylist(), table["right"].to_pylist()
            start = table["at"].to_numpy()
            edges = bounds(table["anchor"].to_numpy())
            who, starts, ends = [], [], []
            for first, last in zip(edges.tolist(), edges[1:].tolist(), strict=False):
                for i, before, after in repeated_parts(lefts[first:last], rights[first:last], length):
                    who.append(first + i)
                    starts.append(start[first + i] - before)
                    ends.append(start[first + i] + after)
            yield pa.RecordBatch.from_arrays(
                [
                    table["doc_id"].combine_chunks().take(pa.array(who, pa.int64())),
                    table["copy"].combine_chunks().take(pa.array(who, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(ends, pa.int64()),
                ],
                ["doc_id", "copy", "start", "end"],
            )

    return compare


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with its repeats merged and cut out."""
    for batch in batches:
        texts, removed, spans = [], [], []
        for copy, text, found in zip(
            batch["copy"].to_pylist(), batch["text"], batch["spans"], strict=True
        ):
            data = text.as_py()
            found = [s for s in found.as_py() or [] if s["copy"] == copy]
            starts, ends = merged_spans(
                np.array([s["start"] for s in found], np.int64),
                np.array([s["end"] for s in found], np.int64),
            )
            cuts = [0, *np.stack([starts, ends], axis=1).ravel().tolist(), len(data)]
            texts.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
            removed.append(int((ends - starts).sum()))
            spans.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array([len(t.as_py()) for t in batch["text"]], pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(texts, pa.binary()),
            ],
            ["doc_id", "n_bytes", "n_removed", "spans", "kept"],
        )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed``, the removed ``spans``, and the bytes ``kept``."""
    # Dealt out by document once: each step that reads texts uses the same exchange.
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    ).withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("text")))
    found = (
        texts.select("doc_id", "copy", "text")
        .mapInArrow(_find_anchors(length), _OCCURRENCES)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_settle, _OCCURRENCES)
    )
    settled = found.where("before < 0").select(
        "doc_id", "copy", F.col("at").alias("start"), (F.col("at") + F.col("after")).alias("end")
    )
    open_anchors = (
        found.where("before >= 0")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("copy", "anchor", "at", "before", "after")).alias("found"))
    )
    shared = (
        texts.join(open_anchors, "doc_id")
        .select("doc_id", "copy", "text", "found")
        .mapInArrow(_contexts, _CONTEXTS)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare(length), _SPANS)
    )
    spans = (
        settled.union(shared)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("copy", "start", "end")).alias("spans"))
    )
    return (
        texts.join(spans, "doc_id", "left")
        .select("doc_id", "copy", "text", "spans")
        .mapInArrow(
            _remove,
            "doc_id long, n_bytes long, n_removed long, "
            "spans array<struct<start: long, end: long>>, kept binary",
        )
        .withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))
    )


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 100 bytes that the corpus held before."""
    return without_repeats(documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
