"""Remove lines that nearly repeat an earlier line of the corpus.

Two lines match if the Jaccard similarity of their sets of words is at least
``THRESHOLD`` percent.  A line goes if it matches any earlier one (smaller
document id, or higher up in the same document), whether or not that one goes
too.  Matches are found by an exact set-similarity join:

* the words of every line are ordered by rarity in the whole corpus, counted
  in ``COUNTERS`` counters that several rare words may share;
* two similar lines share one of their first, rarest words (prefix filter), so
  lines meet per prefix word;
* lines that meet are compared by length, by what may still follow the shared
  word (positional filter) and by a parity bitmap, which bounds the size of
  the symmetric difference from below;
* what is left is verified on the full word sets.

A line needs only one earlier match.  The first round therefore takes, per
shared word, the nearest earlier lines that pass the filters: one for short
lines, which the bitmap tells apart well, and up to ``PARTNERS`` for others.
If all of these fail verification and the word has further earlier lines, the
line is asked again in a second round, in blocks: what passes the filters
against any line of a block is gathered once for the block and compared there,
so large groups of half-similar lines are never written out as pairs.

Lines with the same set of words are merged within a task before anything is
shuffled, and counted by partial aggregation after it, so a line that fills a
large part of the corpus burdens no single task.

Defined results: lines without words match nothing and stay; a null text stays
null, and an empty one empty; rows that repeat an id are documents of their own,
in text order, and rows without an id come last; an empty table stays empty;
other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.runs import bounds, larger_tables, whole_groups
from clickpath.llm.staging import documents, stored
from clickpath.llm.words import hash_words, joined, mixed

THRESHOLD = 80
COUNTERS = 1 << 16
# Bits that remember which words the lines of the second round have.
SLOTS = 1 << 22
# Bytes of word hashes of asked lines, and of their candidates, that one task compares.
BLOCK = 1 << 22
_AT_ONCE = 1 << 20
# Prefix words whose lines are compared in one go.
MET_AT_ONCE = 1 << 17
# Earlier lines that a line is compared with at first per shared word, and up to
# how many words one is enough.
PARTNERS = 8
SHORT = 40


def _order(line: np.ndarray, values: np.ndarray, bits: int) -> np.ndarray | None:
    """The stable order by line, then by ``values`` of so many bits, or none if these are too many.

    Both stand above the row's number in one integer, and sorting integers is much
    faster than sorting row numbers by them.
    """
    rows = np.arange(len(line), dtype=np.uint64)
    below = len(line).bit_length()
    if int(line[-1]).bit_length() + bits + below > 64:
        return None
    keys = line.astype(np.uint64) << np.uint64(bits + below) | values << np.uint64(below) | rows
    keys.sort()
    return (keys & np.uint64((1 << below) - 1)).astype(np.int64)


def _by_line_and_hash(line: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The order of words by line (which rises), then by hash."""
    if not len(line):
        return np.zeros(0, np.int64)
    # The first bits of the hash are enough unless they tie.
    bits = 64 - int(line[-1]).bit_length() - len(line).bit_length()
    if bits >= 24:
        order = _order(line, hashes >> np.uint64(64 - bits), bits)
        sorted_hashes = hashes[order]
        if not ((sorted_hashes[1:] < sorted_hashes[:-1]) & (line[1:] == line[:-1])).any():
            return order
    return np.lexsort((hashes, line))


class Lines:
    """The distinct words of every line with words in a group of texts."""

    def __init__(self, texts: list[bytes | None]):
        data, places = joined(texts)
        words = hash_words(data)
        breaks = np.flatnonzero(data == 10)
        ends = np.searchsorted(words.starts, breaks)
        line = np.repeat(np.arange(len(breaks) + 1), np.diff(ends, prepend=0, append=len(words.starts)))
        order = _by_line_and_hash(line, words.hashes)
        line, hashes = line[order], words.hashes[order]
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
        #: Words of all lines one after another, each line's in order of its hashes.
        self.words = hashes[new]
        line = line[new]
        #: Where each line's words start, and the end.
        self.edges = bounds(line) if len(line) else np.zeros(1, np.int64)
        own = line[self.edges[:-1]]
        first = np.searchsorted(breaks, places)
        #: The text each line belongs to, and its number there.
        self.text = np.searchsorted(first, own, "right") - 1
        self.number = own - first[self.text]

    def __len__(self) -> int:
        return len(self.edges) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.edges)

    def keys(self) -> np.ndarray:
        """A number for each line's set of words."""
        if not len(self):
            return np.zeros(0, np.int64)
        sums = np.add.reduceat(mixed(self.words ^ np.uint64(0x5851F42D4C957F2D)), self.edges[:-1])
        return mixed(sums + self.sizes.astype(np.uint64)).view(np.int64)


def _grouped(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Lines]]:
    """Slices of a batch with about a megabyte of text, the ids of their documents, and their lines."""
    texts, total, start = [], 0, 0
    for row, text in enumerate(batch["text"].cast(pa.binary()), 1):
        texts.append(text.as_py())
        total += len(texts[-1] or b"")
        if total >= _AT_ONCE or row == batch.num_rows:
            part = batch.slice(start, row - start)
            yield part, part["doc_id"].to_numpy(), Lines(texts)
            texts, total, start = [], 0, row


def _counter(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.int64) % COUNTERS


def counted_lines(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The set of words of every line, and the rank of each counter, that of the rarest words first.

    Both come from one reading of the texts: a row with a ``doc_id`` is a line, one
    without is a task's count of a counter.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)

        def rows(words, doc_id, line) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.int64()), pa.array(doc_id, pa.int64()), pa.array(line, pa.int64())],
                ["words", "doc_id", "line"],
            )

        for batch in batches:
            for _, ids, lines in _grouped(batch):
                counts += np.bincount(_counter(lines.words), minlength=COUNTERS)
                yield rows(lines.keys(), ids[lines.text], lines.number)
        used = np.flatnonzero(counts)
        yield rows(used, [None] * len(used), counts[used])

    found = stored(docs.mapInArrow(read, "words long, doc_id long, line long"), "lines")
    counted = found.where("doc_id IS NULL").groupBy("words").agg(F.sum("line").alias("lines")).toPandas()
    frequencies = np.zeros(COUNTERS, np.int64)
    frequencies[counted["words"].to_numpy(np.int64)] = counted["lines"].to_numpy(np.int64)
    lines = found.where("doc_id IS NOT NULL").withColumn("line", F.col("line").cast("int"))
    return lines, np.argsort(np.argsort(frequencies, kind="stable"))


_PREFIX = "word int, doc_id long, line int, size int, place int, low long, high long"


def _by_rarity(words: np.ndarray, edges: np.ndarray, ranks: np.ndarray, threshold: int):
    """Each line's words, rarest first: order, line and place of each, and whether it is prefix."""
    sizes = np.diff(edges)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Each line's words come in order of their hashes, which settles equal ranks.
    rarity = ranks[_counter(words)]
    order = _order(owner, rarity.astype(np.uint64), COUNTERS.bit_length()) if len(owner) else owner
    if order is None:
        order = np.lexsort((rarity, owner))
    place = np.arange(len(owner)) - edges[owner]
    prefix = sizes - -(-threshold * sizes // 100) + 1
    return order, owner, place, place < prefix[owner]


def _size_class(sizes: np.ndarray) -> np.ndarray:
    return (4 * np.log2(sizes)).astype(np.int64)


def _slot(words: np.ndarray, size_class: np.ndarray) -> np.ndarray:
    """Where the bitmap of words keeps a word of lines of about one size."""
    return (mixed(words + size_class.astype(np.uint64)) & np.uint64(SLOTS - 1)).astype(np.int64)


def _met_words(lines: DataFrame, ranks: np.ndarray, threshold: int) -> np.ndarray:
    """A bitmap, of a fixed size, of the prefix words that lines similar to ``lines`` may share."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(w.as_buffer(), np.uint64) for w in batch["words"]]
            if sets:
                words, edges = np.concatenate(sets), np.cumsum([0, *map(len, sets)])
                order, owner, _, prefix = _by_rarity(words, edges, ranks, threshold)
                words, sizes = words[order][prefix], np.diff(edges)[owner[prefix]]
                at = _size_class(-(-threshold * sizes // 100))
                last = _size_class(100 * sizes // threshold)
                found = []
                while len(words):
                    found.append(_slot(words, at))
                    more = at < last
                    words, at, last = words[more], at[more] + 1, last[more]
                slot = np.unique(np.concatenate(found)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(slot)], ["slot"])

    met = np.zeros(SLOTS, bool)
    rows = lines.select("words").mapInArrow(slots, "slot int").distinct().toPandas()
    met[rows["slot"].to_numpy(np.int64)] = True
    return met


def _prefixes(
    docs: DataFrame, ranks: np.ndarray, threshold: int, met: np.ndarray | None = None
) -> DataFrame:
    """A row for each prefix word of each line, the lines of a task with equal sets merged.

    With ``met``, only for words whose bit is set there.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, met))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of equal sets in a task the earliest is enough: the others are exact copies.
        seen, seen_in = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, ids, lines in _grouped(batch):
                if not len(lines):
                    continue
                keys, of_line = lines.keys(), ids[lines.text]
                if (of_line[1:] >= of_line[:-1]).all():
                    keys, first = np.unique(keys, return_index=True)
                else:
                    order = np.lexsort((lines.number, of_line))
                    keys, first = np.unique(keys[order], return_index=True)
                    first = order[first]
                doc_ids = ids[lines.text[first]]
                at = np.searchsorted(seen, keys)
                known = np.append(seen, 0)[at] == keys
                known &= at < len(seen)
                earlier = ~known | (doc_ids < np.append(seen_in, 0)[at])
                fresh = np.zeros(len(lines), bool)
                fresh[first[earlier]] = True
                seen_in[at[known & earlier]] = doc_ids[known & earlier]
                seen = np.insert(seen, at[~known], keys[~known])
                seen_in = np.insert(seen_in, at[~known], doc_ids[~known])

                ranks, met = shared.value
                sizes, ranked = lines.sizes, _by_rarity(
                    lines.words, lines.edges, ranks, threshold
                )
                order, owner, place, prefix = ranked
                # Parity bitmaps: each word flips one of 128 bits.
                bit = lines.words >> np.uint64(8)
                one = np.uint64(1) << (bit & np.uint64(63))
                both = np.bitwise_xor.reduceat(one, lines.edges[:-1])
                one *= bit >> np.uint64(6) & np.uint64(1)
                high = np.bitwise_xor.reduceat(one, lines.edges[:-1])
                low = both ^ high

                taken = prefix & fresh[owner]
                if met is not None:
                    taken &= met[_slot(lines.words[order], _size_class(sizes)[owner])]
                line = owner[taken]
                columns = [
                    lines.words[order[taken]].astype(np.uint32).view(np.int32),
                    ids[lines.text[line]],
                    lines.number[line].astype(np.int32),
                    sizes[line].astype(np.int32),
                    place[taken].astype(np.int32),
                    low[line].view(np.int64),
                    high[line].view(np.int64),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns],
                    ["word", "doc_id", "line", "size", "place", "low", "high"],
                )

    return docs.mapInArrow(emit, _PREFIX)


def _passes(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, threshold: int) -> np.ndarray:
    """Which pairs of lines ``a`` and ``b`` that share a word may reach the threshold, by number."""
    size_a, size_b = rows["size"][a], rows["size"][b]
    # Most pairs differ too much in length, so only the others are looked at closer.
    near = np.flatnonzero(100 * np.minimum(size_a, size_b) >= threshold * np.maximum(size_a, size_b))
    a, b = (side[near] if np.ndim(side) else side for side in (a, b))
    size_a, size_b = rows["size"][a], rows["size"][b]
    total = size_a + size_b
    # Jaccard t means a symmetric difference of at most (1 - t) / (1 + t) of both sizes.
    most_apart = (100 - threshold) * total // (100 + threshold)
    apart = np.bitwise_count(rows["low"][a] ^ rows["low"][b]).astype(np.int64)
    apart += np.bitwise_count(rows["high"][a] ^ rows["high"][b])
    place_a, place_b = rows["place"][a], rows["place"][b]
    follow = np.minimum(size_a - place_a, size_b - place_b)
    return near[
        (apart <= most_apart)
        & (total - 2 * follow <= most_apart + 2 * np.minimum(place_a, place_b))
    ]


_COLUMNS = ["word", "doc_id", "line", "size", "place", "low", "high"]


def _by_place(group: np.ndarray, doc_id: np.ndarray, line: np.ndarray) -> np.ndarray:
    """The order of lines by ``group`` (which rises), then by their place in the corpus."""
    if not len(group):
        return np.zeros(0, np.int64)
    lowest, bits = doc_id.min(), int(line.max()).bit_length()
    # As numbers of Python, since the difference may not fit 64 bits.
    span = int(doc_id.max()) - int(lowest)
    if span.bit_length() + bits < 64:
        place = (doc_id - lowest).astype(np.uint64) << np.uint64(bits) | line.astype(np.uint64)
        order = _order(group, place, span.bit_length() + bits)
        if order is not None:
            return order
    return np.lexsort((line, doc_id, group))


def _in_order(table: pa.Table, names: list[str]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The lines of each word in the order of the corpus, and each one's position among them.

    Lines of one word already stand together in ``table``.
    """
    rows = {name: table[name].to_numpy() for name in names}
    edges = bounds(rows["word"])
    order = _by_place(np.repeat(np.arange(len(edges) - 1), np.diff(edges)), rows["doc_id"], rows["line"])
    rows = {name: column[order] for name, column in rows.items()}
    rows |= {name: rows[name].view(np.uint64) for name in ("low", "high")}
    return rows, np.arange(len(order)) - np.repeat(edges[:-1], np.diff(edges))


def _nearest_earlier(threshold: int):
    """Pairs of a line and the nearest earlier ones that share a prefix word and pass the filters.

    ``more`` marks a pair after which earlier lines of the word were left out.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in larger_tables(whole_groups(batches, "word"), MET_AT_ONCE):
            rows, position = _in_order(table, _COLUMNS)
            wanted = np.where(rows["size"] <= SHORT, 1, PARTNERS)
            later = np.flatnonzero(position > 0)
            found, back = [], 1
            # Step back through each word's lines; who has found enough partners is done.
            while len(later):
                good = later[_passes(rows, later, later - back, threshold)]
                wanted[good] -= 1
                found.append((good, good - back, (wanted[good] == 0) & (position[good] > back)))
                back += 1
                later = later[(position[later] >= back) & (wanted[later] > 0)]
            if found:
                a, b, more = (np.concatenate(side) for side in zip(*found, strict=True))
                columns = [rows[name][side] for side in (a, b) for name in ("doc_id", "line")]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), pa.array(more)],
                    ["doc_id", "line", "by_doc", "by_line", "more"],
                )

    return meet


_PAIRS = "doc_id long, line int, by_doc long, by_line int, more boolean"


def _candidates(threshold: int):
    """Lines that pass the filters against a later line of a ``block``, once per word and block."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "word"):
            rows, position = _in_order(table, [*_COLUMNS, "block"])
            asking = np.flatnonzero((rows["block"] >= 0) & (position > 0))
            asking = asking[np.argsort(rows["block"][asking], kind="stable")]
            edges = bounds(rows["block"][asking]) if len(asking) else []
            for first, end in zip(edges[:-1], edges[1:], strict=True):
                passed = np.zeros(table.num_rows, bool)
                for line in asking[first:end]:
                    earlier = np.arange(line - position[line], line)
                    earlier = earlier[~passed[earlier]]
                    passed[earlier[_passes(rows, line, earlier, threshold)]] = True
                found = np.flatnonzero(passed)
                block = np.full(len(found), rows["block"][asking[first]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (block, rows["doc_id"][found], rows["line"][found])],
                    ["block", "doc_id", "line"],
                )

    return gather


def _matched(asked: pd.DataFrame, candidates: pd.DataFrame, threshold: int) -> pd.DataFrame:
    """The ``asked`` lines that match an earlier one of the ``candidates``, by exact overlaps."""
    if asked.empty or candidates.empty:
        return asked[["doc_id", "line"]].head(0)
    sets = [np.frombuffer(words, np.uint64) for words in candidates["words"]]
    sizes = np.array([len(words) for words in sets])
    words = np.concatenate(sets)
    # For every word the candidates that have it.
    order = np.argsort(words, kind="stable")
    holders, words = np.repeat(np.arange(len(sets)), sizes)[order], words[order]
    doc_ids, numbers = candidates["doc_id"].to_numpy(), candidates["line"].to_numpy()
    good = []
    for doc_id, line, own in zip(asked["doc_id"], asked["line"], asked["words"], strict=True):
        own = np.frombuffer(own, np.uint64)
        first, end = np.searchsorted(words, own), np.searchsorted(words, own, "right")
        with_word = np.concatenate([holders[a:b] for a, b in zip(first, end, strict=True)])
        shared = np.bincount(with_word, minlength=len(sets))
        similar = 100 * shared >= threshold * (sizes + len(own) - shared)
        good.append((similar & ((doc_ids < doc_id) | (doc_ids == doc_id) & (numbers < line))).any())
    return asked.loc[good, ["doc_id", "line"]]


def _word_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full word sets of the ``wanted`` lines (``doc_id``, ``line``)."""
    per_doc = wanted.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, lines in _grouped(batch):
                text = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["lines"]).to_numpy())
                chosen = np.isin(
                    lines.text << 32 | lines.number, text << 32 | part["lines"].flatten().to_numpy()
                )
                words = lines.words[np.repeat(chosen, lines.sizes)]
                ends = np.cumsum([0, *(8 * lines.sizes[chosen])]).astype(np.int32)
                buffers = [None, pa.py_buffer(ends), pa.py_buffer(words)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[lines.text[chosen]]),
                        pa.array(lines.number[chosen].astype(np.int32)),
                        pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers),
                    ],
                    ["doc_id", "line", "words"],
                )

    return docs.join(per_doc, "doc_id").mapInArrow(sets, "doc_id long, line int, words binary")


def _sets_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Word sets of all lines in ``pairs``."""
    ends = pairs.select("doc_id", "line").union(pairs.select("by_doc", "by_line")).distinct()
    return stored(_word_sets(docs, ends), "line-words")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Lines of ``pairs`` that really match their earlier partner."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1 << 14):
                part = batch.slice(start, 1 << 14)
                # The number of the pair above 50 bits of each word's hash: shared words meet.
                total, keys = np.zeros(part.num_rows, np.int64), []
                for name in ("words", "by_words"):
                    sizes = pc.binary_length(part[name]).to_numpy() // 8
                    words = np.frombuffer(b"".join(part[name].to_pylist()), np.uint64)
                    pair = np.repeat(np.arange(part.num_rows, dtype=np.uint64), sizes)
                    keys.append(pair << np.uint64(50) | words >> np.uint64(14))
                    total += sizes
                both = np.sort(np.concatenate(keys))
                twice = both[1:][both[1:] == both[:-1]] >> np.uint64(50)
                shared = np.bincount(twice.astype(np.int64), minlength=part.num_rows)
                good = 100 * shared >= threshold * (total - shared)
                yield part.select(["doc_id", "line"]).filter(pa.array(good))

    partner = sets.toDF("by_doc", "by_line", "by_words")
    return (
        pairs.join(sets, ["doc_id", "line"])
        .join(partner, ["by_doc", "by_line"])
        .select("doc_id", "line", "words", "by_words")
        .mapInArrow(compare, "doc_id long, line int")
        .distinct()
    )


def _blocks(sets: DataFrame) -> int:
    """Into how many blocks the word sets of lines are dealt."""
    return 1 + (sets.agg(F.sum(F.length("words"))).first()[0] or 0) // BLOCK


def _asked_again(
    docs: DataFrame, asked: DataFrame, ranks: np.ndarray, threshold: int
) -> DataFrame:
    """The lines of ``asked`` (``doc_id``, ``line``, ``words``) that match any earlier line."""
    blocks = _blocks(asked)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("doc_id", "line"), F.lit(blocks)))
    met = _met_words(asked, ranks, threshold)
    candidates = stored(
        _prefixes(docs, ranks, threshold, met)
        .join(asked.select("doc_id", "line", "block").distinct(), ["doc_id", "line"], "left")
        .withColumn("block", F.coalesce("block", F.lit(-1)))
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(_candidates(threshold), "block long, doc_id long, line int")
        .distinct(),
        "line-candidates",
    )
    sets = stored(_word_sets(docs, candidates), "line-words")
    parts = _blocks(sets)
    dealt = candidates.join(sets, ["doc_id", "line"]).withColumn(
        "part", F.pmod(F.xxhash64("line", "doc_id"), F.lit(parts))
    )
    asked = asked.withColumn("part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))

    def compare(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _matched(left, right, threshold)

    return (
        asked.groupBy("block", "part")
        .cogroup(dealt.groupBy("block", "part"))
        .applyInPandas(compare, "doc_id long, line int")
    )


def repeated_lines(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that matches an earlier one.

    Each row needs an id of its own; :func:`without_repeats` takes any table.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id IS NOT NULL"
    )

    copies, ranks = counted_lines(docs)
    firsts = (
        copies.groupBy("words")
        .agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    exact = (
        copies.join(firsts, "words")
        .where(F.struct("doc_id", "line") > F.col("first"))
        .select("doc_id", "line")
    )

    prefixes = _prefixes(docs, ranks, threshold)
    pairs = stored(
        prefixes.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(_nearest_earlier(threshold), _PAIRS)
        .groupBy("doc_id", "line", "by_doc", "by_line")
        .agg(F.max("more").alias("more")),
        "line-pairs",
    )
    sets = _sets_of(docs, pairs)
    near = stored(_verified(pairs, sets, threshold), "near-lines")
    failed = stored(
        pairs.where("more")
        .select("doc_id", "line")
        .distinct()
        .join(near, ["doc_id", "line"], "left_anti"),
        "failed-lines",
    )
    found = exact.union(near)
    if not failed.isEmpty():
        asked = sets.join(failed, ["doc_id", "line"])
        found = found.union(_asked_again(docs, asked, ranks, threshold))
    return found.distinct()


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` as struct ``doc``, each with an ``own_id`` in the order of the corpus."""
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        docs["doc_id"].cast("long").alias("own_id"),
    )
    if rows.groupBy("own_id").count().where("own_id IS NULL OR count > 1").isEmpty():
        return rows
    # The last key spreads equal rows over the tasks.
    in_order = rows.withColumn("row", F.monotonically_increasing_id()).orderBy(
        F.asc_nulls_last("own_id"), F.col("doc.text").cast("string"), "row"
    )
    return stored(in_order.select("doc", F.monotonically_increasing_id().alias("own_id")), "numbered")


def without_repeats(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` as struct ``doc``, with the text that is left and how many lines went."""
    rows = _with_own_ids(docs)
    gone = (
        repeated_lines(rows.select(F.col("own_id").alias("doc_id"), "doc.text"), threshold)
        .groupBy(F.col("doc_id").alias("of_doc"))
        .agg(F.collect_list("line").alias("gone"))
    )

    @F.arrow_udf("string")
    def rest(texts: pa.Array, gone: pa.Array) -> pa.Array:
        def left():
            for text, numbers in zip(texts, gone, strict=True):
                text, numbers = text.as_py(), numbers.as_py()
                if text is not None and numbers is not None:
                    dropped = set(numbers)
                    text = "\n".join(t for i, t in enumerate(text.split("\n")) if i not in dropped)
                yield text

        return pa.array(left(), pa.string())

    # A filter on the result would otherwise be moved below it and run the function once more.
    rest = rest.asNondeterministic()
    return rows.join(gone, F.col("own_id") == F.col("of_doc"), "left").select(
        "doc",
        rest(F.col("doc.text").cast("string"), "gone").alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )


def drop_repeated_lines(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` without repeated lines, and without documents of which no word is left."""
    kept = without_repeats(docs, threshold).where(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return kept.select(
        *[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that nearly repeat an earlier one."""
    docs = documents(spark, folder).select("doc_id", "text")
    return without_repeats(docs).select("doc.doc_id", "text", "n_removed")
