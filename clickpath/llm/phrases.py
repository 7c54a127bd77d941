"""Phrases whose words stand together more often than apart, found by partitioned mining.

Texts are cut into pieces at punctuation and line breaks, and pieces into
words.  Counting every sequence of up to four words by its text would shuffle
the corpus several times over, though nearly all sequences are rare.  So the
corpus is dealt into shards, and candidates are found before anything is
counted by text:

1. every shard is mined completely, with the support lowered to its share.  A
   phrase that reaches the full support reaches the lowered one in some shard,
   so none is lost.  Phrases are 32-bit hashes here, grouped in buckets, and
   each unit of text sends one entry per distinct phrase.
2. the frequent phrases of all shards together are the candidates.  Each unit
   gets back those that it holds, tells them apart by 64-bit hashes, and the
   sums over all units go by text.  Two phrases with one 32-bit hash only make a
   candidate too many, which its own count removes.

A unit is a few megabytes of text and a bucket gets about as many entries as a
unit, so every task stays small however large the corpus or a shard is.  The
list of candidates is never broadcast.

Defined results: a null or empty text has no phrases; a null language is
``und``; A-Z count as a-z; repeated rows count again; columns other than
``doc_id``, ``text`` and ``lang`` are not looked at; an empty table gives no
phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.staging import documents, stored
from clickpath.llm.words import hash_words, joined, mixed

LONGEST = 4
SHARDS = 8
UNIT_BYTES = 8 << 20

_BREAKS = b".,;:!?\n\v\f\r"
_IS_BREAK = np.isin(np.arange(256), np.frombuffer(_BREAKS, np.uint8))
# Every break becomes a line break, which also separates words.
_PLAIN = np.where(_IS_BREAK, ord("\n"), np.arange(256)).astype(np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)

# What a unit sends to a bucket, what it gets back, and what it then counts.
ENTRIES = pa.schema(
    [("unit", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]
)
RETURNS = pa.schema([("unit", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary())])
COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("a", pa.int64())])


class Unit:
    """The phrases of some texts.

    They are made anew, one length after the other, whenever they are asked for:
    a unit has four times as many phrases as words, too many to keep at hand.
    """

    def __init__(self, texts: pa.Table, buckets: int):
        data, text_starts = joined(texts["text"].cast(pa.binary()).to_pylist())
        self.data = _PLAIN[data]
        self.buckets = np.uint64(buckets)
        self.words, starts = hash_words(self.data)
        self.starts = np.append(starts, len(self.data))
        self.piece = np.cumsum(self.data == ord("\n"), dtype=np.int32)[starts]
        self.langs = texts["lang"].to_pylist()
        self.text = (np.searchsorted(text_starts, starts, side="right") - 1).astype(np.int32)

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the first word of every phrase and the phrase's hash."""
        salts = {
            lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())
            for lang in set(self.langs)
        }
        salt = np.array([salts[lang] for lang in self.langs], np.uint64)
        phrase = mixed(self.words ^ salt[self.text])
        yield 1, np.arange(len(phrase)), phrase
        for more in range(1, LONGEST):
            phrase = mixed(phrase[:-1] * _FACTOR + self.words[more:])
            whole = np.flatnonzero(self.piece[more:] == self.piece[: len(phrase)])
            yield more + 1, whole, phrase[whole]

    def keys_of(self, hashes: np.ndarray) -> np.ndarray:
        """The upper half of a hash chooses the bucket, the lower half is the key there."""
        keys = hashes >> np.uint64(32)
        keys *= self.buckets
        keys &= ~_LOW
        keys |= hashes & _LOW
        return keys

    @property
    def keys(self) -> np.ndarray:
        """A key for each occurrence of a phrase."""
        return np.concatenate([self.keys_of(hashes) for _, _, hashes in self.phrases()])

    def phrase(self, first: int, length: int) -> str:
        start, end = self.starts[first], self.starts[first + length]
        return b" ".join(self.data[start:end].tobytes().split()).decode()


def _among(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are ``wanted``, which is in order."""
    if not len(wanted):
        return np.zeros(len(keys), bool)
    return wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys


def _by_bucket(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of sorted keys, and where each begins, with the end."""
    buckets = keys >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    return buckets[starts].astype(np.int64), np.append(starts, len(keys))


def phrase_entries(units: DataFrame, buckets: int, support: int) -> DataFrame:
    """Each unit's distinct phrases and their counts, as one row per unit and bucket.

    Counts stop at ``support``: more would not change what is frequent.
    """
    width = np.min_scalar_type(support)

    def entries(texts: pa.Table) -> pa.Table:
        keys = Unit(texts, buckets).keys
        if not len(keys):
            return pa.Table.from_pylist([], ENTRIES)
        keys.sort()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.minimum(np.diff(starts, append=len(keys)), support).astype(width)
        keys = keys[starts]
        low = (keys & _LOW).astype(np.uint32)
        names, starts = _by_bucket(keys)
        spans = list(zip(starts[:-1], starts[1:]))
        unit = texts["unit"][0].as_py()
        return pa.table(
            [
                np.full(len(names), unit),
                names,
                pa.array([low[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
            ],
            ENTRIES,
        )

    return units.groupBy("unit").applyInArrow(
        entries, "unit long, bucket long, keys binary, counts binary"
    )


def candidates(entries: DataFrame, support: int, shards: int) -> DataFrame:
    """The phrases that are frequent in some shard, returned to every unit that holds them."""
    lowered = -(-support // shards)
    width = np.min_scalar_type(support)

    def frequent(bucket: pa.Table) -> pa.Table:
        shard = bucket["unit"].to_numpy() % shards
        keys = [np.frombuffer(blob, np.uint32) for blob in bucket["keys"].to_pylist()]
        counts = [np.frombuffer(blob, width) for blob in bucket["counts"].to_pylist()]
        found = [np.zeros(0, np.uint32)]
        # One shard at a time, each phrase and its count as one number, which sorts in place.
        for one in np.unique(shard):
            rows = np.flatnonzero(shard == one)
            packed = np.concatenate([keys[i] for i in rows]).astype(np.uint64)
            packed <<= np.uint64(32)
            packed |= np.concatenate([counts[i] for i in rows])
            packed.sort()
            low = (packed >> np.uint64(32)).astype(np.uint32)
            packed &= _LOW
            starts = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
            found.append(low[starts[np.add.reduceat(packed, starts) >= lowered]])
        wanted = np.unique(np.concatenate(found))
        blobs = [k[_among(k, wanted)].tobytes() for k in keys]
        return pa.table([bucket["unit"], bucket["bucket"], pa.array(blobs, pa.binary())], RETURNS)

    return entries.groupBy("bucket").applyInArrow(frequent, "unit long, bucket long, keys binary")


def phrase_counts(docs: DataFrame, support: int = 30, shards: int = SHARDS) -> DataFrame:
    """``lang``, ``phrase`` and ``a``: the phrases of one to four words that occur often enough.

    The empty phrase counts all words of a language, whatever their number.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // UNIT_BYTES + 1
    units = docs.where(docs["text"] != "").select(
        F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(parts)).alias("unit"),
        docs["text"].alias("text"),
        F.coalesce(docs["lang"], F.lit("und")).alias("lang"),
    )

    def count(texts: pa.Table, returned: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.Table.from_pylist([], COUNTS)
        unit = Unit(texts, parts)
        wanted = [
            np.frombuffer(blob, np.uint32).astype(np.uint64) | np.uint64(bucket << 32)
            for bucket, blob in zip(returned["bucket"].to_pylist(), returned["keys"].to_pylist())
        ]
        wanted = np.sort(np.concatenate([np.zeros(0, np.uint64), *wanted]))
        langs, phrases, counts = [], [], []
        for length, first, hashes in unit.phrases():
            # Different phrases may share a key, so occurrences are counted by their whole hash.
            found = np.flatnonzero(_among(unit.keys_of(hashes), wanted))
            _, places, times = np.unique(hashes[found], return_index=True, return_counts=True)
            places = first[found[places]]
            langs += [unit.langs[text] for text in unit.text[places]]
            phrases += [unit.phrase(place, length) for place in places]
            counts.append(times)
        totals: dict[str, int] = {}
        for text, words in enumerate(np.bincount(unit.text, minlength=len(unit.langs))):
            lang = unit.langs[text]
            totals[lang] = totals.get(lang, 0) + int(words)
        return pa.table(
            [
                pa.array([*langs, *totals], pa.string()),
                pa.array([*phrases, *[""] * len(totals)], pa.string()),
                np.concatenate([*counts, list(totals.values())]).astype(np.int64),
            ],
            COUNTS,
        )

    returned = candidates(phrase_entries(units, parts, support), support, shards)
    counted = units.groupBy("unit").cogroup(returned.groupBy("unit")).applyInArrow(
        count, "lang string, phrase string, a long"
    )
    summed = counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return summed.where((F.col("a") >= support) | (F.col("phrase") == ""))


def _words(column: str):
    return F.split(column, " ")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its weakest cut.

    Adds ``l`` and ``r``, how often what stands before and after the cut
    occurs, and ``score``, two million times ``a`` over their sum, rounded down.
    """
    phrases = counts.where("phrase LIKE '% %'")
    size = F.size(_words("phrase"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*",
        F.array_join(F.slice(_words("phrase"), F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(_words("phrase"), F.col("k") + 1, size), " ").alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    exact = "CAST({} AS DECIMAL(20,0))"
    score = F.expr(f"({exact.format('a')} * 2000000) DIV ({exact.format('l')} + {exact.format('r')})")
    return (
        cuts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def without_parts(phrases: DataFrame, percent: int = 80) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase."""
    words = _words("phrase")
    inside = (
        phrases.where(F.size(words) > 2)
        .select("lang", "a", words.alias("words"), F.explode(F.sequence(F.lit(2), F.size(words) - 1)).alias("size"))
        .select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
        .groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    # As decimals, since the products may not fit a long.
    longer, a = (F.col(c).cast("decimal(20,0)") for c in ("longer", "a"))
    return (
        phrases.join(inside, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (longer * 100 < a * percent))
        .drop("longer")
    )


def top_phrases(docs: DataFrame, support: int = 30, most: int = 2000, percent: int = 80) -> DataFrame:
    """Each language's best phrases, ranked from 1.

    Columns: lang, rank, phrase, a, l, r, n (all words of the language), score.
    """
    counts = stored(phrase_counts(docs, support), "phrase-counts")
    phrases = without_parts(scored_phrases(counts), percent)
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Parts of a language first, so that no task sorts all of its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(100))
    for keys in (["lang", part], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
        phrases = phrases.withColumn("rank", place).where(F.col("rank") <= most)
    words = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return phrases.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 phrases of each language of the documents."""
    return top_phrases(documents(spark, folder).select("doc_id", "text", "lang"))
