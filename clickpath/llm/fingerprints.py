"""Fingerprint documents by all shingle hashes below a fixed threshold.

A shingle is a run of ``SHINGLE`` UTF-8 bytes.  Its hash is uniform, and a
fingerprint keeps every hash in the lowest ``1 / SCALE`` of the range.  The
threshold is the same for every text, so fingerprints can be merged by union
and compared between texts of very unequal length: the share of one
fingerprint found in another estimates how much of that text the other holds.

A text whose hashes all lie above the threshold keeps none of them.  Beside the
empty set stands its smallest hash, which tells short texts apart and takes no
part once a merged fingerprint holds others.  A text shorter than a shingle is
one shingle.

Defined results: a null or empty text has an empty fingerprint, which is like
another empty one (1) and unlike all others (0); equal texts have equal
fingerprints.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.staging import documents

SHINGLE = 12
SCALE = 32
CHUNK = 1 << 20

_LETTERS = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * 2 + 1
_FACTOR = 0x9E3779B97F4A7C15


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_FACTOR, n, 1 << 64))


def _shingle_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``SHINGLE`` bytes at every position, built from runs of 1, 2, 4 and 8."""
    runs, size = _LETTERS[data], 1
    while size < 8:
        runs = runs[:-size] * _power(size) + runs[size:]
        size *= 2
    rest = SHINGLE - size
    mixed = runs[: len(runs) - rest] * _power(rest) + runs[rest:]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


class Fingerprint(NamedTuple):
    """The hashes below the threshold, sorted, and the smallest hash of a text that has none there."""

    hashes: np.ndarray
    smallest: int | None = None


def fingerprint(text: str) -> Fingerprint:
    """The fingerprint of a text; its hashes are kept as 32-bit numbers."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return Fingerprint(np.zeros(0, np.uint32))
    if len(data) < SHINGLE:
        data = np.concatenate([data, np.zeros(SHINGLE - len(data), np.uint8)])
    limit, smallest, kept = np.uint64((1 << 64) // SCALE), (1 << 64) - 1, []
    for start in range(0, len(data) - SHINGLE + 1, CHUNK):
        hashes = _shingle_hashes(data[start : start + CHUNK + SHINGLE - 1])
        kept.append(hashes[hashes < limit])
        smallest = min(int(hashes.min()), smallest)
    hashes = np.concatenate(kept)
    # The leading bits of a kept hash are zero; the next 32 tell it apart.
    hashes = np.unique((hashes >> np.uint64(32 - SCALE.bit_length() + 1)).astype(np.uint32))
    return Fingerprint(hashes, None if len(hashes) else smallest)


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Jaccard similarity of two fingerprints; without hashes, whether they are equal."""
    if not len(a.hashes) or not len(b.hashes):
        return float(len(a.hashes) == len(b.hashes) and a.smallest == b.smallest)
    shared = len(np.intersect1d(a.hashes, b.hashes, assume_unique=True))
    return shared / (len(a.hashes) + len(b.hashes) - shared)


def containment(a: Fingerprint, b: Fingerprint) -> float:
    """Share of the first fingerprint that the second one holds.

    A text without hashes below the threshold counts as held unless the second
    fingerprint rules it out.
    """
    if len(a.hashes):
        return len(np.intersect1d(a.hashes, b.hashes, assume_unique=True)) / len(a.hashes)
    if a.smallest is None or len(b.hashes):
        return 1.0
    return float(b.smallest is not None and b.smallest <= a.smallest)


def encode(own: Fingerprint) -> str:
    """A fingerprint as text: base64 of its little-endian 32-bit numbers, or ``:`` and the smallest hash."""
    if own.smallest is not None:
        return f":{own.smallest:x}"
    return base64.b64encode(own.hashes.astype("<u4").tobytes()).decode()


def decode(text: str) -> Fingerprint:
    """The fingerprint that :func:`encode` wrote."""
    if text.startswith(":"):
        return Fingerprint(np.zeros(0, np.uint32), int(text[1:], 16))
    return Fingerprint(np.frombuffer(base64.b64decode(text), "<u4"))


def merge(a: Fingerprint, b: Fingerprint) -> Fingerprint:
    """Fingerprint of the shingles of both texts."""
    hashes = np.union1d(a.hashes, b.hashes)
    small = [own.smallest for own in (a, b) if own.smallest is not None]
    return Fingerprint(hashes, min(small) if small and not len(hashes) else None)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every text."""

    @F.pandas_udf("string")
    def sketch(texts):
        return texts.map(lambda text: encode(fingerprint(text or "")))

    return docs.select("doc_id", sketch("text").alias("fingerprint"))


def _edit(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double, kept_of_edited double"
)


def compare_with_next(docs: DataFrame, run: int = 1000) -> DataFrame:
    """Fingerprint every text, its half-edited text and the next document's.

    The next document is the one with the next smaller id, after the last the
    first; the edited text takes its second half from there.  Documents are
    dealt into runs of about ``run`` neighbouring ids.  The document with the
    largest id of a run also goes to the run above it, and that with the
    largest of all to the lowest run, so each run is read by itself, in order,
    holding two texts at a time.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Documents without an id come last.
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    count = rows.count()
    runs = min(10_000, max(1, count // run))
    shares = [i / runs for i in range(1, runs)] + [1.0]
    ends = rows.agg(F.percentile_approx(order, shares, 100_000)).first()[0]
    ends = np.unique(np.array(ends or [0], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["place"].to_numpy()
            own = np.searchsorted(ends, ids)
            last = np.flatnonzero(ends[own] == ids)
            taken = np.concatenate([np.arange(len(ids)), last])
            runs_of = np.concatenate([own, (own[last] + 1) % len(ends)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(runs_of, pa.int64()),
                    pa.array(np.arange(len(taken)) >= len(ids)),
                    batch["place"].take(taken),
                    batch["doc_id"].take(taken),
                    batch["text"].take(taken),
                ],
                ["run", "above", "place", "doc_id", "text"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            columns = [batch[c].to_pylist() for c in ("run", "above", "doc_id")]
            for run_of, above, doc_id, text in zip(*columns, batch["text"], strict=True):
                text = text.as_py()
                own = fingerprint(text)
                if held and held[0] == run_of:
                    _, before_id, before, sketch = held
                    edited = _edit(before, text)
                    changed = fingerprint(edited)
                    out.append(
                        (
                            before_id,
                            len(before),
                            hashlib.sha256(edited.encode()).hexdigest(),
                            encode(sketch),
                            encode(changed),
                            likeness(sketch, changed),
                            likeness(sketch, own),
                            containment(sketch, changed),
                        )
                    )
                held = None if above else (run_of, doc_id, text, own)
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in out], schema
            )

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], _COMPARED).schema)
    return (
        rows.select("doc_id", "text", order.alias("place"))
        .mapInArrow(deal, "run long, above boolean, place long, doc_id long, text string")
        .repartition("run")
        .sortWithinPartitions("run", "above", F.desc("place"), "text")
        .mapInArrow(compare, _COMPARED)
    )


def compared_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    return compare_with_next(documents(spark, folder))
