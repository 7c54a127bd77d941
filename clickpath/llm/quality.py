"""Score document quality by a vote of the nearest labelled documents.

A text becomes counts of hashed byte trigrams and of a few signs of
repetition.  A truncated singular value decomposition of the labelled
documents' weighted counts turns them into latent-semantic vectors.  Those are
broadcast, and every document's exact cosine to all of them is computed in
blocks; its score is the mean label of the ``NEIGHBOURS`` nearest, weighted by
a power of the cosine.

The model is fitted on at most ``MAX_LABELLED`` labelled documents, those with
the smallest hash of their id, so what is broadcast is bounded.  Only the text
enters a score.

Defined results: a null or empty text, and one that resembles no labelled
document, gets the mean label; without any label that is 1, so nothing is
rejected; a null label is no label, and an id labelled more than once counts
with its mean label; repeated rows are scored alike; other columns pass
through :func:`keep_good` unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.staging import documents, stored

MAX_LABELLED = 4000
NEIGHBOURS = 15
SHARPNESS = 6
GOOD_FROM = 0.3

TERMS = 2048
SIGNS = 4
TOPICS = 64
# Bytes of a text that are counted at a time, to bound memory on long texts.
CHUNK = 1 << 22


def term_counts(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams, then the signs of repetition as term counts."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.zeros(TERMS + SIGNS, np.float32)
    if len(data) < 3:
        return counts
    for start in range(0, len(data) - 2, CHUNK):
        part = data[start : start + CHUNK + 2].astype(np.uint32)
        mixed = part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA6B + part[2:] * 0xC2B2AE35
        counts[:TERMS] += np.bincount(mixed >> 21, minlength=TERMS)
    words = text.split()
    if len(words) > 1:
        repeated = sum(map(str.__eq__, words, words[1:])) / (len(words) - 1)
        distinct = len(set(words)) / len(words)
        lines = text.split("\n")
        same_lines = 1 - len(set(lines)) / len(lines)
        signs = (repeated, max(0.0, 0.5 - distinct), same_lines, len(words) < 5)
        # As frequent as if that share of the text were this one term.
        counts[TERMS:] = np.array(signs, np.float32) * len(data) / 8
    return counts


class NeighbourVote:
    """Latent-semantic vectors of labelled texts, and the vote of those next to a text."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.prior = float(labels.mean()) if len(labels) else 1.0
        self.labels = labels.astype(np.float32)
        present = (counts > 0).sum(axis=0)
        self.weights = np.log((1 + len(labels)) / (1 + present)).astype(np.float32) + 0.3
        terms = self._terms(counts)
        topics = min(TOPICS, *terms.shape) if len(labels) else 0
        # Randomized range finder; two power steps separate the leading topics.
        sketch = np.random.default_rng(3).standard_normal((terms.shape[1], topics + 8))
        span = terms.T @ (terms @ sketch.astype(np.float32))
        for _ in range(2):
            span = terms.T @ (terms @ np.linalg.qr(span)[0])
        basis = np.linalg.qr(span)[0]
        _, _, turn = np.linalg.svd(terms @ basis, full_matrices=False)
        self.topics = (basis @ turn[:topics].T).astype(np.float32)
        self.vectors = self._latent(counts)

    def _terms(self, counts: np.ndarray) -> np.ndarray:
        terms = np.sqrt(counts) * self.weights
        return terms / np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)

    def _latent(self, counts: np.ndarray) -> np.ndarray:
        latent = self._terms(counts) @ self.topics
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Weighted mean label of each text's nearest labelled texts."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        cosine = self._latent(counts) @ self.vectors.T
        k = min(NEIGHBOURS, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** SHARPNESS
        total = weight.sum(axis=1)
        vote = (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-9)
        return np.clip(np.where(total > 1e-9, vote, self.prior), 0, 1).astype(np.float64)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> NeighbourVote:
    """Fit on ``labels`` (``doc_id``, ``quality``) and the texts of ``docs`` they belong to."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    # As a small table its size is known, and the documents need no shuffle.
    chosen = stored(chosen, "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [term_counts(t.as_py() or "").tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["quality"], pa.array(terms, pa.binary())],
                ["doc_id", "quality", "terms"],
            )

    rows = (
        docs.select("doc_id", "text")
        .join(chosen, "doc_id")
        .select(F.col("doc_id").cast("long"), "quality", "text")
        .mapInArrow(count, "doc_id long, quality double, terms binary")
        .groupBy("doc_id", "quality")
        .agg(F.min("terms").alias("terms"))
        .orderBy("doc_id")
        .collect()
    )
    terms = np.frombuffer(b"".join(r["terms"] for r in rows), np.float32)
    return NeighbourVote(
        terms.reshape(len(rows), TERMS + SIGNS), np.array([r["quality"] for r in rows], np.float64)
    )


def with_score(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """The rows of ``docs`` as struct ``doc`` with their ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vote, scores = shared.value, [np.zeros(0)]
        for start in range(0, len(texts), 500):
            # One text at a time: a batch of long ones would not fit in memory as strings.
            block = [term_counts(t.as_py() or "") for t in texts.slice(start, 500)]
            scores.append(vote.score(np.stack(block)))
        return pa.array(np.concatenate(scores), pa.float64())

    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), score(docs["text"]).alias("score")
    )


def keep_good(docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs`` that score at least ``good_from``."""
    return with_score(docs, fit(docs, labels)).where(F.col("score") >= good_from).select("doc.*")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum, whose labels are kept for measuring accuracy."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from labels outside the held-out fifth."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return with_score(docs, fit(docs, labels)).select(
        "doc.doc_id",
        F.coalesce(held_out(F.col("doc.doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
