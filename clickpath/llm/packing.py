"""Pack documents into training sequences of several context sizes.

Every document becomes its token ids and an end id.  A document longer than
the longest context is cut into full sequences of that length and a rest.
Whole short documents and rests are routed to the smallest context size that
holds them and packed from the longest size down:

* a piece of a size opens a sequence of that size, and the gap behind it is
  filled with the longest shorter pieces that fit;
* a shorter sequence stays in its size only when it is exactly full.
  Otherwise it is widened to the longest size and filled further, so only
  sequences of the longest size are ever padded.

Sequences of one size are then dealt to training steps of about equal numbers
of tokens and equal attention cost (``step_id``).

Pieces are packed in groups of about ``GROUP`` pieces dealt out by a hash, so
no task ever holds more than one group, and rows that repeat are spread too.

Defined results: a null or empty text is its end id alone; repeated rows are
packed as often as they occur; an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.staging import documents, stored
from clickpath.llm.byte_bpe import byte_pair_encoder, tokenizer_file

CONTEXTS = (1024, 512, 256)
STEP_TOKENS = 64 * 1024
GROUP = 50_000
# Pieces that carry their ids are packed in smaller groups, of some 20 MB.
GROUP_WITH_IDS = 5_000
END_ID = 0

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, row long"
_PLACED = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step_id long"
)


def _cut(
    batches: Iterator[pa.RecordBatch], tokenizer: bytes, longest: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    """Token pieces of ``doc_id, text`` rows."""
    encode, row = byte_pair_encoder(tokenizer).encode, 0
    # A few documents at a time: their ids take more room than their texts.
    for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
        rows, ids = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            tokens = np.append(encode(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
            for start in range(0, len(tokens), longest):
                piece = tokens[start : start + longest]
                rows.append(
                    (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(tokens), row)
                )
                if with_ids:
                    ids.append(piece.astype(np.int32))
                row += 1
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [
            pa.array([], pa.int64())
        ] * 6
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "row"]
        if with_ids:
            columns.append(pa.array(ids, pa.list_(pa.int32())))
            names.append("ids")
        yield pa.RecordBatch.from_arrays(columns, names)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def token_pieces(docs: DataFrame, tokenizer: bytes, longest: int = CONTEXTS[0]) -> DataFrame:
    """Documents as token pieces of at most ``longest`` ids."""
    return _texts(docs).mapInArrow(lambda b: _cut(b, tokenizer, longest, False), _PIECES)


def fill_sequences(
    lengths: np.ndarray, contexts: tuple[int, ...] = CONTEXTS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the context size of each sequence."""
    longest = contexts[0]
    waiting = [[] for _ in range(longest + 1)]
    for i in np.argsort(-lengths, kind="stable")[::-1]:
        waiting[lengths[i]].append(i)
    # Bit n of open_lengths is set while pieces of length n wait.
    open_lengths = sum(1 << n for n, pieces in enumerate(waiting) if pieces)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    sizes: list[int] = []
    while open_lengths:
        opening = open_lengths.bit_length() - 1
        size, filled = min(c for c in contexts if c >= opening), 0
        while True:
            fitting = open_lengths & ((2 << (size - filled)) - 1)
            if fitting:
                n = fitting.bit_length() - 1
                i = waiting[n].pop()
                if not waiting[n]:
                    open_lengths ^= 1 << n
                sequence[i], offset[i] = len(sizes), filled
                filled += n
            if filled == size or (not fitting and size == longest):
                break
            if not fitting:
                size = longest
        sizes.append(next((c for c in contexts if c == filled), longest))
    return sequence, offset, np.array(sizes, np.int64)


def deal_steps(context: np.ndarray, cost: np.ndarray, step_tokens: int) -> np.ndarray:
    """Step of each sequence: one context size a step, equal tokens, costs dealt evenly."""
    step, taken = np.zeros(len(context), np.int64), 0
    for size in np.unique(context)[::-1]:
        own = np.flatnonzero(context == size)
        steps = -(-len(own) * int(size) // step_tokens)
        place = np.arange(len(own))
        lap, at = place // steps, place % steps
        # Every other lap runs backwards, so no step gets the dearer one each time.
        step[own[np.argsort(-cost[own], kind="stable")]] = taken + np.where(
            lap % 2, steps - 1 - at, at
        )
        taken += steps
    return step


def _places(
    lengths: np.ndarray, first: int, contexts: tuple[int, ...], step_tokens: int
) -> dict[str, np.ndarray]:
    """Where pieces of one group go; its sequences and steps are numbered from ``first``."""
    sequence, offset, sizes = fill_sequences(lengths, contexts)
    cost = np.bincount(sequence, lengths.astype(float) ** 2)
    steps = deal_steps(sizes, cost, step_tokens)
    return {
        "sequence_id": first + sequence,
        "offset": offset,
        "context": sizes[sequence].astype(np.int32),
        "step_id": first + steps[sequence],
    }


def place_pieces(
    pieces: DataFrame,
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = STEP_TOKENS,
    group: int = GROUP,
) -> DataFrame:
    """Pieces with their sequence, offset, context size and training step.

    ``pieces`` is a stored table: it is counted first and read again.
    """
    groups = max(1, -(-pieces.count() // group))
    names = [field.split()[0] for field in _PLACED.split(", ")]

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "start", "row"], ignore_index=True)
        first = int(frame["pack"].iloc[0]) << 32
        return frame.assign(
            **_places(frame["length"].to_numpy(), first, contexts, step_tokens)
        )[names]

    return (
        pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "row"), F.lit(groups)))
        .groupBy("pack")
        .applyInPandas(pack, _PLACED)
    )


def pack_documents(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Whole documents to packed pieces, without their token ids."""
    return place_pieces(stored(token_pieces(docs, tokenizer), "token-pieces"))


def pack_token_ids(
    docs: DataFrame,
    tokenizer: bytes,
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = STEP_TOKENS,
    group: int = GROUP_WITH_IDS,
) -> DataFrame:
    """Whole documents to packed pieces that carry their token ``ids``.

    Ids are bulky, so they are not shuffled: pieces are packed in the task that
    cuts them, in groups of about ``group``.  Only the last sequences of a group
    are padded.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Partitions and their groups have ranges of numbers of their own.
        first = TaskContext.get().partitionId() << 40
        held, waiting = [], 0

        def placed() -> pa.RecordBatch:
            pieces = pa.Table.from_batches(held).drop_columns("row").combine_chunks()
            # Copies of a document lie side by side; they should not share a sequence.
            pieces = pieces.take(np.random.default_rng(first).permutation(len(pieces)))
            found = _places(pieces["length"].to_numpy(), first, contexts, step_tokens)
            ids = pieces["ids"]
            pieces = pieces.drop_columns("ids")
            for name, values in found.items():
                pieces = pieces.append_column(name, pa.array(values))
            return pieces.append_column("ids", ids).combine_chunks().to_batches()[0]

        for pieces in _cut(batches, tokenizer, contexts[0], True):
            held.append(pieces)
            waiting += len(pieces)
            if waiting >= group:
                yield placed()
                first, held, waiting = first + waiting, [], 0
        if waiting:
            yield placed()

    return _texts(docs).mapInArrow(pack, _PLACED + ", ids array<int>")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
