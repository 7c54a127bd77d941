"""Count the tokens of a unigram tokenizer without building them.

The count is that of ``tokenizers``' Unigram model with byte fallback behind a
white-space and a word-start (``▁``) split.  An Aho-Corasick automaton finds
every vocabulary piece of a word in one pass, and a Viterbi scan over its
matches carries the best score and the number of pieces at each position, but
no path.  Ties are broken as that tokenizer breaks them: of equally good ways
to reach a position the one whose last piece starts first wins.  A character
that is no piece of its own may also be spelt in bytes, at ten below the worst
score.

Words are counted once per Python process while they stay in a bounded cache.

Defined results: a null or empty text has no tokens; repeated rows are counted
alike; an empty table gives no counts.
"""

from __future__ import annotations

import functools
import math
import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.staging import documents

WORD_START = "▁"
CACHED_WORDS = 1_000_000
_UNKNOWN_PENALTY = 10.0

# str.split() also splits at these separators, which are no white space in Unicode.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORDS = re.compile(r"[^\t-\r \x85\xa0  -     　]+")

Vocabulary = tuple[tuple[str, float], ...]


class TokenCounter:
    """Counts the tokens of texts under a unigram vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self._matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - _UNKNOWN_PENALTY
        self._counts: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Number of pieces on the best path through one word."""
        text = WORD_START + word
        best, pieces = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        single, settled = [False] * len(text), 0

        def settle(until: int) -> None:
            """Let positions up to ``until`` be reached by bytes where no piece is the character."""
            nonlocal settled
            while settled < until:
                if not single[settled]:
                    score = best[settled] + self._unknown
                    if score > best[settled + 1]:
                        best[settled + 1] = score
                        pieces[settled + 1] = pieces[settled] + len(text[settled].encode())
                settled += 1

        # Matches come by their end, and the longest first among those with one end.
        for last, (length, score) in self._matches.iter(text):
            if settled < last:
                settle(last)
            start = last + 1 - length
            score += best[start]
            if score > best[last + 1]:
                best[last + 1], pieces[last + 1] = score, pieces[start] + 1
            if length == 1:
                single[last] = True
        settle(len(text))
        return pieces[-1]

    def text(self, text: str) -> int:
        """Number of tokens of a whole text."""
        words = _WORDS.findall(text) if _SEPARATORS.search(text) else text.split()
        counts = self._counts
        if len(counts) > CACHED_WORDS:
            counts.clear()
        for word in set(words).difference(counts):
            counts[word] = self.word(word)
        return sum(map(counts.__getitem__, words))


@functools.lru_cache(maxsize=2)
def token_counter(vocabulary: Vocabulary) -> TokenCounter:
    """The counter of a vocabulary, built once per Python process."""
    return TokenCounter(vocabulary)


def ranked_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece file, scored by Zipf's law from their rank in it."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return tuple((model.id_to_piece(i), -math.log(i + 2)) for i in range(len(model)))


def with_token_count(docs: DataFrame, vocabulary: Vocabulary, name: str = "n_tokens") -> DataFrame:
    """The rows of ``docs`` with the token count of their text as column ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def count(texts):
        counter = token_counter(shared.value)
        return texts.map(lambda text: counter.text(text or "")).astype("int64")

    counted: Column = count(docs["text"].cast("string"))
    return docs.withColumn(name, counted)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, folder).select("doc_id", "text")
    return with_token_count(docs, ranked_vocabulary(path)).select("doc_id", "n_tokens")
