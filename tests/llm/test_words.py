"""Hashes of words, which many operators share."""

from __future__ import annotations

import numpy as np

from clickpath.llm.words import SLICE, hash_words


def test_a_word_has_one_hash_wherever_it_stands():
    # Made-up text: the second word alone is longer than a slice.
    text = b"Word " + b"x" * (2 * SLICE + 5) + b" word\nother WORD"
    words = hash_words(np.frombuffer(text, np.uint8))
    assert [int(start) for start in words.starts] == [0, 5, 2 * SLICE + 11, 2 * SLICE + 16, 2 * SLICE + 22]
    first, long, second, other, third = words.hashes
    assert first == second == third
    assert len({first, long, other}) == 3


def test_all_white_space_ends_a_word_and_nothing_else_does():
    data = np.array([n for byte in range(256) for n in (ord("a"), byte, ord("b"), ord(" "))], np.uint8)
    starts = hash_words(data).starts
    split = [byte for byte in range(256) if 4 * byte + 2 in starts]
    assert split == [9, 10, 11, 12, 13, 32]
