"""Hash every word of a batch of texts with array operations.

Words are runs of anything but ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SPACE = b" \t\n\v\f\r"
# Texts are hashed in slices of about this many bytes, cut between words.
SLICE = 1 << 17
# How far to look for the end of a word at once.
NEAR = 1 << 9

_LETTERS = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * 2 + 1
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


class Words(NamedTuple):
    """Hashes of consecutive words, and where each word starts in the bytes they come from."""

    hashes: np.ndarray
    starts: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _in_word(data: np.ndarray) -> np.ndarray:
    """Which bytes are not white space, which is a blank or one of the bytes 9 to 13."""
    inside = data - np.uint8(9) > 4
    inside &= data != 32
    return inside


def _slices(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    start = 0
    while start < len(data):
        end = start + SLICE
        while end < len(data):
            spaces = np.flatnonzero(~_in_word(data[end : end + NEAR]))
            if len(spaces):
                end += int(spaces[0])
                break
            end += NEAR
        yield start, data[start:end]
        start = end


@functools.cache
def _powers(factor: int, bits: int) -> np.ndarray:
    """The first 2 ** ``bits`` powers of a factor, modulo 2 ** 64."""
    powers = np.full(1 << bits, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def hash_words(data: np.ndarray) -> Words:
    """Words of UTF-8 bytes, in order.

    A word's hash is the sum of its letters' numbers times rising powers of an odd
    factor.  One running sum over a slice gives all of them: the difference between a
    word's ends, divided by the power that its first letter had.
    """
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for offset, part in _slices(data):
        inside = np.concatenate([[False], _in_word(part), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, end = edges[::2], edges[1::2]
        if not len(first):
            continue
        # Slices are seldom longer than SLICE, so the powers are those at hand.
        bits = max(len(part), SLICE).bit_length()
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTERS[part] * _powers(_FACTOR, bits)[: len(part)], out=sums[1:])
        hashes.append(mixed((sums[end] - sums[first]) * _powers(_INVERSE, bits)[first]))
        starts.append(first + offset)
    return Words(np.concatenate(hashes), np.concatenate(starts))


def joined(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as one byte array with a line break behind each, and where each text starts."""
    texts = [text or b"" for text in texts]
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), starts
