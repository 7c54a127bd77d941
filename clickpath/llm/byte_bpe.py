"""Byte-level BPE token ids at the speed of a rank table.

``tokenizers`` defines the ids.  Latin text, the bulk of most corpora, is
encoded with the same vocabulary by ``tiktoken``, several times faster and
with equal ids; a text with any other letters goes through ``tokenizers``
itself, whose tables decide what counts as a letter there.  So does one with a
very long run of white space, which exceeds the limits of the fast encoder.

The tokenizer file is read once where the job is planned and sent along with
the tasks, so executors need no copy of it.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

# How byte-level BPE splits text before merging (public GPT-2 pattern).
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NOT_FAST = re.compile(r"[^\x00-ſ‐-‧]|\s{10000}")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairEncoder:
    """Encodes texts to the ids of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, content: bytes):
        import tiktoken

        model = json.loads(content)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        letters = _byte_letters()
        ranks = {
            bytes(letters[c] for c in piece): rank
            for piece, rank in model["model"]["vocab"].items()
            if piece not in special
        }
        self._content = content
        self._fast = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special
        )

    @functools.cached_property
    def _exact(self):
        """The defining tokenizer, which takes much memory and is often not needed."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self._content.decode())

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, without added special tokens."""
        if _NOT_FAST.search(text):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.asarray(self._fast.encode_to_numpy(text, allowed_special="all"), np.uint32)


@functools.lru_cache(maxsize=2)
def byte_pair_encoder(content: bytes) -> BytePairEncoder:
    """The encoder of a file's content, built once per Python process."""
    return BytePairEncoder(content)
