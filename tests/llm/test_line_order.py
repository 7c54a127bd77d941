"""The order in which lines that share a word are compared."""

from __future__ import annotations

import numpy as np
import pytest

from clickpath.llm import line_dedup


@pytest.mark.parametrize("ids", [[5, 900, 7, 5, 5, 6], [2**63 - 1, -(2**63), 0, 3, 3, -1]])
def test_lines_of_a_word_stand_in_the_order_of_the_corpus(monkeypatch, ids):
    group, line = np.array([0, 0, 0, 1, 1, 1]), np.array([0, 4, 2, 9, 1, 3], np.int32)
    expected = np.lexsort((line, np.array(ids), group)).tolist()
    if max(ids) < 1000:
        # Numbers that fit one integer are ordered without the slower sort by columns.
        monkeypatch.delattr(line_dedup.np, "lexsort")
    assert line_dedup._by_place(group, np.array(ids), line).tolist() == expected
