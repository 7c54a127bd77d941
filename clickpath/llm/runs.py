"""Read sorted partitions without splitting groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def larger_tables(tables: Iterator[pa.Table], rows: int) -> Iterator[pa.Table]:
    """Consecutive tables put together until they have at least so many ``rows``."""
    held, waiting = [], 0
    for table in tables:
        held.append(table)
        waiting += table.num_rows
        if waiting >= rows:
            yield pa.concat_tables(held)
            held, waiting = [], 0
    if held:
        yield pa.concat_tables(held)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup the batches of a partition sorted by ``key`` so that no group is cut.

    What comes out is about as large as the batches that came in; only a group
    that spans several of them is held whole.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1][key][-1] != batch[key][0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            cut = int(changes[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
