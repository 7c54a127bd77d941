"""Placing rows in a weighted tree of shards.  All rows are made up for the tests."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpath.llm import sharding
from clickpath.llm.sharding import Shard, even_tree, place, shard_of


def _placed(spark, tree, rows=20_000):
    found = spark.range(rows).select("id", shard_of(F.col("id"), tree).alias("shard")).collect()
    return {r["id"]: r["shard"] for r in found}


def test_rows_follow_weights_and_move_only_into_a_grown_subtree(spark):
    tree = even_tree(8)
    before = _placed(spark, tree)
    heavier = [p._replace(weight=3.0) if p.shard == 5 else p for p in tree]
    after = _placed(spark, heavier)
    assert all(abs(n / 20_000 - 1 / 8) < 0.02 for n in Counter(before.values()).values())
    assert abs(sum(s == 5 for s in after.values()) / 20_000 - 3 / 10) < 0.02
    moved = {(before[i], after[i]) for i in before if before[i] != after[i]}
    # Shards 4 to 7 are the region that grew, shards 4 and 5 the rack that grew.
    assert {to for _, to in moved} <= {4, 5, 6, 7}
    assert {(a, b) for a, b in moved if a >= 4} == {(4, 5), (6, 5), (7, 5), (6, 4), (7, 4)}


def test_a_new_region_takes_rows_only_into_itself(spark):
    tree = even_tree(16)
    before = _placed(spark, tree)
    after = _placed(spark, [*tree, Shard("new", "rack", 16)])
    moved = [after[i] for i in before if before[i] != after[i]]
    assert set(moved) == {16}
    assert abs(len(moved) / 20_000 - 1 / 17) < 0.01


@pytest.mark.parametrize("rows_per_cell", [200_000, 3])
def test_slots_have_no_gaps(spark, monkeypatch, rows_per_cell):
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", rows_per_cell)
    # Null keys, repeated rows, and columns named like those of the result.
    rows = [(i % 50 if i % 9 else None, "x" * (i % 4), i % 3, None) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, slot string")
    found = place(docs, even_tree(3)).collect()
    assert Counter(tuple(r["doc"]) for r in found) == Counter(rows)
    slots: dict[int, list[int]] = {}
    shards: dict[int | None, set[int]] = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
        shards.setdefault(r["doc"]["doc_id"], set()).add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_empty_tables_and_bad_weights(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert place(docs, even_tree(4)).count() == 0
    assert set(_placed(spark, [Shard("a", "b", 0, 0.0), Shard("a", "c", 1)], 100).values()) == {1}
    with pytest.raises(ValueError):
        shard_of(F.lit(1), [Shard("a", "b", 0, 0.0)])


def test_documents_table(spark, small_dir):
    found = sharding.sharded_documents(spark, small_dir).toPandas()
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").toPandas()
    expected = {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.values}
    assert {r.doc_id: (r.size, r.text_crc32) for r in found.itertuples()} == expected
    assert set(found["shard"]) <= set(range(16))
    assert ((found["grown_shard"] == found["shard"]) | (found["grown_shard"] == 16)).all()
