"""The chunked ordered scan equals a plain per-key window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpath.operators.scan import ordered_scan


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    data = []
    for key in ["hot"] * 400 + [f"k{i}" for i in range(60)]:
        t = rng.randint(0, 50_000)
        value = rng.choice([None, None, None, rng.randint(-5, 9)])
        data.append((key, t, rng.randint(0, 3), value))
    data += [("hot", 10, 0, 7), ("hot", 10, 0, 7)]  # identical rows
    return spark.createDataFrame(data, "k string, t long, tie int, v int")


@pytest.mark.parametrize(("width", "rows_per_task"), [(1, 0), (97, 0), (5000, 1), (97, 100), (1, 10**6)])
def test_matches_plain_window(spark, rows, width, rows_per_task):
    # With 100 rows a task only "hot", which owns most rows, is scanned in chunks.
    order = [F.col("t"), F.col("tie"), F.col("v")]
    chunk = F.floor(F.col("t") / F.lit(width))
    got = ordered_scan(
        rows, ["k"], order, chunk,
        sums={"s": F.coalesce(F.col("v"), F.lit(0)).cast("long")},
        lasts={"last": F.col("v")},
        lasts_before={"prev": F.col("v")},
        firsts={"first": F.col("v")},
        rows_per_task=rows_per_task,
    )
    w = Window.partitionBy("k").orderBy(*order)
    expected = rows.select(
        "*",
        F.sum(F.coalesce(F.col("v"), F.lit(0)).cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev"),
        F.first("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("first"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_only_last_values_keeps_every_row(spark, rows):
    got = ordered_scan(rows, ["k"], [F.col("t"), F.col("tie"), F.col("v")], F.floor(F.col("t") / 7),
                       lasts={"last": F.when(F.col("v") > 8, F.col("v"))}, rows_per_task=0)
    assert got.count() == rows.count()


def test_ordinary_keys_are_read_once(spark, rows, tmp_path):
    path = str(tmp_path / "rows")
    rows.write.parquet(path)
    got = ordered_scan(spark.read.parquet(path), ["k"], [F.col("t"), F.col("tie"), F.col("v")],
                       F.floor(F.col("t") / 7), sums={"s": F.col("v")}, lasts={"last": F.col("v")})
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_costly_rows_are_not_computed_to_be_counted(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2)], "k string, t long")
    costly = rows.where(F.raise_error(F.lit("computed")).isNull())
    scanned = ordered_scan(
        costly, ["k"], [F.col("t")], F.col("t"), sums={"s": F.col("t")}, counted=rows.select("k")
    )
    assert scanned.columns == ["k", "t", "s"]
