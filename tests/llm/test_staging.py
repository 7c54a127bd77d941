"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from clickpath.llm.staging import stored


def _shuffle_files(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {str(file) for folder in blocks.localDirs() for file in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    rows = spark.range(1000).repartition(4, "id")
    table = stored(rows, "ids")
    deadline = time.monotonic() + 10
    while (left := _shuffle_files(spark) - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left
    assert table.agg(F.sum("id")).first()[0] == 499_500
