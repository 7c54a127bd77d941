"""Intermediate tables in the shared work folder.

Several operators need a result twice, or need its real size before the next
join is planned.  Such results are written as Parquet below the folder named
by ``spark.checkpoint.dir``, so they outlive the executors that made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickpath.session import fresh_path


# Whether Spark deletes a query's shuffle files as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and return it read back.

    What was shuffled for it is not needed once it is written, and would fill the
    executors' disks until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark, folder: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")
