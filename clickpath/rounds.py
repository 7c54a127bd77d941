"""Tables that a loop writes anew in every round.

Iterative algorithms cut their lineage by writing each round's result in the
shared work folder.  Only the newest version is needed, so the one before it
is deleted as soon as the next is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickpath.session import fresh_path


class RoundTable:
    """The latest version of a table that a loop replaces round by round."""

    def __init__(self, name: str):
        self._name = name
        self._path: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df`` as the new version, delete the previous one, and return it read back.

        ``df`` may read the previous version; nothing else may read it afterwards.
        """
        spark = df.sparkSession
        path = fresh_path(spark, self._name)
        df.write.parquet(path)
        if self._path is not None:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
            files = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            files.delete(old, True)
        self._path = path
        return spark.read.schema(df.schema).parquet(path)
