"""Writers: Parquet sinks, partitioned sinks and all-or-nothing publishing.

A job's output becomes visible only when complete: rows are written to a
fresh staging folder beside the target and the folder is renamed onto the
target after the write commits.  A stopped attempt leaves only its own
staging folder, which never counts as an existing output, so a rerun starts
clean and writes each row exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath, True).close()


def require_inputs(spark: SparkSession, paths: Iterable[str]) -> None:
    """Fail before any work when an input location is missing."""
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"input location does not exist: {', '.join(missing)}")


def require_absent(spark: SparkSession, paths: Iterable[str]) -> None:
    """Fail before any work when an output location already exists."""
    present = [p for p in paths if path_exists(spark, p)]
    if present:
        raise FileExistsError(f"output location already exists: {', '.join(present)}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet; fails if the target exists."""
    df.write.mode("errorifexists").parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Iterable[str]) -> None:
    """Write Parquet partitioned by ``columns``; fails if the target exists.

    Rows are rebalanced on the partition columns first, so each partition
    folder gets few, well-sized files; adaptive execution splits a very large
    day into several tasks instead of one.
    """
    cols = list(columns)
    df.hint("rebalance", *cols).write.mode("errorifexists").partitionBy(*cols).parquet(path)


def staging_path(target: str) -> str:
    """A fresh staging location beside ``target`` for one write attempt."""
    parent, slash, name = target.rstrip("/").rpartition("/")
    return f"{parent}{slash}.{name}.staging-{uuid.uuid4().hex}"


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Make a completely written staging folder visible under ``target``."""
    fs, src = _fs_path(spark, staged)
    _, dst = _fs_path(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"output location already exists: {target}")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staged} as {target}")


def write_atomically(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> None:
    """Run ``write(location)`` into a fresh staging folder, then publish it as ``target``."""
    require_absent(spark, [target])
    staged = staging_path(target)
    write(staged)
    publish(spark, staged, target)
