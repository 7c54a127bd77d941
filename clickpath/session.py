"""Spark session settings and the shared work folder.

Jobs that need intermediate tables (restart-safe staging, lineage cuts,
models) put them under the session's checkpoint folder, which on a cluster is
a shared file system named by ``spark.checkpoint.dir``.  The setting is read
from the session; a private folder is created only for a local session that
has none, as in unit tests and laptop runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library is designed for.  Times in the data are UTC wall
# clock, so the session time zone must be UTC for calendar columns to agree.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    app_name: str = "clickpath",
    extra_conf: dict | None = None,
) -> SparkSession:
    """A local-mode session with the recommended settings (tests, laptop runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    Taken from the context's checkpoint folder or the ``spark.checkpoint.dir``
    setting (startup or runtime); on a cluster it must be a shared file
    system.  A local session without one gets a private folder.
    """
    sc = spark.sparkContext
    active = sc.getCheckpointDir()
    configured = (
        active
        or sc.getConf().get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
    )
    if configured:
        if not active:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared file system "
            "so restartable jobs can keep their intermediate tables there"
        )
    local = tempfile.mkdtemp(prefix="clickpath-work-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
