"""Spark session settings and the shared folder jobs write their tables under."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins and coalesces partitions
# at runtime from measured sizes; the skew-join rule splits any oversized shuffle
# partition the explicit hot-key handling did not anticipate.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Listing a landing folder with many day folders fans out as a Spark job; a few
    # dozen listing tasks are plenty and avoid thousands of tiny ones.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(master: str = "local[*]", app_name: str = "docrecon",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF,
                       "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is a distributed file system path every executor can reach;
    jobs put their layer tables, checkpoints and versions beneath it, and a missing
    setting is an error. A local-mode session without the setting (driver and
    executors are one process) gets a fresh folder of its own, recorded in the
    session so that every later job uses the same one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
        value = tempfile.mkdtemp(prefix="docrecon-")
        spark.conf.set("spark.checkpoint.dir", value)
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def work_root(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input folder.

    The same job over the same input always lands in the same place, so a rerun
    replaces its tables instead of adding a second copy.
    """
    tag = hashlib.sha256(source.encode("utf-8")).hexdigest()
    return f"{checkpoint_dir(spark)}/docrecon/{job}/{tag}"
