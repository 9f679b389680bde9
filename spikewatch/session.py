"""Session helpers: where jobs may write, and a session for local runs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, streaming checkpoints and new table
    versions below this folder so that any executor can read them after a
    node is lost.  It must be set on the session; nothing falls back to a
    machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of a job under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/spikewatch/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A session for running the jobs on one machine (tests, examples)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("spikewatch")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
