"""Session defaults and the shared work folder.

Jobs that must cut lineage or publish intermediate snapshots write them under
the folder the cluster names in ``spark.checkpoint.dir``.  Only when that is
unset (a local test session) does :func:`work_root` pick a local folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: ANSI casts (overflow fails a query instead
# of silently turning into NULL), UTC session time, and adaptive execution so
# that join strategies, partition counts and skewed partitions are decided
# from runtime sizes instead of guesses.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerforge") -> SparkSession:
    """A local session with the recommended settings (tests and single-node runs)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally only if absent."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="ledgerforge-checkpoint-")
        spark.sparkContext.setCheckpointDir(configured)
    if configured.startswith("file:"):
        configured = configured[len("file:"):]
        while configured.startswith("//"):
            configured = configured[1:]
    return configured


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), "ledgerforge", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
