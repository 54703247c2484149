"""Spark session settings and the shared work folder used by jobs that write.

Jobs that materialize a table (loads, splits, exports, checkpoints) write under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage; only a local session without it gets a fresh
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidemark") -> SparkSession:
    """A session with the settings every job here assumes.

    Times are wall-clock values without a zone (``timestamp_ntz``), so the
    session zone is pinned to UTC only to keep casts for display stable.
    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local runs.

    The setting is read from the session. When it is unset on a cluster the
    call fails rather than fall back to a machine-local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if current:
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if sc_dir:
        return sc_dir
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    folder = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "tidemark", f"{name}-{uuid.uuid4().hex[:12]}")
