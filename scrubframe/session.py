"""Session helpers: shared storage for checkpoints and job outputs.

Jobs that cut lineage or write side outputs need a folder every executor can reach. The cluster
names it in `spark.checkpoint.dir`; this module reads that setting from the session and only
creates a private folder when the session runs in local mode and has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "scrubframe.work.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster session needs a shared checkpoint folder"
            )
        configured = tempfile.mkdtemp(prefix="scrubframe-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for the outputs of one job run.

    It lives under `scrubframe.work.dir` when that is set, else beside the checkpoints, so it is
    on the same shared storage.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/scrubframe-work"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
