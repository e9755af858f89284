"""Session settings and the shared work folder.

``build_session`` is what the command-line jobs use; library functions never create
a session themselves, they take the caller's.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so TIMESTAMP_NTZ columns and dates never shift,
# adaptive execution so shuffle partitions, broadcast choices and skewed joins are
# re-planned from runtime sizes.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "revtally", master: str | None = None, **conf) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must be present, since jobs that cut lineage or keep
    progress write there.  A local session without it gets a fresh folder of its
    own, which is the only case where one is created here.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="revtally-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared checkpoint folder (set up first if this is a
    local session without one): materializes ``df`` and cuts its lineage, so later
    steps neither recompute it nor read files they are about to replace."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder, for job outputs."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")
