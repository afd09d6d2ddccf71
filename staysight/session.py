"""Where jobs keep what they write: the session's shared checkpoint folder.

Jobs that persist tables, stream checkpoints or report datasets write below
``spark.checkpoint.dir``, the folder a cluster names for reliable storage.
Only a local session without that setting gets a fresh temporary folder,
which is then registered as its checkpoint folder; a cluster session without
it is an error, because a machine-local folder would not survive the loss of
an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for a local session when missing."""
    root = spark.conf.get(CHECKPOINT_DIR, None)
    sc = spark.sparkContext
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staysight-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
