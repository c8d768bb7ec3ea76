"""Working folders for jobs that write intermediate or result tables.

Jobs that write (keyed tables, streaming checkpoints, staged logs) place
their files under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``, so that every executor and a
restarted driver see the same files.  Each run gets its own sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/keyfold/{name}-{uuid.uuid4().hex[:12]}"
