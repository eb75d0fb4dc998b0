"""Where jobs that write (staging, warehouse, streaming checkpoints) put their files.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``: a
shared, fault-tolerant location that every executor can reach. A machine-local
temporary folder would not survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: basketflow jobs that write need a shared folder; "
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a cluster file system path"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/basketflow/{label}-{uuid.uuid4().hex[:12]}"
