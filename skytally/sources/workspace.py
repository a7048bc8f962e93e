"""Where jobs keep the tables they write.

Jobs that store tables (the raw zone, indicator tables, stream checkpoints)
work under the cluster's shared folder named by `spark.checkpoint.dir`, so
that every executor sees the same files and lineage can be cut there. Each
run takes a fresh sub-folder, so reruns never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Raises when the session names none: a machine-local fallback would break
    on a cluster, so the caller must configure one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/skytally/{job}-{uuid.uuid4().hex[:12]}"
