"""Shared working folders for jobs that stage or write data.

Jobs write staged tables and outputs under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage), each run in its own new
subfolder, so a lost executor never loses the only copy of a stage.  When
the setting is absent and Spark runs in local mode, a local folder is
created and registered; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged data")
    local = tempfile.mkdtemp(prefix="parley-checkpoints-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
