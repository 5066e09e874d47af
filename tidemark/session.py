"""Where a job keeps its tables: the shared folder the cluster names."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder. Where
    neither is set, a session that runs on one machine gets a new temporary
    folder; on a cluster that is an error, as executors don't share such folders.
    """
    context = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not conf:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        conf = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", conf)
    if not context.getCheckpointDir():
        context.setCheckpointDir(conf)
    return conf.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tidemark/{name}/{uuid.uuid4().hex}"
