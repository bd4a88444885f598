"""Where jobs keep what they write: tables, topic folders and checkpoints.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``, so that every executor sees the same files and a job
survives the loss of any machine.  Each run takes its own sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.  Raises when none is set: a
    machine-local folder would not survive the loss of an executor."""
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
    return folder.rstrip("/")


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and return a
    DataFrame reading it, so later uses do not recompute its plan.  Meant
    for small intermediate results that several branches read."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/airstate/{job}/{uuid.uuid4().hex}"
