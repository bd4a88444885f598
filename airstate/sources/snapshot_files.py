"""Saved responses of the state-vector service as files.

The poller saves each response as one file; reading the folder gives one
snapshot row per file, the path as its id and the file's modification time
as the fetch time.  Each file is read whole, so a body is never split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_snapshots(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("_metadata.file_path").alias("snapshot_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def read_snapshot_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """All saved responses under ``folder`` (recursively) as snapshots."""
    files = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(folder)
    )
    return _as_snapshots(files)


def stream_snapshot_files(
    spark: SparkSession, folder: str, glob: str = "*.json", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Responses as they are saved into ``folder``: each new file is one
    snapshot of a later micro-batch."""
    reader = spark.readStream.option("wholetext", "true").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _as_snapshots(reader.text(folder))
