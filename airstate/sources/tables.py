"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name, ``<folder>/<name>.parquet``.
Every reader applies the declared schema, so a column missing from stored
files reads as NULL and no schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.schema import DOCUMENT_SCHEMA, MESSAGE_SCHEMA, OBSERVATION_SCHEMA, SNAPSHOT_SCHEMA

HISTORY = "flight_history"
MESSAGES = "flight_messages"
SNAPSHOTS = "snapshots"
DOCUMENTS = "stored_documents"
BOUNDARIES = "country_boundaries"

SCHEMAS = {
    HISTORY: OBSERVATION_SCHEMA,
    MESSAGES: MESSAGE_SCHEMA,
    SNAPSHOTS: SNAPSHOT_SCHEMA,
    DOCUMENTS: DOCUMENT_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HISTORY)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SNAPSHOTS)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DOCUMENTS)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of a data folder read as a file stream: every Parquet file of
    that table is a new input, whether it is one file or a folder of them."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern that fits one name: the stream then takes a table of one file as
    # well as one of many.
    return reader.parquet(f"{table_path(folder, name)[:-1]}[t]")
