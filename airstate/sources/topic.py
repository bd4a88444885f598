"""The message topic: a Kafka topic, or a folder of records in Kafka's
columns where no broker is at hand.

Both forms carry the same columns (key, value, topic, partition, offset,
timestamp, timestamp_type), so decoding and streaming code does not change
between them.  The Kafka forms need the spark-sql-kafka package on the
cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from airstate.schema import MESSAGE_SCHEMA

TOPIC = "flight-data"


def topic_records(values: DataFrame, topic: str = TOPIC, first_offset: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """Message text -> unkeyed records in the topic's columns, after those to
    ``keep``.  In a folder,
    the writing task stands in for the partition, and offsets rise from
    ``first_offset``; a broker assigns both itself."""
    return values.select(
        *keep,
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + first_offset).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )


def write_topic(
    values: DataFrame,
    folder: str | None = None,
    kafka_servers: str | None = None,
    topic: str = TOPIC,
    keep: Sequence[str] = (),
) -> None:
    """Publish message text, one unkeyed UTF-8 record per row.

    With ``kafka_servers`` the rows go to the broker; otherwise they are
    appended to ``folder`` as Parquet files in the topic's columns, after those
    to ``keep``, with offsets above those already there.  A folder takes one
    writer at a time."""
    if kafka_servers:
        (
            values.select(F.col("value").cast("string").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .save()
        )
        return
    if not folder:
        raise ValueError("give a topic folder or Kafka servers")
    topic_records(values, topic, _next_offset(values.sparkSession, folder), keep).write.mode("append").parquet(folder)


def _next_offset(spark: SparkSession, folder: str) -> int:
    try:
        last = spark.read.schema(MESSAGE_SCHEMA).parquet(folder).agg(F.max("offset")).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return 0 if last is None else last + 1


def read_topic(spark: SparkSession, folder: str | None = None, kafka_servers: str | None = None, topic: str = TOPIC) -> DataFrame:
    """All records of the topic as a table."""
    if kafka_servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
            .withColumnRenamed("timestampType", "timestamp_type")
        )
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder)


def stream_topic(
    spark: SparkSession,
    folder: str | None = None,
    kafka_servers: str | None = None,
    topic: str = TOPIC,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """The topic as a stream.  ``max_per_trigger`` bounds a micro-batch
    (offsets for Kafka, files for a folder) so a backlog is worked off in
    steps that fit in memory."""
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().withColumnRenamed("timestampType", "timestamp_type")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(folder)
