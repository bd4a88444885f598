"""Ingest jobs over a data folder: decoding, encoding, snapshots, the
history store and the end-to-end chains."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.operators import dashboard as D
from airstate.operators import messages as M
from airstate.operators import snapshots as S
from airstate.operators.history_series import dashboard_series, stored_day
from airstate.operators.proximity import position_check
from airstate.operators.refresh import refresh_series
from airstate.operators.retention import RETENTION_SECONDS, retention_report, retire_old
from airstate.schema import OBSERVATION_NAMES, RECENT_FIELDS
from airstate.sources.history_store import HistoryStore
from airstate.sources.state_table import LatestStateTable
from airstate.sources.tables import HISTORY, read_documents, read_history, read_messages, read_snapshots, table_path
from airstate.sources.topic import read_topic, write_topic
from airstate.sources.workspace import new_run_dir

# --- messages --------------------------------------------------------------


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records decoded into typed observations, bad records as NULL rows."""
    return M.decode_messages(read_messages(spark, folder))


def message_roundtrip(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Encode the history as messages, publish them to a topic folder and
    return the message text as read back from it."""
    run_dir = run_dir or new_run_dir(spark, "message_roundtrip")
    topic = f"{run_dir}/topic"
    write_topic(M.encode_observations(read_history(spark, folder)), folder=topic)
    return read_topic(spark, topic).select(F.col("value").cast("string").alias("value"))


def sparse_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded record as the JSON document of its non-NULL fields."""
    return M.message_documents(read_messages(spark, folder))


def batch_segment_name(messages: DataFrame) -> str:
    """A stable name for a batch of topic records: its offset range in each
    topic partition.  The same batch always maps to the same segment, so
    storing it twice replaces rather than adds.  Only one row per partition
    reaches the driver."""
    ranges = (
        messages.groupBy("topic", "partition")
        .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count(F.lit(1)).alias("n"))
        .orderBy("topic", "partition")
        .collect()
    )
    digest = hashlib.sha256(repr([tuple(r) for r in ranges]).encode()).hexdigest()[:24]
    return f"batch-{digest}"


def history_append(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Store the history, append the decoded topic batch to it, and return
    the new history.  Nothing is deduplicated against stored rows."""
    store = HistoryStore(spark, f"{run_dir or new_run_dir(spark, 'history_append')}/history")
    store.attach(table_path(folder, HISTORY), segment="base")
    messages = read_messages(spark, folder)
    store.append(M.decode_messages(messages), segment=batch_segment_name(messages))
    return store.read()


def document_import(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Type the exported documents, keep them under their ids, and add them
    to a history table."""
    run_dir = run_dir or new_run_dir(spark, "document_import")
    imported = M.import_documents(read_documents(spark, folder))
    imported.write.mode("errorifexists").parquet(f"{run_dir}/documents")
    stored = spark.read.schema(imported.schema).parquet(f"{run_dir}/documents")
    HistoryStore(spark, f"{run_dir}/history").append(stored.select(*OBSERVATION_NAMES), segment="documents")
    return stored


def history_roundtrip(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Write the history to a history table and read it back with the declared schema."""
    store = HistoryStore(spark, f"{run_dir or new_run_dir(spark, 'history_roundtrip')}/history")
    store.append(read_history(spark, folder), segment="base")
    return store.read()


def compact_history(store: HistoryStore, target_files: int | None = None) -> DataFrame:
    """Compact a history store and return its rows after the switch."""
    store.compact(target_files)
    return store.read()


#: When the week of polling ended: 2024-03-11 00:00 UTC.
END_OF_POLLING = 1710115200


def history_retention(
    spark: SparkSession,
    folder: str,
    as_of: int = END_OF_POLLING,
    retention: int = RETENTION_SECONDS,
    run_dir: str | None = None,
) -> DataFrame:
    """Take old observations out of the history, keep their counts, and report
    what the history and its summary hold."""
    store = HistoryStore(spark, f"{run_dir or new_run_dir(spark, 'history_retention')}/history")
    store.attach(table_path(folder, HISTORY), segment="base")
    retire_old(store, as_of, retention)
    return retention_report(store)


def backfill(store: HistoryStore, snapshots: DataFrame) -> DataFrame:
    """Add every observation of the saved responses that the history lacks, once,
    and return what was added.  Grouping takes NULLs as equal, and NaNs, and
    merges repeated rows before they are shuffled."""
    saved = S.snapshot_states(snapshots, limit=None, on_bad="skip").select(*OBSERVATION_NAMES)
    both = saved.withColumn("stored", F.lit(False)).unionByName(store.read().withColumn("stored", F.lit(True)))
    missing = both.groupBy(*OBSERVATION_NAMES).agg(F.bool_or("stored").alias("stored")).where(~F.col("stored"))
    return store.read_segments([store.append(missing.drop("stored"))])


def history_backfill(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Make good what the history lacks of the saved responses."""
    store = HistoryStore(spark, f"{run_dir or new_run_dir(spark, 'history_backfill')}/history")
    store.attach(table_path(folder, HISTORY), segment="base")
    return backfill(store, read_snapshots(spark, folder))


# --- snapshots -------------------------------------------------------------


def snapshot_states(spark: SparkSession, folder: str) -> DataFrame:
    """Typed vectors of each saved response: its first ten, up to the first bad one."""
    return S.snapshot_states(read_snapshots(spark, folder))


def snapshot_states_full(spark: SparkSession, folder: str) -> DataFrame:
    """Typed vectors of each response with no limit, up to the first bad one."""
    return S.snapshot_states(read_snapshots(spark, folder), limit=None)


def snapshot_states_skip_bad(spark: SparkSession, folder: str) -> DataFrame:
    """Typed vectors of each response, skipping bad vectors instead of stopping."""
    return S.snapshot_states(read_snapshots(spark, folder), limit=None, on_bad="skip")


def _publish(spark: SparkSession, folder: str, limit: int | None, job: str, run_dir: str | None) -> DataFrame:
    """Publish vectors to a topic folder; return what was published.  Each record
    carries the response and position that it came from, so the messages are
    written once."""
    topic = f"{run_dir or new_run_dir(spark, job)}/topic"
    write_topic(S.snapshot_publish(read_snapshots(spark, folder), limit), folder=topic, keep=["snapshot_id", "pos"])
    return spark.read.parquet(topic).select("snapshot_id", "pos", F.col("value").cast("string").alias("value"))


def snapshot_publish(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Messages for the first ten vectors of each response, written to a topic folder."""
    return _publish(spark, folder, S.PUBLISH_LIMIT, "snapshot_publish", run_dir)


def snapshot_publish_full(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Messages for every vector of each response, written to a topic folder."""
    return _publish(spark, folder, None, "snapshot_publish_full", run_dir)


def snapshot_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five vectors of each response as a short cleaned table."""
    return S.snapshot_preview(read_snapshots(spark, folder))


def snapshot_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors per response before any limit."""
    return S.snapshot_sizes(read_snapshots(spark, folder))


def snapshot_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per response: vectors held, first bad position and vectors published."""
    return S.snapshot_loss_report(read_snapshots(spark, folder))


# --- chains ----------------------------------------------------------------


def snapshot_to_dashboard(
    spark: SparkSession,
    folder: str,
    limit: int | None = S.PUBLISH_LIMIT,
    as_of: int | None = None,
    tz: str = "UTC",
    run_dir: str | None = None,
) -> DataFrame:
    """Saved responses -> topic -> history -> dashboard document.  The
    history starts empty; every stage writes to its own table and the next
    stage reads what was written."""
    run_dir = run_dir or new_run_dir(spark, "snapshot_to_dashboard")
    topic = f"{run_dir}/topic"
    write_topic(S.snapshot_publish(read_snapshots(spark, folder), limit).select("value"), folder=topic)
    store = HistoryStore(spark, f"{run_dir}/history")
    store.append(M.decode_messages(read_topic(spark, topic)), segment="published")
    return D.dashboard_document(store.read(), as_of, tz)


def document_dashboard(spark: SparkSession, folder: str, as_of: int | None = None, tz: str = "UTC") -> DataFrame:
    """The dashboard over the exported document store, every document
    counted (``{}`` and repeats included)."""
    # Both scans of the rows (counted figures, latest list) would parse every
    # JSON document; parse once into the seven columns they read.
    path = f"{new_run_dir(spark, 'document_dashboard')}/decoded"
    M.import_documents(read_documents(spark, folder)).select(*RECENT_FIELDS).write.parquet(path)
    return D.dashboard_document(spark.read.parquet(path), as_of, tz)


def dashboard_history_series(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """The dashboard as it stood at the end of each day of the document store."""
    path = f"{new_run_dir(spark, 'dashboard_history_series')}/decoded"
    documents = M.import_documents(read_documents(spark, folder))
    documents.select(stored_day(F.col("_id")).alias("day"), *RECENT_FIELDS).where("day is not null").write.parquet(path)
    return dashboard_series(spark.read.parquet(path), tz)


def message_position_check(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each arriving message would have moved its aircraft."""
    decoded = M.decode_messages(read_messages(spark, folder), keep=["partition", "offset"])
    return position_check(decoded, read_history(spark, folder))


def aircraft_current_state(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Write the latest-observation state of every address from the history,
    then upsert the decoded topic records into it."""
    state = LatestStateTable(spark, f"{run_dir or new_run_dir(spark, 'aircraft_state')}/state")
    state.upsert(read_history(spark, folder), segment="from-history")
    messages = read_messages(spark, folder)
    state.upsert(M.decode_messages(messages), segment=batch_segment_name(messages))
    return state.read()


def dashboard_refresh_series(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures at every 30-second refresh while records arrived."""
    decoded = M.decode_messages(read_messages(spark, folder), keep=["timestamp"])
    return refresh_series(decoded.withColumnRenamed("timestamp", "arrived_at"))
