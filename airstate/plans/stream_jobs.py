"""Streaming jobs over a data folder, run to completion.

Each job reads its table as a file stream from the earliest input, works
off everything present with an ``availableNow`` trigger into a fresh run
folder under the shared checkpoint folder, and returns the maintained
result as a batch DataFrame.  The same ``start_*`` functions run
continuously when given a processing-time trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airstate.operators import dashboard as D
from airstate.operators.aircraft import estimates_from_sketches
from airstate.operators.contact_log import contact_log
from airstate.sources.history_store import HistoryStore
from airstate.sources.tables import HISTORY, MESSAGES, SNAPSHOTS, stream_table, table_path
from airstate.sources.topic import stream_topic
from airstate.sources.workspace import new_run_dir
from airstate.streaming import jobs as J
from airstate.streaming import summary as SUM
from airstate.streaming.versioned import VersionedState

DRAIN = {"availableNow": True}
DOCUMENT_STORE_SCHEMA = StructType([StructField("document", StringType(), True)])


def _messages(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, folder, MESSAGES, max_files)


def stream_ingest(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream the topic into the history table; returns the history."""
    run_dir = run_dir or new_run_dir(spark, "stream_ingest")
    history = HistoryStore(spark, f"{run_dir}/history")
    J.drain(J.start_ingest(_messages(spark, folder), history, f"{run_dir}/checkpoints/ingest", DRAIN))
    return history.read()


def stream_fanout(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream the topic to the history and the console; returns rows per batch."""
    run_dir = run_dir or new_run_dir(spark, "stream_fanout")
    history = HistoryStore(spark, f"{run_dir}/history")
    metrics = HistoryStore(spark, f"{run_dir}/batch_rows", J.BATCH_METRICS_SCHEMA)
    J.drain(J.start_fanout(_messages(spark, folder), history, metrics, f"{run_dir}/checkpoints/fanout", DRAIN))
    return metrics.read()


def stream_document_sink(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream the topic into a store of sparse JSON documents."""
    run_dir = run_dir or new_run_dir(spark, "stream_document_sink")
    documents = HistoryStore(spark, f"{run_dir}/documents", DOCUMENT_STORE_SCHEMA)
    J.drain(J.start_document_sink(_messages(spark, folder), documents, f"{run_dir}/checkpoints/documents", DRAIN))
    return documents.read()


def stream_quarantine(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Records of the topic that the ingest can't store in full, with the fields
    that each loses."""
    run_dir = run_dir or new_run_dir(spark, "stream_quarantine")
    out = f"{run_dir}/quarantine"
    J.drain(J.start_quarantine(_messages(spark, folder), out, f"{run_dir}/checkpoints/quarantine", DRAIN))
    return spark.read.schema("partition int, offset long, value binary, lost_fields array<string>").parquet(out)


def stream_contact_log(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Every aircraft's periods of contact, from the topic stream."""
    run_dir = run_dir or new_run_dir(spark, "stream_contact_log")
    points = J.contact_table(spark, f"{run_dir}/contacts")
    J.drain(J.start_contact_log(_messages(spark, folder), points, f"{run_dir}/checkpoints/contacts", DRAIN))
    return contact_log(points.read())


def stream_frequent_callsigns(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Call signs that flood the topic, with about how many records hold each."""
    run_dir = run_dir or new_run_dir(spark, "stream_frequent_callsigns")
    counts = VersionedState(spark, f"{run_dir}/counts", J.FREQUENT_SCHEMA)
    J.drain(J.start_frequent_callsigns(_messages(spark, folder), counts, f"{run_dir}/checkpoints/counts", DRAIN))
    return J.frequent_callsigns(counts.latest() or counts.empty())


def maintained_summary(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Run the dashboard summary stream over the topic; return the final
    summary."""
    run_dir = run_dir or new_run_dir(spark, "stream_summary")
    summaries = J.summary_table(spark, f"{run_dir}/summary")
    J.drain(J.start_dashboard(_messages(spark, folder), summaries, f"{run_dir}/checkpoints/summary", trigger=DRAIN))
    return summaries.read()


def stream_headline_stats(spark: SparkSession, folder: str, as_of: int | None = None) -> DataFrame:
    """The headline figures maintained over the topic stream."""
    return SUM.headline(maintained_summary(spark, folder), as_of)


def stream_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per country maintained over the topic stream."""
    return SUM.country_counts(maintained_summary(spark, folder))


def stream_top_countries(spark: SparkSession, folder: str, k: int = D.TOP_K) -> DataFrame:
    """The top countries read from the maintained counts."""
    return SUM.top_countries(maintained_summary(spark, folder), k)


def stream_speed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """The speed distribution maintained over the topic stream."""
    return SUM.speed_histogram(maintained_summary(spark, folder))


def stream_altitude_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """The altitude distribution maintained over the topic stream."""
    return SUM.altitude_histogram(maintained_summary(spark, folder))


def stream_recent_observations(spark: SparkSession, folder: str, k: int = D.TOP_K, tz: str = "UTC") -> DataFrame:
    """The latest observations maintained over the topic stream."""
    return SUM.recent(maintained_summary(spark, folder), k, tz)


def stream_active_count(spark: SparkSession, folder: str, as_of_times: list[int] | None = None) -> DataFrame:
    """The active figure at each reading time (default: now), read from the
    per-second contact counts the stream keeps."""
    times = as_of_times or [D.resolve_as_of(None)]
    return SUM.active_at(maintained_summary(spark, folder), times)


def stream_dashboard(
    spark: SparkSession, folder: str, as_of: int | None = None, tz: str = "UTC", run_dir: str | None = None
) -> DataFrame:
    """The store starts as the stored history; the topic streams into it and
    the dashboard summary is maintained every trigger."""
    run_dir = run_dir or new_run_dir(spark, "stream_dashboard")
    history = HistoryStore(spark, f"{run_dir}/history")
    history.attach(table_path(folder, HISTORY), segment="base")
    summaries = J.summary_table(spark, f"{run_dir}/summary")
    query = J.start_dashboard(
        _messages(spark, folder),
        summaries,
        f"{run_dir}/checkpoints/dashboard",
        history=history,
        base=history.read(),
        trigger=DRAIN,
    )
    J.drain(query)
    return SUM.document(summaries.read(), as_of, tz)


def stream_current_state(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The latest observation of every address, upserted from the topic stream."""
    run_dir = run_dir or new_run_dir(spark, "stream_current_state")
    state = J.current_state_table(spark, f"{run_dir}/state")
    J.drain(J.start_current_state(_messages(spark, folder), state, f"{run_dir}/checkpoints/state", DRAIN))
    return state.read()


def stream_approx_distinct_aircraft(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Estimated distinct aircraft per country and overall, from sketches maintained over the topic stream."""
    run_dir = run_dir or new_run_dir(spark, "stream_approx_distinct_aircraft")
    sketches = J.sketch_table(spark, f"{run_dir}/sketches")
    J.drain(J.start_country_sketches(_messages(spark, folder), sketches, f"{run_dir}/checkpoints/sketches", DRAIN))
    return estimates_from_sketches(sketches.latest())


def stream_snapshot_publish(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Publish each newly saved response's first ten vectors, continuously."""
    run_dir = run_dir or new_run_dir(spark, "stream_snapshot_publish")
    topic = f"{run_dir}/topic"
    snapshots = stream_table(spark, folder, SNAPSHOTS)
    J.drain(J.start_snapshot_publish(snapshots, topic, f"{run_dir}/checkpoints/publish", trigger=DRAIN))
    return spark.read.parquet(topic).select("snapshot_id", "pos", F.col("value").cast("string").alias("value"))


def stream_snapshot_states(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Typed vectors of every response, unnested continuously as responses arrive."""
    run_dir = run_dir or new_run_dir(spark, "stream_snapshot_states")
    out = f"{run_dir}/states"
    stream = stream_table(spark, folder, SNAPSHOTS)
    J.drain(J.start_snapshot_states(stream, out, f"{run_dir}/checkpoints/states", trigger=DRAIN))
    return spark.read.parquet(out)


def stream_snapshot_to_dashboard(
    spark: SparkSession, folder: str, as_of: int | None = None, tz: str = "UTC", run_dir: str | None = None
) -> DataFrame:
    """Publish new responses to the topic folder, ingest the topic into the
    store and maintain the dashboard; each stage has its own checkpoint."""
    run_dir = run_dir or new_run_dir(spark, "stream_snapshot_to_dashboard")
    topic = f"{run_dir}/topic"
    J.drain(
        J.start_snapshot_publish(stream_table(spark, folder, SNAPSHOTS), topic, f"{run_dir}/checkpoints/publish", trigger=DRAIN)
    )
    history = HistoryStore(spark, f"{run_dir}/history")
    summaries = J.summary_table(spark, f"{run_dir}/summary")
    J.drain(
        J.start_dashboard(
            stream_topic(spark, topic), summaries, f"{run_dir}/checkpoints/dashboard", history=history, trigger=DRAIN
        )
    )
    return SUM.document(summaries.read(), as_of, tz)
