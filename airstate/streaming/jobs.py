"""Streaming jobs: ingest, fan-out, document sink, maintained dashboard,
maintained aircraft state and the snapshot publisher.

Every ``start_*`` function returns a running ``StreamingQuery``; pass
``trigger={"availableNow": True}`` to work off what is there and stop, or a
processing-time interval to run continuously.  Checkpoints must live in a
shared, durable folder."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from airstate.functions.text import strip_whitespace
from airstate.operators import aircraft as A
from airstate.operators import messages as M
from airstate.operators import snapshots as S
from airstate.operators.contact_log import POINT_SCHEMA, contact_points, merge_points
from airstate.sources.history_store import HistoryStore
from airstate.sources.state_table import LatestStateTable
from airstate.sources.workspace import cut_lineage
from airstate.streaming import summary as SUM
from airstate.streaming.versioned import INITIAL, VersionedState

INGEST_TRIGGER = {"processingTime": "10 seconds"}
DASHBOARD_TRIGGER = {"processingTime": "30 seconds"}
PUBLISH_TRIGGER = {"processingTime": "20 seconds"}

BATCH_METRICS_SCHEMA = StructType(
    [StructField("batch_id", LongType(), False), StructField("rows", LongType(), False)]
)


def batch_segment(batch_id: int) -> str:
    """Segment name of a micro-batch.  Batch ids restart with a new
    checkpoint, so a table written this way belongs to one checkpoint."""
    return f"batch-{batch_id:012d}"


def segment_batch(segment: str) -> int | None:
    """The batch id a segment name carries ('batch-N' or 'fold-N-...')."""
    for prefix in ("batch-", "fold-"):
        if segment.startswith(prefix):
            return int(segment[len(prefix) :].split("-")[0])
    return None


COMPACT_EVERY = 50  # micro-batches between rewrites of small per-batch segments
CONTACTS_VERSION = "contacts_version"  # summary row kind naming the contact table version


def compact_settled(store: HistoryStore, batch_id: int, every: int | None) -> None:
    """Every ``every`` batches, rewrite the per-batch segments of earlier
    batches into one, and every ``every``-th time the rewritten ones too, so
    readers list few folders however long a stream runs."""
    if every and batch_id > 0 and batch_id % every == 0:
        merged = ("batch-", "compact-") if batch_id % every**2 == 0 else "batch-"
        small = [s for s in settled_segments(store, batch_id) if s.startswith(merged)]
        if len(small) > 1:
            store.compact(segments=small)


def settled_segments(store: HistoryStore, batch_id: int) -> list[str]:
    """Segments of batches before ``batch_id`` (and untagged ones such as a
    base).  Those batches are committed in the checkpoint and can no longer be
    replayed, so their segments may be merged."""
    return [s for s in store.segments() if (segment_batch(s) is None or segment_batch(s) < batch_id)]


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict) -> StreamingQuery:
    return stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raise what it raised."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- ingest ----------------------------------------------------------------


def start_ingest(
    messages: DataFrame,
    history: HistoryStore,
    checkpoint: str,
    trigger: dict = INGEST_TRIGGER,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Decode the topic stream and append every record to the history.

    Each non-empty micro-batch becomes one segment named by its batch id;
    a batch replayed after a failure overwrites its own segment, so no record
    is stored twice and none is skipped.  Every ``compact_every`` batches the
    small segments of earlier batches are rewritten into one."""

    def store(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        history.append(batch, segment=batch_segment(batch_id))
        compact_settled(history, batch_id, compact_every)

    return _start(M.decode_messages(messages), store, checkpoint, trigger)


def start_fanout(
    messages: DataFrame,
    history: HistoryStore,
    metrics: HistoryStore,
    checkpoint: str,
    trigger: dict = INGEST_TRIGGER,
    console_rows: int = 20,
    extra_sinks: list | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """One read of each micro-batch feeds every sink: the history table, the
    console (values untruncated) and any ``extra_sinks`` (functions of
    ``(batch, batch_id)``).  The rows stored per batch are kept in
    ``metrics`` as (batch_id, rows) and reported as the observed metric
    ``batch_rows`` in each progress update of the query."""
    spark = messages.sparkSession
    decoded = M.decode_messages(messages).observe("batch_rows", F.count(F.lit(1)).alias("rows"))

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = batch.count()
            if rows == 0:
                return
            history.append(batch, segment=batch_segment(batch_id))
            batch.show(console_rows, truncate=False)
            for sink in extra_sinks or []:
                sink(batch, batch_id)
            metrics.append(
                spark.createDataFrame([(int(batch_id), int(rows))], BATCH_METRICS_SCHEMA),
                segment=batch_segment(batch_id),
            )
            compact_settled(history, batch_id, compact_every)
            compact_settled(metrics, batch_id, compact_every)
        finally:
            batch.unpersist()

    return _start(decoded, fan_out, checkpoint, trigger)


def start_document_sink(
    messages: DataFrame,
    documents: HistoryStore,
    checkpoint: str,
    trigger: dict = INGEST_TRIGGER,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Store each decoded record as its sparse JSON document; a replayed
    batch replaces its own segment."""

    def store(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        documents.append(batch, segment=batch_segment(batch_id))
        compact_settled(documents, batch_id, compact_every)

    return _start(M.message_documents(messages), store, checkpoint, trigger)


def start_quarantine(messages: DataFrame, folder: str, checkpoint: str, trigger: dict = INGEST_TRIGGER) -> StreamingQuery:
    """Set aside the records that the ingest can't store in full, in a Parquet
    folder written by the exactly-once file sink."""
    damaged = M.damaged_messages(messages)
    return (
        damaged.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


# --- maintained results ----------------------------------------------------


class DashboardState:
    """The maintained dashboard summary of a stream.

    Group counts and the latest list are small and bounded by their key
    domains: each micro-batch writes a new version of them.  Per-second
    contact counts grow with the time span kept, so they are never rewritten:
    each batch appends its own counts as a segment named by its batch id (a
    replay replaces it).  Every summary version records the version of the
    contact table it was built with, and readers read exactly that one, so a
    reader never mixes batches even while later batches commit or fold."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedState(spark, f"{root}/summary", SUM.SUMMARY_SCHEMA)
        self.contacts = HistoryStore(spark, f"{root}/contacts", SUM.SUMMARY_SCHEMA)

    def started(self) -> bool:
        return self.versions.latest() is not None

    def commit(self, batch_id: int, observations: DataFrame, segment: str, fold_every: int = COMPACT_EVERY) -> None:
        own = SUM.summarize(observations)
        self.contacts.append(own.where(F.col("kind") == "contact"), segment=segment)
        marker = SUM.marker(self.spark, CONTACTS_VERSION, self.contacts.current_version())
        previous = self.versions.before(batch_id)
        rest = own.where(F.col("kind") != "contact")
        merged = rest if previous is None else SUM.merge(previous.unionByName(rest))
        self.versions.commit(batch_id, merged.unionByName(marker))
        if fold_every and batch_id > 0 and batch_id % fold_every == 0:
            self.fold_contacts(batch_id)

    def fold_contacts(self, batch_id: int) -> None:
        """Sum the per-second counts of every batch before ``batch_id`` into
        one segment, so readers merge few segments however long the stream
        runs."""
        settled = settled_segments(self.contacts, batch_id)
        if len(settled) < 2:
            return
        rows = SUM.merge(self.contacts.read_segments(settled)).where(F.col("kind") == "contact")
        self.contacts.rewrite(settled, rows, f"fold-{batch_id - 1:012d}-{uuid.uuid4().hex[:12]}")

    def read(self) -> DataFrame:
        """The summary as of the newest committed batch."""
        summary = self.versions.latest()
        if summary is None:
            return self.versions.empty()
        recorded = summary.where(F.col("kind") == CONTACTS_VERSION).select("n").first()
        own = summary.where(F.col("kind") != CONTACTS_VERSION)
        if recorded is None or recorded.n is None:
            return own
        return own.unionByName(self.contacts.read_version(int(recorded.n)))


def start_dashboard(
    messages: DataFrame,
    state: DashboardState,
    checkpoint: str,
    history: HistoryStore | None = None,
    base: DataFrame | None = None,
    trigger: dict = DASHBOARD_TRIGGER,
    fold_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Maintain the dashboard summary (and, with ``history``, append the
    decoded records) every micro-batch.

    ``base`` holds the observations stored before the stream starts; its
    summary is committed once as the initial version.  Version N is built
    from the version before batch N plus batch N's own summary, so a replayed
    batch leaves the result unchanged."""
    if base is not None and not state.started():
        state.commit(INITIAL, base, segment="base")

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # The history and the summary are separate tables: their writes
            # run as concurrent jobs on the one persisted batch.
            with ThreadPoolExecutor(max_workers=1) as pool:
                stored = None
                if history is not None and not batch.isEmpty():
                    stored = pool.submit(history.append, batch, batch_segment(batch_id))
                state.commit(batch_id, batch, segment=batch_segment(batch_id), fold_every=fold_every)
                if stored is not None:
                    stored.result()
        finally:
            batch.unpersist()

    return _start(M.decode_messages(messages), update, checkpoint, trigger)


def start_current_state(
    messages: DataFrame,
    state: LatestStateTable,
    checkpoint: str,
    trigger: dict = INGEST_TRIGGER,
    fold_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Maintain the latest observation of every address by upserting each
    micro-batch into the state table.  The fold keeps the first row by the
    latest-observation order, so late records never replace later ones, the
    result does not depend on arrival order, and replays change nothing."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        state.upsert(batch, segment=batch_segment(batch_id))
        if fold_every and batch_id > 0 and batch_id % fold_every == 0:
            state.fold(segment=f"fold-{batch_id:012d}")

    return _start(M.decode_messages(messages), upsert, checkpoint, trigger)


def contact_table(spark: SparkSession, root: str) -> HistoryStore:
    return HistoryStore(spark, root, StructType.fromDDL(POINT_SCHEMA))


def start_contact_log(
    messages: DataFrame, points: HistoryStore, checkpoint: str, trigger: dict = INGEST_TRIGGER, fold_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Add each micro-batch's contact points to the table that the contact log is
    read from.  A batch costs what it holds, however long the log is."""

    def add(batch: DataFrame, batch_id: int) -> None:
        points.append(contact_points(batch), segment=batch_segment(batch_id))
        settled = settled_segments(points, batch_id) if fold_every and batch_id % fold_every == 0 else []
        if len(settled) > 1:
            points.rewrite(settled, merge_points(points.read_segments(settled)), f"fold-{batch_id - 1:012d}-{uuid.uuid4().hex[:12]}")

    return _start(M.decode_messages(messages), add, checkpoint, trigger)


SKETCH_SCHEMA = StructType(
    [StructField("origin_country", StringType(), True), StructField("sketch", BinaryType(), True)]
)


def start_country_sketches(
    messages: DataFrame, sketches: VersionedState, checkpoint: str, trigger: dict = DASHBOARD_TRIGGER
) -> StreamingQuery:
    """Maintain one HyperLogLog sketch of aircraft addresses per country.
    Version N unions batch N's sketches into the version before it, so the
    estimates equal those over all records so far, and a replayed batch
    rebuilds the same version."""

    def update(batch: DataFrame, batch_id: int) -> None:
        own = A.country_sketches(batch)
        previous = sketches.before(batch_id)
        merged = own if previous is None else A.merge_sketches(previous.unionByName(own))
        sketches.commit(batch_id, merged)

    return _start(M.decode_messages(messages), update, checkpoint, trigger)


FREQUENT_SCHEMA = StructType([StructField("callsign", StringType(), True), StructField("n", LongType(), True)])
#: A call sign is frequent if more than one in so many records hold it.
FREQUENT_ONE_IN = 10_000
#: Counters kept for call signs.
COUNTERS = 4 * FREQUENT_ONE_IN


def start_frequent_callsigns(
    messages: DataFrame, counts: VersionedState, checkpoint: str, trigger: dict = DASHBOARD_TRIGGER, counters: int = COUNTERS
) -> StreamingQuery:
    """Maintain at most ``counters`` counts of call signs, whatever their number
    (Misra and Gries).

    If a batch brings more, the largest count that doesn't fit is taken off all
    counts, and those that reach zero go.  So a count is too low by n / counters
    at most, with n records so far, which the row without a call sign counts."""

    def update(batch: DataFrame, batch_id: int) -> None:
        callsign = strip_whitespace(F.col("callsign"))
        own = batch.select(callsign.alias("callsign")).where(F.length("callsign") > 0)
        own = own.groupBy("callsign").agg(F.count("*").alias("n"))
        own = cut_lineage(own)
        merged = own.unionByName(own.agg(F.lit(None).cast("string").alias("callsign"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")))
        previous = counts.before(batch_id)
        if previous is not None:
            merged = cut_lineage(previous.unionByName(merged).groupBy("callsign").agg(F.sum("n").alias("n")))
        named = F.col("callsign").isNotNull()
        over = merged.where(named).orderBy(F.desc("n")).offset(counters).limit(1).select("n").first()
        if over is not None:
            merged = merged.withColumn("n", F.col("n") - F.when(named, over.n).otherwise(0)).where(~named | (F.col("n") > 0))
        counts.commit(batch_id, merged)

    return _start(M.decode_messages(messages), update, checkpoint, trigger)


def frequent_callsigns(counts: DataFrame, one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """(callsign, records) of the frequent call signs.  A count may be too low by
    a quarter of the limit, so it need reach three quarters of it only."""
    total = counts.where("callsign is null").select(F.col("n").alias("total"))
    return (
        counts.where("callsign is not null")
        .join(F.broadcast(total))
        .where(F.col("n") * 4 * one_in >= 3 * F.col("total"))
        .select("callsign", F.col("n").alias("records"))
    )


def sketch_table(spark: SparkSession, root: str) -> VersionedState:
    return VersionedState(spark, root, SKETCH_SCHEMA)


def current_state_table(spark: SparkSession, root: str) -> LatestStateTable:
    return LatestStateTable(spark, root)


def summary_table(spark: SparkSession, root: str) -> DashboardState:
    return DashboardState(spark, root)


# --- snapshot publisher ----------------------------------------------------


def start_snapshot_publish(
    snapshots: DataFrame,
    topic_folder: str | None,
    checkpoint: str,
    limit: int | None = S.PUBLISH_LIMIT,
    trigger: dict = PUBLISH_TRIGGER,
    kafka_servers: str | None = None,
    topic: str = "flight-data",
) -> StreamingQuery:
    """Publish the vectors of each newly saved response as topic messages.

    With ``kafka_servers`` each vector becomes one unkeyed record on the
    broker's topic.  Otherwise the messages go to ``topic_folder``, written by
    Spark's file sink, whose commit log makes each response published exactly
    once across restarts; a stream reading the folder follows that log, so it
    never sees a file twice.  In the folder snapshot_id and pos travel with
    each record, and a hash of the two stands in for the offset a broker would
    assign."""
    published = S.snapshot_publish(snapshots, limit)
    if kafka_servers:
        return (
            published.select(F.col("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
    records = published.select(
        "snapshot_id",
        "pos",
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.xxhash64("snapshot_id", "pos").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
    return (
        records.writeStream.format("parquet")
        .option("path", topic_folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_snapshot_states(
    snapshots: DataFrame,
    folder: str,
    checkpoint: str,
    limit: int | None = None,
    on_bad: str = "stop",
    trigger: dict = PUBLISH_TRIGGER,
) -> StreamingQuery:
    """Unnest each newly saved response into typed state-vector rows, as it
    arrives, into a Parquet folder written by the exactly-once file sink."""
    states = S.snapshot_states(snapshots, limit, on_bad)
    return (
        states.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_console(messages: DataFrame, checkpoint: str, trigger: dict = INGEST_TRIGGER, rows: int = 20) -> StreamingQuery:
    """Show each decoded micro-batch on the console with values untruncated,
    for watching a topic by eye."""
    return (
        M.decode_messages(messages)
        .writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", str(rows))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
