"""Streaming jobs equal their batch counterparts for any split into
micro-batches, and restarts or replays neither lose nor double records."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airstate.operators import aircraft as A
from airstate.operators import dashboard as D
from airstate.operators import messages as M
from airstate.operators import snapshots as S
from airstate.sources.tables import SNAPSHOTS, read_history, read_messages, read_snapshots, stream_table
from airstate.sources.topic import stream_topic
from airstate.streaming import jobs as J
from airstate.streaming import summary as SUM
from tests.helpers import assert_same_rows, rows_of

DRAIN = {"availableNow": True}
AS_OF = 1710028800


def _topic(spark, data_root, run_dir, parts=3):
    """The odd topic records written as ``parts`` files, one per slice of
    the unique (partition, offset) key, so a file stream sees several batches."""
    messages = read_messages(spark, f"{data_root}/odd")
    topic = f"{run_dir}/topic"
    for i in range(parts):
        messages.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(parts)) == i).coalesce(1).write.mode(
            "append"
        ).parquet(topic)
    return messages, topic


def _third(messages, i):
    return messages.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(3)) == i)


def test_current_state_stream_equals_batch(spark, data_root, run_dir):
    messages, topic = _topic(spark, data_root, run_dir)
    state = J.current_state_table(spark, f"{run_dir}/state")
    query = J.start_current_state(stream_topic(spark, topic, max_per_trigger=1), state, f"{run_dir}/ck", DRAIN, fold_every=2)
    J.drain(query)
    assert state.segment_count() == 1
    assert_same_rows(state.read().collect(), A.latest_per_aircraft(M.decode_messages(messages)).collect())


@pytest.mark.parametrize("limit", [10, None])
def test_snapshot_publish_stream_equals_batch(spark, data_root, run_dir, limit):
    topic = f"{run_dir}/topic"
    stream = stream_table(spark, f"{data_root}/odd", SNAPSHOTS)
    J.drain(J.start_snapshot_publish(stream, topic, f"{run_dir}/ck", limit=limit, trigger=DRAIN))
    got = spark.read.parquet(topic).select("snapshot_id", "pos", F.col("value").cast("string"))
    expected = S.snapshot_publish(read_snapshots(spark, f"{data_root}/odd"), limit)
    assert_same_rows(got.collect(), expected.collect())


def test_console_view_runs(spark, data_root, run_dir):
    _, topic = _topic(spark, data_root, run_dir, parts=1)
    query = J.start_console(stream_topic(spark, topic), f"{run_dir}/ck", DRAIN, rows=2)
    J.drain(query)
    assert query.lastProgress["numInputRows"] > 0


def test_snapshot_states_stream_equals_batch(spark, data_root, run_dir):
    out = f"{run_dir}/states"
    stream = stream_table(spark, f"{data_root}/odd", SNAPSHOTS)
    J.drain(J.start_snapshot_states(stream, out, f"{run_dir}/ck", trigger=DRAIN))
    expected = S.snapshot_states(read_snapshots(spark, f"{data_root}/odd"), None)
    assert_same_rows(spark.read.parquet(out).collect(), expected.collect())


def test_country_sketch_stream_equals_batch_estimates(spark, data_root, run_dir):
    messages, topic = _topic(spark, data_root, run_dir)
    sketches = J.sketch_table(spark, f"{run_dir}/sketches")
    J.drain(J.start_country_sketches(stream_topic(spark, topic, max_per_trigger=1), sketches, f"{run_dir}/ck", DRAIN))
    got = A.estimates_from_sketches(sketches.latest()).collect()
    expected = A.approx_distinct_aircraft(M.decode_messages(messages)).collect()
    assert_same_rows(got, expected)


def test_replayed_batch_leaves_summaries_unchanged(spark, data_root, run_dir):
    messages, topic = _topic(spark, data_root, run_dir)
    ck = f"{run_dir}/ck"
    summaries = J.summary_table(spark, f"{run_dir}/summary")
    J.drain(J.start_dashboard(stream_topic(spark, topic, max_per_trigger=1), summaries, ck, trigger=DRAIN))
    before = SUM.document(summaries.read(), AS_OF).collect()
    last = _withdraw_last_commit(ck)
    replayed = J.start_dashboard(stream_topic(spark, topic, max_per_trigger=1), summaries, ck, trigger=DRAIN)
    J.drain(replayed)
    assert replayed.lastProgress is not None and replayed.lastProgress["batchId"] == last
    assert rows_of(SUM.document(summaries.read(), AS_OF).collect()) == rows_of(before)
    assert_same_rows(SUM.document(summaries.read(), AS_OF).collect(), D.dashboard_document(M.decode_messages(messages), AS_OF).collect())


def _withdraw_last_commit(ck: str) -> int:
    commits = os.path.join(ck.removeprefix("file:"), "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))  # made by this test: batch must be replayed
    return int(last)


def test_replays_leave_state_and_sketches_unchanged(spark, data_root, run_dir):
    messages, topic = _topic(spark, data_root, run_dir)
    decoded = M.decode_messages(messages)
    state = J.current_state_table(spark, f"{run_dir}/state")
    sketches = J.sketch_table(spark, f"{run_dir}/sketches")
    runs = [
        (lambda: J.start_current_state(stream_topic(spark, topic, max_per_trigger=1), state, f"{run_dir}/ck1", DRAIN), f"{run_dir}/ck1"),
        (lambda: J.start_country_sketches(stream_topic(spark, topic, max_per_trigger=1), sketches, f"{run_dir}/ck2", DRAIN), f"{run_dir}/ck2"),
    ]
    for start, ck in runs:
        J.drain(start())
        _withdraw_last_commit(ck)
        J.drain(start())
    assert_same_rows(state.read().collect(), A.latest_per_aircraft(decoded).collect())
    assert_same_rows(A.estimates_from_sketches(sketches.latest()).collect(), A.approx_distinct_aircraft(decoded).collect())


def test_summary_version_reads_its_own_contact_counts(spark, data_root, run_dir):
    history = read_history(spark, f"{data_root}/odd")
    parts = [history.where(F.pmod(F.xxhash64(*history.columns), F.lit(3)) == i) for i in range(3)]
    state = J.summary_table(spark, f"{run_dir}/summary")
    state.commit(0, parts[0], J.batch_segment(0), fold_every=2)
    state.commit(1, parts[1], J.batch_segment(1), fold_every=2)
    as_of_one = state.versions.latest()
    state.commit(2, parts[2], J.batch_segment(2), fold_every=2)  # folds batches 0 and 1
    recorded = as_of_one.where(F.col("kind") == J.CONTACTS_VERSION).first().n
    counted = state.contacts.read_version(recorded).agg(F.sum("n")).first()[0]
    assert counted == parts[0].unionByName(parts[1]).where(F.col("last_contact").isNotNull()).count()
    total = state.read().where(F.col("kind") == "contact").agg(F.sum("n")).first()[0]
    assert total == history.where(F.col("last_contact").isNotNull()).count()
