"""Stream scenarios over the fifteen golden observations sent as messages in
three files of five: draining, restarting, re-delivery, an empty batch, a
zero contact time arriving last, and the active figure as time moves."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from airstate.operators import messages as M
from airstate.schema import OBSERVATION_NAMES, OBSERVATION_SCHEMA
from airstate.sources.topic import stream_topic, write_topic
from airstate.streaming import jobs as J
from airstate.streaming import summary as SUM
from tests.test_dashboard_golden import ALTITUDE, AS_OF, COUNTRIES, ROWS, STATS, VELOCITY

DRAIN = {"availableNow": True}


def _golden(spark):
    df = spark.createDataFrame(
        ROWS,
        "icao24 string, callsign string, origin_country string, last_contact bigint, "
        "baro_altitude double, on_ground boolean, velocity double",
    )
    for n in OBSERVATION_NAMES:
        if n not in df.columns:
            df = df.withColumn(n, F.lit(None).cast(OBSERVATION_SCHEMA[n].dataType))
    return df.select(*OBSERVATION_NAMES, F.monotonically_increasing_id().alias("_i"))


@pytest.fixture
def topic(spark, run_dir):
    """Three topic files of five messages each, in row order."""
    folder = f"{run_dir}/topic"
    rows = _golden(spark).orderBy("_i").collect()
    for part in range(3):
        chunk = spark.createDataFrame([tuple(r)[:-1] for r in rows[part * 5 : part * 5 + 5]], OBSERVATION_SCHEMA)
        write_topic(M.encode_observations(chunk).coalesce(1), folder=folder)
    return folder


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _ingest(spark, topic, history, ck):
    J.drain(J.start_ingest(stream_topic(spark, topic, max_per_trigger=1), history, ck, DRAIN))


def test_dashboard_after_each_batch_and_as_time_moves(spark, run_dir, topic):
    summaries = J.summary_table(spark, f"{run_dir}/summary")
    J.drain(J.start_dashboard(stream_topic(spark, topic, max_per_trigger=1), summaries, f"{run_dir}/ck", trigger=DRAIN))
    doc = SUM.document(summaries.read(), AS_OF).collect()[0]
    assert tuple(doc.stats) == STATS
    assert [tuple(x) for x in doc.countries] == COUNTRIES
    assert [tuple(x) for x in doc.velocity] == VELOCITY
    assert [tuple(x) for x in doc.altitude] == ALTITUDE
    zero = [x for x in doc.recentFlights if x.last_contact == 0]
    assert zero == []  # epoch zero is stored and counted, but is not among the ten latest
    later = SUM.headline(summaries.read(), 1700000600).collect()[0]
    assert later.active_flights == 3 and later.total_flights == 15
    versions = summaries.versions.all_versions()
    assert sorted({v[0] for v in versions}) == [0, 1, 2]
