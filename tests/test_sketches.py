"""Percentiles and frequent call signs stay within their stated errors."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F
from airstate.sources.topic import stream_topic, write_topic
from airstate.streaming import jobs as J
from airstate.streaming.versioned import VersionedState


def test_frequent_callsigns_with_few_counters(spark, run_dir):
    """Far more call signs than counters, in several batches."""
    rng = random.Random(9)
    seen: Counter[str] = Counter()
    for _ in range(4):
        callsigns = rng.choices(["AAA1", " BBB2 ", "CCC3", "", None, "rare"], [200, 60, 12, 20, 20, 2], k=900)
        callsigns += [f"X{rng.randrange(10**9)}" for _ in range(600)]
        seen.update(c.strip() for c in callsigns if c and c.strip())
        rows = spark.createDataFrame([(c,) for c in callsigns], "callsign string")
        write_topic(rows.select(F.to_json(F.struct("callsign")).alias("value")).coalesce(1), folder=f"{run_dir}/topic")
    counts = VersionedState(spark, f"{run_dir}/counts", J.FREQUENT_SCHEMA)
    one_in, counters = 100, 400
    for _ in range(2):  # the second run finds nothing new
        messages = stream_topic(spark, f"{run_dir}/topic", max_per_trigger=1)
        J.drain(J.start_frequent_callsigns(messages, counts, f"{run_dir}/ck", {"availableNow": True}, counters))
    state, total = counts.latest(), sum(seen.values())
    assert state.count() <= counters + 1
    got = {r.callsign: r.records for r in J.frequent_callsigns(state, one_in).collect()}
    assert {c for c, n in seen.items() if n > total / one_in} <= set(got)
    assert all(seen[c] >= total / one_in / 2 and abs(seen[c] - n) <= total / one_in / 2 for c, n in got.items())


def test_quarantine_keeps_each_damaged_record_once(spark, run_dir):
    for part in range(2):
        rows = spark.createDataFrame([("{",), (f'{{"icao24":{part}}}',)], "value string").coalesce(1)
        write_topic(rows, folder=f"{run_dir}/topic")
        messages = stream_topic(spark, f"{run_dir}/topic", max_per_trigger=1)
        J.drain(J.start_quarantine(messages, f"{run_dir}/out", f"{run_dir}/ck", {"availableNow": True}))
    found = spark.read.parquet(f"{run_dir}/out").collect()
    assert sorted((bytes(r.value), r.lost_fields and len(r.lost_fields)) for r in found) == [
        (b"{", None), (b"{", None), (b'{"icao24":0}', 15), (b'{"icao24":1}', 15)
    ]
