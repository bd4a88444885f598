"""Headline figures at every 30-second refresh against a brute force."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from airstate.operators import messages as M
from airstate.operators.refresh import refresh_series, running_totals
from airstate.sources.tables import read_messages


def test_refresh_series_matches_brute_force(spark, data_root):
    messages = read_messages(spark, f"{data_root}/sf0.001")
    decoded = M.decode_messages(messages, keep=["timestamp"]).withColumnRenamed("timestamp", "arrived_at")
    micros = F.unix_micros("arrived_at").alias("us")
    records = [(r.us, r.last_contact, r.on_ground) for r in decoded.select(micros, "last_contact", "on_ground").collect()]
    got = refresh_series(decoded).orderBy("refreshed_at").collect()
    step = 30_000_000
    first = -(-min(u for u, _, _ in records) // step) * step
    last = -(-max(u for u, _, _ in records) // step) * step
    instants = list(range(first, last + 1, step))
    assert len(got) == len(instants)
    arrivals = sorted(u for u, _, _ in records)
    for row, r_us in zip(got, instants):
        r = r_us // 1_000_000
        seen = [(lc, g) for u, lc, g in records if u <= r_us]
        assert row.total_flights == bisect.bisect_right(arrivals, r_us)
        assert row.total_flights == len(seen)
        assert row.active_flights == sum(1 for lc, _ in seen if lc is not None and lc >= r - 300)
        assert row.airborne_flights == sum(1 for _, g in seen if g is False)
        assert row.grounded_flights == sum(1 for _, g in seen if g is True)


def test_running_totals_cross_blocks(spark):
    df = spark.createDataFrame([(i, 1) for i in range(0, 1000, 7)], "k long, v long")
    got = [r.v for r in running_totals(df, "k", ["v"], block=50).orderBy("k").collect()]
    assert got == list(range(1, len(got) + 1))


def test_refresh_series_on_no_records(spark, data_root):
    messages = read_messages(spark, f"{data_root}/sf0.001").limit(0)
    decoded = M.decode_messages(messages, keep=["timestamp"]).withColumnRenamed("timestamp", "arrived_at")
    assert refresh_series(decoded).collect() == []
