"""Streams over tables of several files, topic offsets, and strict JSON."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from airstate.functions.codec import decode_observation, parse_states
from airstate.sources.snapshot_files import read_snapshot_files, stream_snapshot_files
from airstate.sources.tables import MESSAGES, SNAPSHOTS, read_table, stream_table
from airstate.sources.topic import read_topic, write_topic


def drained(stream, name):
    query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    return stream.sparkSession.table(name)


def test_streams_read_every_file_of_a_table(spark, data_root, run_dir):
    for name in (MESSAGES, SNAPSHOTS):
        whole = read_table(spark, f"{data_root}/odd", name)
        whole.repartition(3).write.parquet(f"{run_dir}/{name}.parquet")
        for folder in (run_dir, f"{data_root}/odd"):
            assert drained(stream_table(spark, folder, name), f"seen_{name}").count() == whole.count()


def test_snapshot_stream_reads_sub_folders(spark, run_dir):
    for sub in ("a", "a/b"):
        spark.createDataFrame([("{}",)], "value string").coalesce(1).write.mode("append").text(f"{run_dir}/saved/{sub}")
    glob = "part-*.txt"
    assert read_snapshot_files(spark, f"{run_dir}/saved", glob).count() == 2
    assert drained(stream_snapshot_files(spark, f"{run_dir}/saved", glob), "seen_files").count() == 2


def test_topic_folder_gives_each_record_its_own_offset(spark, run_dir):
    for _ in range(2):
        write_topic(spark.range(50).select(F.col("id").cast("string").alias("value")), folder=f"{run_dir}/topic")
    records = read_topic(spark, f"{run_dir}/topic")
    assert records.count() == records.select("partition", "offset").distinct().count() == 100


def test_only_one_json_object_decodes(spark):
    good = json.dumps({"icao24": "abc", "squawk": 1200, "callsign": True, "origin_country": {"a": 1}, "velocity": 1.5})
    rows = spark.createDataFrame([(good,), (good + "junk",), (good + "," + good,), ("",), ("[]",)], "text string")
    got = rows.select(decode_observation(F.col("text")).alias("o")).select("o.icao24", "o.squawk", "o.callsign", "o.origin_country", "o.velocity")
    assert [tuple(r) for r in got.collect()] == [("abc", "1200", None, None, 1.5)] + [(None,) * 5] * 4
    bodies = spark.createDataFrame([('{"states": [[1]]}',), ('{"states": [[1]]} x',)], "body string")
    assert [r.n for r in bodies.select(F.size(parse_states(F.col("body"))).alias("n")).collect()] in ([1, -1], [1, None])
