"""Saved response files read as snapshots, in batch and as a stream."""

from __future__ import annotations

import os

from airstate.operators import snapshots as S
from airstate.sources.snapshot_files import read_snapshot_files, stream_snapshot_files
from airstate.streaming import jobs as J

# Invented responses: one with two vectors, one error page.
VECTOR = '["a00001","ALF1    ","Turkey",1,2,3.5,4.5,100,false,200,1,0,null,110,"0123",false,0]'
FILES = {
    "day=1/r1.json": '{"time": 2, "states": [%s, %s]}' % (VECTOR, VECTOR),
    "day=1/r2.json": "<html>503 Service Unavailable</html>",
}


def _write(folder: str) -> None:
    for rel, text in FILES.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)


def test_files_become_snapshots(spark, tmp_path):
    _write(str(tmp_path))
    snaps = read_snapshot_files(spark, str(tmp_path))
    rows = {os.path.basename(r.snapshot_id): r.body for r in snaps.collect()}
    assert rows == {os.path.basename(k): v for k, v in FILES.items()}
    assert S.snapshot_states(snaps).count() == 2


def test_files_stream_into_topic(spark, tmp_path, run_dir):
    inbox = tmp_path / "inbox"
    _write(str(inbox))
    topic = f"{run_dir}/topic"
    stream = stream_snapshot_files(spark, str(inbox / "day=1"))
    J.drain(J.start_snapshot_publish(stream, topic, f"{run_dir}/ck", trigger={"availableNow": True}))
    assert spark.read.parquet(topic).count() == 2
