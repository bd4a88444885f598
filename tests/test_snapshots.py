"""Unnesting, publishing, preview, sizes and loss report of saved responses."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from airstate.operators import snapshots as S
from airstate.sources.tables import read_snapshots
from tests.brute import parse, plain, same_json_value, snapshot_rows, states_of, typed_state_row
from tests.helpers import assert_same_rows

# An invented state vector with every field filled.
R = '["a00001","ALF1    ","Turkey",1700000298,1700000300,28.75,41.25,9500.5,false,230,90.5,-1.5,[7,8],9610.0,"0123",false,0]'
CASES = {
    "normal": ('{"time":1700000300,"states":[%s,%s]}' % (R, R), 2),
    "over": ('{"states":[%s]}' % ",".join([R] * 12), 10),
    "empty": ('{"states":[]}', 0),
    "absent": ('{"time":1}', 0),
    "null": ('{"states":null}', 0),
    "notjson": ("oops", 0),
    "followed": ('{"states":[%s]}] more' % R, 0),
    "list_end": ('{"states":[%s]}]' % R, 0),
    "short": ('{"states":[%s,["a00002"],%s]}' % (R, R), 1),
    "nullrow": ('{"states":[%s,null,%s]}' % (R, R), 1),
    "scalar": ('{"states":[%s,5,%s]}' % (R, R), 1),
    "extra": ('{"states":[%s]}' % R.replace(",0]", ",0,99]"), 1),
}


@pytest.fixture
def cases(spark):
    rows = [(k, body) for k, (body, _) in CASES.items()]
    return spark.createDataFrame(rows, "snapshot_id string, body string").withColumn("fetched_at", F.current_timestamp())


def test_published_counts_per_case(cases):
    counts = {r.snapshot_id: r["count"] for r in S.snapshot_publish(cases).groupBy("snapshot_id").count().collect()}
    assert {k: counts.get(k, 0) for k in CASES} == {k: n for k, (_, n) in CASES.items()}


def test_typed_row_and_extra_value(cases):
    rows = S.snapshot_states(cases).where("snapshot_id = 'extra'").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.icao24, r.callsign, r.velocity, r.sensors, r.squawk, r.position_source) == ("a00001", "ALF1    ", 230.0, [7, 8], "0123", 0)


def test_strict_typing(spark):
    body = '{"states":[["x",1,2,"3",1.5,"2.5",NaN,1,"true",null,2,3,null,4,1000,true,0]]}'
    frame = spark.createDataFrame([("t", body)], "snapshot_id string, body string")
    r = S.snapshot_states(frame).collect()[0]
    assert (r.callsign, r.origin_country, r.time_position, r.last_contact, r.longitude) == ("1", "2", None, None, None)
    assert r.latitude != r.latitude and r.baro_altitude == 1.0 and r.on_ground is None and r.squawk == "1000"


def _preview_vector(callsign_json: str) -> str:
    return '["id",%s,"C",1,2,3,4,5,false,7]' % callsign_json


def test_preview_cleans_callsigns(spark):
    body = '{"states":[%s]}' % ",".join(_preview_vector(cs) for cs in ["null", '""', '"        "', '"\\tALF1 "', '"a b"'])
    frame = spark.createDataFrame([("p", body)], "snapshot_id string, body string")
    got = [r.callsign for r in S.snapshot_preview(frame).orderBy("pos").collect()]
    assert got == ["YOK", "YOK", "", "ALF1", "a b"]


def test_sizes_and_loss_report(cases):
    sizes = {r.snapshot_id: r.n_states for r in S.snapshot_sizes(cases).collect()}
    assert sizes == {"normal": 2, "over": 12, "empty": 0, "short": 3, "nullrow": 3, "scalar": 3, "extra": 1}
    report = {r.snapshot_id: (r.n_states, r.first_bad_pos, r.n_published) for r in S.snapshot_loss_report(cases).collect()}
    assert report["over"] == (12, None, 10)
    assert report["short"] == (3, 1, 1)
    assert report["notjson"] == (None, None, 0)
    assert report["empty"] == (0, None, 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("limit,on_bad", [(10, "stop"), (None, "stop"), (None, "skip")])
def test_states_match_brute_force(spark, data_root, scale, limit, on_bad):
    snapshots = read_snapshots(spark, f"{data_root}/{scale}")
    expected = []
    for r in snapshots.select("snapshot_id", "body").collect():
        for sid, pos, e in snapshot_rows(r.snapshot_id, r.body, limit, on_bad):
            expected.append(typed_state_row(sid, pos, e))
    actual = S.snapshot_states(snapshots, limit, on_bad).collect()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_matches_elements(spark, data_root, scale):
    from airstate.schema import VECTOR_NAMES

    snapshots = read_snapshots(spark, f"{data_root}/{scale}")
    bodies = {r.snapshot_id: r.body for r in snapshots.collect()}
    published = S.snapshot_publish(snapshots, None).collect()
    expected_count = sum(len(snapshot_rows(s, b, None)) for s, b in bodies.items())
    assert len(published) == expected_count
    for row in published:
        element = states_of(bodies[row.snapshot_id])[row.pos]
        expected = {n: plain(element[i]) for i, n in enumerate(VECTOR_NAMES)}
        assert same_json_value(json.loads(row.value), expected)


def test_sizes_match_brute_force(spark, data_root):
    snapshots = read_snapshots(spark, f"{data_root}/odd")
    expected = []
    for r in snapshots.collect():
        states = states_of(r.body)
        if states is not None:
            expected.append((r.snapshot_id, len(states)))
    assert_same_rows(S.snapshot_sizes(snapshots).collect(), expected)
    assert parse("[1]") is not None


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_preview_matches_brute_force(spark, data_root, scale):
    from tests.brute import type_vector_element

    snapshots = read_snapshots(spark, f"{data_root}/{scale}")
    expected = []
    for r in snapshots.select("snapshot_id", "body").collect():
        for sid, pos, e in snapshot_rows(r.snapshot_id, r.body, limit=5, width=10):
            callsign = type_vector_element(e[1], "string")
            cleaned = "YOK" if not callsign else callsign.strip()
            doubles = [type_vector_element(e[i], "double") for i in (6, 5, 7, 9)]
            expected.append((sid, pos, cleaned, type_vector_element(e[2], "string"), *doubles))
    assert_same_rows(S.snapshot_preview(snapshots).collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_loss_report_matches_brute_force(spark, data_root, scale):
    snapshots = read_snapshots(spark, f"{data_root}/{scale}")
    expected = []
    for r in snapshots.select("snapshot_id", "body").collect():
        states = states_of(r.body)
        if states is None:
            expected.append((r.snapshot_id, None, None, 0))
            continue
        bad = [i for i, e in enumerate(states) if not isinstance(e, list) or len(e) < 17]
        first_bad = bad[0] if bad else None
        published = min([10, len(states)] + ([first_bad] if first_bad is not None else []))
        expected.append((r.snapshot_id, len(states), first_bad, published))
    assert_same_rows(S.snapshot_loss_report(snapshots).collect(), expected)
    total = sum(e[3] for e in expected)
    assert S.snapshot_publish(snapshots).count() == total
