"""Latest state per aircraft, aircraft-level figures and approximate counts."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from airstate.operators import aircraft as A
from airstate.operators import messages as M
from airstate.schema import OBSERVATION_NAMES
from airstate.sources.tables import read_history, read_messages
from tests.helpers import assert_same_rows

_TIES = [n for n in OBSERVATION_NAMES if n not in ("icao24", "time_position", "last_contact")]


def _asc(v):
    """Ascending, NULLs last, NaN above every number, false before true."""
    if v is None:
        return (2,)
    if isinstance(v, float) and math.isnan(v):
        return (1,)
    return (0, v)


def _desc(v):
    return (1,) if v is None else (0, -v)


def brute_latest(rows):
    best = {}
    for r in rows:
        d = r.asDict()
        if d["icao24"] is None:
            continue
        key = (_desc(d["last_contact"]), _desc(d["time_position"])) + tuple(_asc(d[n]) for n in _TIES)
        if d["icao24"] not in best or key < best[d["icao24"]][0]:
            best[d["icao24"]] = (key, tuple(d[n] for n in OBSERVATION_NAMES))
    return [v[1] for v in best.values()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_per_aircraft_matches_brute_force(spark, data_root, scale):
    history = read_history(spark, f"{data_root}/{scale}")
    got = A.latest_per_aircraft(history).collect()
    assert_same_rows(got, brute_latest(history.collect()))


def test_merge_equals_ranking_everything(spark, data_root):
    folder = f"{data_root}/odd"
    history = read_history(spark, folder)
    decoded = M.decode_messages(read_messages(spark, folder))
    merged = A.merge_latest(A.latest_per_aircraft(history), decoded)
    at_once = A.latest_per_aircraft(history.unionByName(decoded))
    assert_same_rows(merged.collect(), at_once.collect())
    again = A.merge_latest(merged, decoded)
    assert_same_rows(again.collect(), merged.collect())


def test_approx_distinct_within_five_percent(spark, data_root):
    history = read_history(spark, f"{data_root}/odd")
    exact = defaultdict(set)
    for r in history.select("origin_country", "icao24").collect():
        if r.icao24 is not None:
            exact[None].add(r.icao24)
            if r.origin_country is not None:
                exact[r.origin_country].add(r.icao24)
    countries = {r.origin_country for r in history.select("origin_country").distinct().collect()}
    got = {r.origin_country: r.aircraft for r in A.approx_distinct_aircraft(history).collect()}
    assert set(got) == (countries - {None}) | {None}
    for country, estimate in got.items():
        truth = len(exact.get(country, ()))
        assert abs(estimate - truth) <= 0.05 * truth, (country, estimate, truth)


def test_callsign_last_position_ignores_blank_and_non_finite(spark):
    rows = [
        ("a", "  AB1 ", 10, 100, 1.0, 2.0),
        ("b", "AB1", 20, 90, float("nan"), 2.0),
        ("c", "AB1 ", 15, 95, 3.0, 4.0),
        ("d", "   ", 30, 99, 1.0, 1.0),
        ("e", "CD2", None, 99, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "icao24 string, callsign string, time_position long, last_contact long, latitude double, longitude double")
    got = {tuple(r) for r in A.callsign_last_position(df).collect()}
    assert got == {("AB1", "c", 15, 3.0, 4.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tracks_match_plain_python(spark, data_root, scale):
    history = read_history(spark, f"{data_root}/{scale}")
    times, points = defaultdict(set), set()
    for r in history.collect():
        values = (r.icao24, r.time_position, r.longitude, r.latitude)
        if None not in values and all(abs(v) < float("inf") for v in values[2:]):
            points.add(values)
            times[r.icao24].add(r.time_position)
    expected = {}
    for aircraft, seen in times.items():
        before = start = None
        for time in sorted(seen):
            start = time if before is None or time - before > A.TRACK_GAP else start
            expected[aircraft, time] = (None if before is None else time - before, start)
            before = time
    got = [tuple(r) for r in A.aircraft_tracks(history).collect()]
    assert got == sorted((*p, *expected[p[:2]]) for p in points)
