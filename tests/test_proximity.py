"""Distances, close approaches, airports and previous positions, against plain
loops over all pairs.  The positions are made up."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from airstate.operators import proximity as P
from tests.helpers import assert_same_rows

SCHEMA = "icao24 string, time_position long, longitude double, latitude double, baro_altitude double, on_ground boolean"


def metres(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    root = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1, math.sqrt(root)))


def positions(seed: int, n: int = 500) -> list[tuple]:
    """Clusters, at the date line and around a pole too, with gaps and dirt."""
    rng = random.Random(seed)
    centres = [(50.0, 8.0), (50.1, 8.1), (-33.0, 179.99), (-33.0, -179.98), (89.95, 10.0), (89.97, -170.0), (0.0, 0.0)]
    rows = []
    for _ in range(n):
        latitude, longitude = rng.choice(centres)
        latitude = min(90.0, latitude + rng.uniform(-0.12, 0.12))
        longitude = (longitude + rng.uniform(-0.15, 0.15) + 180) % 360 - 180
        rows.append((rng.choice("abcdefgh"), 1_709_500_000 + rng.randrange(3000), longitude, latitude, rng.uniform(0, 1500), rng.random() < 0.3))
    a = ("a", 1_709_500_000, 1.0, 1.0, 500.0, False)
    dirt = [(None, *a[1:]), ("b", None, *a[2:]), ("b", a[1], None, *a[3:]), ("b", a[1], 181.0, *a[3:]), ("b", *a[1:4], math.nan, False), ("b", *a[1:5], None)]
    return [*rows, *rows[:40], a, *dirt]


def usable(row) -> bool:
    return None not in row[:4] and abs(row[2]) <= 180 and abs(row[3]) <= 90


@pytest.mark.parametrize("seed", [1, 5])
def test_close_approaches(spark, seed):
    rows = positions(seed)
    flying = sorted({r[:5] for r in rows if usable(r) and r[5] is False and math.isfinite(r[4])})
    expected = {}
    for i, a in enumerate(flying):
        for b in flying[i:]:
            if a[0] < b[0] and abs(a[1] - b[1]) <= 20 and abs(a[4] - b[4]) <= 300:
                distance = metres((a[3], a[2]), (b[3], b[2]))
                if distance <= 9260:
                    n, least, first, last = expected.get((a[0], b[0]), (0, math.inf, math.inf, 0))
                    expected[a[0], b[0]] = (n + 1, min(least, distance), min(first, a[1], b[1]), max(last, a[1], b[1]))
    got = P.close_approaches(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(expected) > 10
    assert_same_rows(got, [(*pair, *figures) for pair, figures in expected.items()])


def test_close_approaches_share_the_distinct_positions(spark, run_dir):
    spark.createDataFrame(positions(1), SCHEMA).write.parquet(run_dir)
    found = P.close_approaches(spark.read.parquet(run_dir))
    found.collect()
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_positions_on_both_sides_of_a_border(spark):
    """Two aircraft around places and times that are borders of cells and periods.
    A pair counts once, whichever is named, comes or lies first; copies don't count."""
    side, start = 4 * P.APPROACH_METRES / P.METRES_PER_DEGREE, 60 * 28_500_000
    rows, expected = [], []
    for i, (north, later, first, second) in enumerate((n, t, *names) for n in (-1, 0, 1) for t in (-1, 0, 1) for names in ("ab", "ba")):
        latitude, time = 300 * side - 90, start + 3600 * i
        one = (f"{first}{i}", time - 5 * later - 1, 8.0, latitude - 0.01 * north, 1000.0, False)
        two = (f"{second}{i}", time + 5 * later - 1, 8.01, latitude + 0.01 * north, 1200.0, False)
        rows += [one, two, two]
        times = sorted((one[1], two[1]))
        expected.append((f"a{i}", f"b{i}", 1, metres((one[3], one[2]), (two[3], two[2])), *times))
    assert_same_rows(P.close_approaches(spark.createDataFrame(rows, SCHEMA)).collect(), expected)


@pytest.mark.parametrize("reach", [1500.0, 5000.0])
def test_airports(spark, reach):
    rows = [(*r[:2], round(r[2], 3), round(r[3], 3), *r[4:]) if usable(r) else r for r in positions(2, 900)]
    ground = {r[:4] for r in rows if usable(r) and r[5]}
    places = sorted({(r[3], r[2]) for r in ground})
    field = {p: i for i, p in enumerate(places)}
    for i, a in enumerate(places):
        for b in places[:i]:
            if metres(a, b) <= reach and field[a] != field[b]:
                old = field[a]
                field = {p: field[b] if f == old else f for p, f in field.items()}
    expected = []
    for number in set(field.values()):
        inside = [r for r in ground if field[r[3], r[2]] == number]
        counts = {p: sum((r[3], r[2]) == p for r in inside) for p, f in field.items() if f == number}
        if len({r[0] for r in inside}) >= 2:
            expected.append((*min(counts, key=lambda p: (-counts[p], p)), len(counts), len({r[0] for r in inside}), len(inside)))
    assert len(expected) > 3
    assert_same_rows(P.airports(spark.createDataFrame(rows, SCHEMA), reach).collect(), expected)


def test_previous_positions(spark):
    history, arrived = positions(3, 300), positions(4, 200)
    stored = {r[:4] for r in history if usable(r)}
    expected = []
    for number, row in enumerate(arrived):
        earlier = [r for r in stored if usable(row) and r[0] == row[0] and r[1] < row[1]]
        if earlier:
            time = max(r[1] for r in earlier)
            distance = min(metres((r[3], r[2]), (row[3], row[2])) for r in earlier if r[1] == time)
            expected.append((0, number, row[0], row[1] - time, distance, distance / (row[1] - time)))
    messages = spark.createDataFrame([(0, i, *r) for i, r in enumerate(arrived)], f"partition int, offset long, {SCHEMA}")
    for block in (P.BLOCK_SECONDS, 100):
        P.BLOCK_SECONDS, before = block, P.BLOCK_SECONDS
        got = P.position_check(messages, spark.createDataFrame(history, SCHEMA)).collect()
        P.BLOCK_SECONDS = before
        assert_same_rows(got, expected)


def test_no_observations(spark):
    none = spark.createDataFrame([], SCHEMA)
    messages = none.withColumns({"partition": F.lit(0), "offset": F.lit(0)})
    for result in (P.close_approaches(none), P.airports(none), P.position_check(messages, none)):
        assert result.collect() == []
