"""Point-in-polygon over the grid-cell join, against a plain even-odd test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from airstate.operators.geography import aircraft_over_country, country_traffic
from airstate.schema import OBSERVATION_NAMES, OBSERVATION_SCHEMA

# Made-up shapes for the test, not real borders: a concave "L", a triangle
# crossing cell edges, and a square that overlaps the triangle.
SHAPES = {
    "Ell": [(0.0, 0.0), (4.0, 0.0), (4.0, 1.0), (1.0, 1.0), (1.0, 4.0), (0.0, 4.0)],
    "Tri": [(2.0, 2.0), (7.5, 2.5), (3.0, 6.5)],
    "Sq": [(5.0, 5.0), (8.0, 5.0), (8.0, 8.0), (5.0, 8.0)],
}

# Outlines with a corner that is missing or infinite enclose nothing.
BROKEN = [("Ell", [(0.0, 0.0), (9.0, 0.0), (9.0, x), (0.0, 9.0)]) for x in (None, float("inf"), float("nan"))]


def inside(x, y, ring):
    n, hit = len(ring), False
    for i in range(n):
        (xa, ya), (xb, yb) = ring[i], ring[i - 1]
        if (ya > y) != (yb > y) and x < (xb - xa) * (y - ya) / (yb - ya) + xa:
            hit = not hit
    return hit


def test_over_country_matches_plain_test(spark):
    rng = random.Random(7)
    points = [(f"a{i:05x}", rng.uniform(-1, 9), rng.uniform(-1, 9)) for i in range(600)]
    points.append(("nan01", float("nan"), 1.0))
    obs = spark.createDataFrame(
        [(a, 1000 + i, x, y) for i, (a, x, y) in enumerate(points)],
        "icao24 string, last_contact long, longitude double, latitude double",
    )
    for n in OBSERVATION_NAMES:
        if n not in obs.columns:
            obs = obs.withColumn(n, F.lit(None).cast(OBSERVATION_SCHEMA[n].dataType))
    # A newer contact without a position doesn't hide the last reported one.
    silent = obs.withColumns({n: F.lit(None).cast("double") for n in ("longitude", "latitude")})
    obs = obs.unionByName(silent.withColumn("last_contact", F.col("last_contact") + 5000))
    boundaries = spark.createDataFrame(
        [(c, [{"longitude": x, "latitude": y} for x, y in ring]) for c, ring in [*SHAPES.items(), *BROKEN]],
        "country string, ring array<struct<longitude: double, latitude: double>>",
    )
    got = {(r.country, r.icao24) for r in aircraft_over_country(obs, boundaries, cell_degrees=1.0).collect()}
    expected = {(c, a) for a, x, y in points if x == x for c, ring in SHAPES.items() if inside(x, y, ring)}
    assert got == expected
    only_sq = {(r.country, r.icao24) for r in aircraft_over_country(obs, boundaries, country="Sq").collect()}
    assert only_sq == {p for p in expected if p[0] == "Sq"}


def test_country_traffic_matches_plain_test(spark):
    rng = random.Random(11)
    points = [(f"a{rng.randrange(40)}", rng.randrange(20_000), rng.uniform(-1, 9), rng.uniform(-1, 9)) for _ in range(800)]
    odd = [(None, 5, 0.5, 0.5), ("b1", None, 0.5, 0.5), ("b2", 5, float("nan"), 0.5), ("b3", 5, None, 0.5), ("b4", 5, 0.5, float("inf"))]
    obs = spark.createDataFrame(points + odd, "icao24 string, time_position long, longitude double, latitude double")
    # An island of the same country inside its main land changes nothing.
    shapes = [*SHAPES.items(), ("Sq", [(6.0, 6.0), (6.0, 7.0), (7.0, 7.0)])]
    rings = [[{"longitude": x, "latitude": y} for x, y in ring] for _, ring in shapes]
    rows = [(i, country, ring) for i, ((country, _), ring) in enumerate(zip(shapes, rings))]
    rows += [(90, "None", None), (91, "None", []), (92, "None", rings[0][:2]), (93, "None", [*rings[0], {"longitude": None, "latitude": 1.0}])]
    boundaries = spark.createDataFrame(rows, "ring_id long, country string, ring array<struct<longitude: double, latitude: double>>")
    seen = {(c, t // 3600 * 3600, a) for a, t, x, y in points for c, ring in shapes if inside(x, y, ring)}
    expected = {}
    for country, hour, _ in seen:
        expected[country, hour] = expected.get((country, hour), 0) + 1
    assert {(r.country, r.hour): r.aircraft for r in country_traffic(obs, boundaries).collect()} == expected
