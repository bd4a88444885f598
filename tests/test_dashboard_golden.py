"""Golden results of the dashboard over fifteen hand-written observations
(invented values that sit on every edge: cutoff, bucket edges, ties, NULLs)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airstate.operators import dashboard as D
from airstate.schema import OBSERVATION_NAMES, OBSERVATION_SCHEMA

AS_OF = 1700000300
ROWS = [
    ("a00001", "ALF1    ", "Turkey", 1700000300, 0.0, False, 0.0),
    ("a00001", "ALF1    ", "Turkey", 1700000300, 0.0, False, 0.0),
    ("a00002", None, "Turkey", 1700000000, 2999.5, False, 99.5),
    ("a00003", "", "France", 1699999999, 3000.0, False, 100.0),
    ("a00004", "        ", "France", 1700000900, 10000.0, False, 200.0),
    ("a00005", "BRV5    ", "Austria", 1700000100, 20000.0, False, 300.0),
    ("a00006", "BRV6    ", "Brazil", 1700000100, 30000.0, False, 400.0),
    ("a00007", "BRV7    ", "Canada", 1699990000, 40000.0, False, -1.0),
    ("a00008", "BRV8    ", "Denmark", 1700000200, -2.5, False, None),
    ("a00009", "GND9    ", "Egypt", 1700000250, 120.0, True, 2.5),
    ("a0000a", "UNK10   ", "Finland", 1700000260, 5000.0, None, 150.0),
    ("a0000b", "OLD11   ", "Greece", 0, None, False, 250.0),
    ("a0000c", "NOC12   ", "Hungary", None, None, True, None),
    ("a0000d", "EMP13   ", "", 1699999999, 9999.5, False, 399.5),
    (None, None, None, None, None, None, None),
]
STATS = (15, 9, 11, 2)
COUNTRIES = [("Turkey", 3), ("France", 2), ("", 1), ("Austria", 1), ("Brazil", 1), ("Canada", 1), ("Denmark", 1), ("Egypt", 1), ("Finland", 1), ("Greece", 1)]
VELOCITY = [("0-100 m/s", 3), ("100-200 m/s", 1), ("200-300 m/s", 2), ("300-400 m/s", 2), ("400+ m/s", 1)]
ALTITUDE = [("0-3k ft", 3), ("10k-20k ft", 1), ("20k-30k ft", 1), ("30k-40k ft", 1), ("3k-10k ft", 2), ("40k+ ft", 1)]
DISPLAY = [
    ("a00004", "        ", "10000 m", "200 m/s", "Havada", "22:28:20"),
    ("a00001", "ALF1    ", "-", "-", "Havada", "22:18:20"),
    ("a00001", "ALF1    ", "-", "-", "Havada", "22:18:20"),
    ("a0000a", "UNK10   ", "5000 m", "150 m/s", "Havada", "22:17:40"),
    ("a00009", "GND9    ", "120 m", "3 m/s", "Yerde", "22:17:30"),
    ("a00008", "BRV8    ", "-2 m", "-", "Havada", "22:16:40"),
    ("a00005", "BRV5    ", "20000 m", "300 m/s", "Havada", "22:15:00"),
    ("a00006", "BRV6    ", "30000 m", "400 m/s", "Havada", "22:15:00"),
    ("a00002", "-", "3000 m", "100 m/s", "Havada", "22:13:20"),
    ("a00003", "-", "3000 m", "100 m/s", "Havada", "22:13:19"),
]


@pytest.fixture
def golden(spark):
    df = spark.createDataFrame(
        ROWS,
        "icao24 string, callsign string, origin_country string, last_contact bigint, "
        "baro_altitude double, on_ground boolean, velocity double",
    )
    for n in OBSERVATION_NAMES:
        if n not in df.columns:
            df = df.withColumn(n, F.lit(None).cast(OBSERVATION_SCHEMA[n].dataType))
    return df.select(*OBSERVATION_NAMES).repartition(3)


def test_parts(golden):
    assert tuple(D.headline_stats(golden, AS_OF).collect()[0]) == STATS
    assert [tuple(r) for r in D.top_countries(golden).collect()] == COUNTRIES
    assert [tuple(r) for r in D.speed_histogram(golden).collect()] == VELOCITY
    assert [tuple(r) for r in D.altitude_histogram(golden).collect()] == ALTITUDE
    display = D.recent_display(D.recent_observations(golden)).collect()
    assert [(r.icao24, r.callsign, r.altitude, r.speed, r.status, r.time) for r in display] == DISPLAY


def test_document(golden):
    doc = D.dashboard_document(golden, AS_OF).collect()[0]
    assert tuple(doc.stats) == STATS
    assert [tuple(x) for x in doc.countries] == COUNTRIES
    assert [tuple(x) for x in doc.velocity] == VELOCITY
    assert [tuple(x) for x in doc.altitude] == ALTITUDE
    assert [(x.icao24, x.last_contact_readable) for x in doc.recentFlights] == [(d[0], d[5]) for d in DISPLAY]


def test_empty_input(golden):
    empty = golden.limit(0)
    doc = D.dashboard_document(empty, AS_OF).collect()[0]
    assert tuple(doc.stats) == (0, 0, 0, 0)
    assert doc.countries == [] and doc.recentFlights == [] and doc.velocity == [] and doc.altitude == []
    assert tuple(D.country_series(D.top_countries(empty)).collect()[0]) == ([], [])


def test_clock_in_other_zone(golden):
    recent = D.recent_observations(golden, 1, "Europe/Istanbul").collect()[0]
    assert recent.last_contact_readable == "01:28:20"


def test_feet_conversion_moves_buckets(golden):
    feet = dict(tuple(r) for r in D.altitude_histogram(golden, convert_to_feet=True).collect())
    assert sum(feet.values()) == sum(n for _, n in ALTITUDE)
    assert feet["40k+ ft"] == 3


def test_stats_display_groups_digits(spark):
    stats = spark.createDataFrame([(1234567, 0, 999, 1000)], "total_flights long, active_flights long, airborne_flights long, grounded_flights long")
    assert tuple(D.stats_display(stats).collect()[0]) == ("1,234,567", "0", "999", "1,000")


def test_stats_display_other_separator(spark):
    stats = spark.createDataFrame([(1234567, 0, 999, 1000)], "total_flights long, active_flights long, airborne_flights long, grounded_flights long")
    assert tuple(D.stats_display(stats, ".").collect()[0]) == ("1.234.567", "0", "999", "1.000")
