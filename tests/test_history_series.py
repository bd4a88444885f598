"""The daily series equals the dashboard over everything stored until each day."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from airstate.operators import dashboard as D
from airstate.operators import messages as M
from airstate.operators.history_series import dashboard_series, stored_day
from airstate.sources.tables import read_documents
from tests.test_dashboard_golden import ROWS

COLUMNS = ["stats", "countries", "recentFlights", "velocity", "altitude"]


def check(stored):
    got = dashboard_series(stored).orderBy("day").collect()
    days = [(row.day - datetime.date(1970, 1, 1)).days for row in got]
    assert days == list(range(*stored.agg(F.min("day"), F.max("day") + 1).first()))
    for day, row in zip(days, got):
        expected = D.dashboard_document(stored.where(F.col("day") <= day), (day + 1) * 86400).first()
        # NaN differs from itself, so rows are compared as text.
        assert repr([row[c] for c in COLUMNS]) == repr([expected[c] for c in COLUMNS])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_series_of_stored_documents(spark, data_root, scale):
    documents = M.import_documents(read_documents(spark, f"{data_root}/{scale}"))
    check(documents.withColumn("day", stored_day(F.col("_id"))).where("day is not null").cache())


def test_days_without_documents(spark):
    schema = "icao24 string, callsign string, origin_country string, last_contact long, baro_altitude double, on_ground boolean, velocity double"
    day = F.floor(F.col("last_contact") / 86400)
    rows = [(*ROWS[0][:3], time, *ROWS[0][4:]) for time in (86400 * 9 - 300, 86400 * 9 - 301, 86400 * 12, 86400 * 40, 2**62)]
    stored = spark.createDataFrame(rows, schema).withColumn("day", F.least(day, F.lit(13)))
    check(stored.unionByName(stored.withColumn("last_contact", F.lit(None).cast("long"))))
    assert dashboard_series(stored.limit(0)).collect() == []


def test_days_of_document_ids(spark):
    ids = ["65e66080", "65E66080aa", "65e6607f1", "65e5fe", "x5e5ff00", ""]
    got = spark.createDataFrame([(i,) for i in ids], "id string").select(stored_day(F.col("id"))).collect()
    assert [row[0] for row in got] == [19787, 19787, 19786, None, None, None]
