"""Properties over generated observations: decoding undoes encoding, the
counting laws hold, and results do not depend on partitioning or on the
session time zone."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airstate.functions.buckets import valid_airborne_measure
from airstate.operators import dashboard as D
from airstate.operators import messages as M
from airstate.schema import OBSERVATION_FIELDS, OBSERVATION_SCHEMA
from airstate.sources.tables import read_history
from airstate.streaming import summary as SUM
from tests.helpers import assert_same_rows, rows_of

_text = st.one_of(st.none(), st.text(max_size=12), st.sampled_from(["", "        ", "ALF1    ", "\tX ", "fff0a1"]))
_long = st.one_of(st.none(), st.integers(min_value=-(2**62), max_value=2**62), st.sampled_from([0, 1709510400]))
_double = st.one_of(
    st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64), st.sampled_from([0.0, -2.5, 399.5, 40000.0])
)
_bool = st.one_of(st.none(), st.booleans())
_by_type = {"string": _text, "bigint": _long, "double": _double, "boolean": _bool}
observation = st.tuples(*[_by_type[t.simpleString()] for _, t in OBSERVATION_FIELDS])
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(observation, min_size=0, max_size=30))
def test_decode_undoes_encode(spark, rows):
    frame = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    encoded = M.encode_observations(frame).select(F.encode("value", "UTF-8").alias("value"))
    assert_same_rows(M.decode_messages(encoded).collect(), frame.collect())


@SETTINGS
@given(st.lists(observation, min_size=0, max_size=40), st.integers(min_value=1, max_value=7))
def test_laws_and_partition_invariance(spark, rows, parts):
    frame = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    stats = D.headline_stats(frame, 1709600000).collect()[0]
    assert stats.airborne_flights + stats.grounded_flights <= stats.total_flights
    assert stats.active_flights <= stats.total_flights
    valid = frame.where(valid_airborne_measure(F.col("velocity"), F.col("on_ground"))).count()
    assert sum(r["count"] for r in D.speed_histogram(frame).collect()) == valid
    one = D.dashboard_document(frame, 1709600000).collect()
    many = D.dashboard_document(frame.repartition(parts), 1709600000).collect()
    assert rows_of(one) == rows_of(many)


def test_session_time_zone_does_not_matter(spark, data_root):
    history = read_history(spark, f"{data_root}/sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = D.dashboard_document(history, 1709600000, tz="Asia/Tokyo").collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = D.dashboard_document(history, 1709600000, tz="Asia/Tokyo").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows_of(utc) == rows_of(la)


@SETTINGS
@given(st.lists(observation, min_size=0, max_size=30), st.lists(observation, min_size=0, max_size=30))
def test_summaries_merge_like_the_union(spark, first, second):
    a = spark.createDataFrame(first, OBSERVATION_SCHEMA)
    b = spark.createDataFrame(second, OBSERVATION_SCHEMA)
    merged = SUM.merge(SUM.summarize(a).unionByName(SUM.summarize(b)))
    together = a.unionByName(b)
    for as_of in (1709600000, 1710028800):
        assert rows_of(SUM.document(merged, as_of).collect()) == rows_of(D.dashboard_document(together, as_of).collect())
