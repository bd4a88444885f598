"""Display rounding against exact decimal arithmetic, and clock text
against the time-zone database, for generated values."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import ROUND_FLOOR, Decimal
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airstate.functions.clock import clock_text
from airstate.functions.text import cleaned_callsign, display_text, rounded_with_unit


def expected_rounded(x: float | None) -> int | None:
    """Halves upward, by exact decimal arithmetic; None where '-' is shown."""
    if x is None or math.isnan(x) or math.isinf(x) or x == 0:
        return None
    return int((Decimal(x) + Decimal("0.5")).to_integral_value(rounding=ROUND_FLOOR))


_values = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True),
    st.floats(min_value=-1e6, max_value=1e6),
    st.integers(min_value=-(10**6), max_value=10**6).map(lambda n: n + 0.5),
    st.sampled_from([0.49999999999999994, -0.49999999999999994, -2.5, 2.5, -0.0, 1e-300, -1e-300, 2.0**53 + 1]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_values, min_size=1, max_size=40))
def test_rounding_matches_exact_arithmetic(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in frame.select(rounded_with_unit(F.col("x"), "m").alias("t")).collect()]
    for text, value in zip(got, values):
        want = expected_rounded(value)
        if want is None:
            assert text == "-"
        elif abs(want) < 2**63:
            assert text == f"{want} m"
        else:  # plain digits that read back as the same double
            digits = text.removesuffix(" m")
            assert digits.lstrip("-").isdigit() and float(digits) == float(want)


ZONES = ["UTC", "Europe/Istanbul", "America/New_York", "Australia/Lord_Howe", "Asia/Kathmandu"]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.integers(min_value=-2208988800, max_value=4102444800), min_size=1, max_size=40),
    st.sampled_from(ZONES),
)
def test_clock_text_matches_zoneinfo(spark, seconds, tz):
    frame = spark.createDataFrame([(s,) for s in seconds], "t bigint")
    got = [r.c for r in frame.select(clock_text(F.col("t"), tz).alias("c")).collect()]
    zone = ZoneInfo(tz)
    want = [None if s == 0 else datetime.fromtimestamp(s, zone).strftime("%H:%M:%S") for s in seconds]
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=40))
def test_utc_clock_text_for_any_value(spark, seconds):
    frame = spark.createDataFrame([(s,) for s in seconds], "t bigint")
    got = [r.c for r in frame.select(clock_text(F.col("t")).alias("c")).collect()]
    want = [None if s == 0 else "%02d:%02d:%02d" % ((s % 86400) // 3600, (s % 3600) // 60, s % 60) for s in seconds]
    assert got == want


_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
_callsigns = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(_WHITESPACE + "AB7\u00e9\u200bx-"), max_size=12),
    st.text(max_size=8),
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_callsigns, min_size=1, max_size=40))
def test_callsign_forms_match_python_strip(spark, callsigns):
    frame = spark.createDataFrame([(c,) for c in callsigns], "c string")
    rows = frame.select(cleaned_callsign(F.col("c")).alias("clean"), display_text(F.col("c")).alias("shown")).collect()
    for c, r in zip(callsigns, rows):
        assert r.clean == ("YOK" if not c else c.strip())
        assert r.shown == ("-" if not c else c)
