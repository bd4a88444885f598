"""Generated responses: unnesting, publishing and the loss report agree with
the brute-force reading of the bodies, for any mix of JSON types."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airstate.operators import snapshots as S
from airstate.schema import VECTOR_FIELDS
from tests.brute import snapshot_rows, typed_state_row
from tests.helpers import assert_same_rows

_scalar = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=True, allow_infinity=True),
    st.text(max_size=6),
    st.sampled_from(["2.5", "NaN", "true", "", "   "]),
)
# String positions hold no fractions: a parser normalises their text.
_string_value = st.one_of(st.none(), st.booleans(), st.integers(), st.text(max_size=8))


def _vector():
    return st.tuples(*[_string_value if t.simpleString() == "string" else _scalar for _, t in VECTOR_FIELDS])


_element = st.one_of(
    _vector().map(list),
    _vector().map(lambda v: list(v) + [99]),
    _vector().map(lambda v: list(v)[:5]),
    st.none(),
    st.integers(),
    st.just([[1, 2], "x"]),
)
_body = st.one_of(
    st.lists(_element, max_size=14).map(lambda states: json.dumps({"time": 1, "states": states})),
    st.sampled_from(['{"states": null}', '{"time": 1}', "oops", '{"states": {"a": 1}}', "[]"]),
)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(_body, min_size=1, max_size=6))
def test_generated_responses(spark, bodies):
    rows = [(f"s{i}", b) for i, b in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "snapshot_id string, body string")
    for limit, on_bad in ((10, "stop"), (None, "stop"), (None, "skip")):
        expected = [typed_state_row(*r) for sid, body in rows for r in snapshot_rows(sid, body, limit, on_bad)]
        assert_same_rows(S.snapshot_states(frame, limit, on_bad).collect(), expected)
    published = sum(len(snapshot_rows(sid, body, 10)) for sid, body in rows)
    assert S.snapshot_publish(frame).count() == published
    assert sum(r.n_published for r in S.snapshot_loss_report(frame).collect()) == published
