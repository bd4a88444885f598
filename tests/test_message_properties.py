"""Generated topic records decode as the brute-force reading of the rules."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airstate.operators import messages as M
from airstate.schema import OBSERVATION_FIELDS
from tests.brute import decode_message_value
from tests.helpers import assert_same_rows

_number = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70), st.floats(allow_nan=True, allow_infinity=True)
)
_by_type = {
    "string": st.one_of(st.none(), st.text(max_size=8), st.integers()),
    "bigint": st.one_of(st.none(), _number, st.sampled_from(["7", "1.5", ""])),
    "double": st.one_of(st.none(), _number, st.sampled_from(["NaN", "Infinity", "-Infinity", "2.5", "nan", "inf"])),
    "boolean": st.one_of(st.none(), st.booleans(), st.sampled_from(["true", "false", 0, 1])),
}
_field_values = st.fixed_dictionaries(
    {}, optional={name: _by_type[t.simpleString()] for name, t in OBSERVATION_FIELDS}
)
_record = st.one_of(
    _field_values.map(json.dumps),
    _field_values.map(lambda d: json.dumps({k.upper(): v for k, v in d.items()})),
    _field_values.map(lambda d: json.dumps({**d, "sensors": [1, 2], "extra": "x" * 50})),
    _field_values.map(lambda d: json.dumps(d)[:-3]),
    st.sampled_from(["", "junk", "[1]", "null", '"text"']),
)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(_record, min_size=1, max_size=25))
def test_generated_records_decode_by_the_rules(spark, records):
    frame = spark.createDataFrame([(bytearray(r.encode("utf-8")),) for r in records], "value binary")
    expected = [decode_message_value(r) for r in records]
    assert_same_rows(M.decode_messages(frame).collect(), expected)
