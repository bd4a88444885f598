"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def norm(value):
    """A hashable, comparable form of a result value: NaN equals NaN, floats
    are compared to 9 significant digits, nested rows and lists recurse."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = rows_of(actual), rows_of(expected)
    if ordered:
        assert a == e
    else:
        assert Counter(a) == Counter(e), (
            f"{len(a)} vs {len(e)} rows; only in actual: {list((Counter(a) - Counter(e)).items())[:5]}; "
            f"only in expected: {list((Counter(e) - Counter(a)).items())[:5]}"
        )
