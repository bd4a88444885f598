"""Plain-Python restatements of the decoding rules, used as brute-force
expectations.  JSON is parsed with hooks that keep each number's raw text,
so integers, fractions and NaN/Infinity tokens stay distinguishable."""

from __future__ import annotations

import json
import math

from airstate.schema import OBSERVATION_FIELDS, VECTOR_FIELDS


class Num:
    def __init__(self, text: str, kind: str):
        self.text, self.kind = text, kind  # kind: int, float, const

    def as_float(self) -> float:
        return float(self.text)


def parse(text: str):
    return json.loads(
        text,
        parse_int=lambda s: Num(s, "int"),
        parse_float=lambda s: Num(s, "float"),
        parse_constant=lambda s: Num(s, "const"),
    )


def _long(v):
    if isinstance(v, Num) and v.kind == "int":
        n = int(v.text)
        if -(2**63) <= n < 2**63:
            return n
    return None


def _double_number(v):
    return v.as_float() if isinstance(v, Num) else None


def decode_message_value(raw) -> tuple:
    """One topic value -> the 16 observation values."""
    empty = tuple([None] * len(OBSERVATION_FIELDS))
    if raw is None:
        return empty
    text = bytes(raw).decode("utf-8", errors="replace") if not isinstance(raw, str) else raw
    try:
        obj = parse(text)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = []
    for name, dtype in OBSERVATION_FIELDS:
        v = obj.get(name)
        t = dtype.simpleString()
        if v is None:
            out.append(None)
        elif t == "string":
            if isinstance(v, str):
                out.append(v)
            elif isinstance(v, bool):
                out.append("true" if v else "false")
            elif isinstance(v, Num):
                out.append(v.text if v.kind == "int" else repr(float(v.text)))
            else:
                out.append(None)
        elif t == "bigint":
            out.append(_long(v))
        elif t == "double":
            if isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity"):
                out.append(float(v))
            else:
                out.append(_double_number(v))
        elif t == "boolean":
            out.append(v if isinstance(v, bool) else None)
    return tuple(out)


def type_vector_element(v, t: str):
    if v is None:
        return None
    if t == "string":
        if isinstance(v, str):
            return v
        if isinstance(v, Num):
            return v.text if v.kind == "int" else None
        return None
    if t == "bigint":
        return _long(v)
    if t == "double":
        return _double_number(v)
    if t == "boolean":
        return v if isinstance(v, bool) else None
    if t == "array<bigint>":
        if isinstance(v, list) and all(isinstance(x, Num) and x.kind == "int" for x in v):
            return [int(x.text) for x in v]
        return None
    raise AssertionError(t)


def states_of(body: str):
    try:
        obj = parse(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    states = obj.get("states")
    return states if isinstance(states, list) else None


def snapshot_rows(snapshot_id: str, body: str, limit=10, on_bad="stop", width=17):
    """(snapshot_id, pos, element) kept from one response."""
    states = states_of(body)
    if states is None:
        return []
    head = states if limit is None else states[:limit]
    rows = []
    for pos, e in enumerate(head):
        bad = not isinstance(e, list) or len(e) < width
        if bad:
            if on_bad == "stop":
                break
            continue
        rows.append((snapshot_id, pos, e))
    return rows


def typed_state_row(snapshot_id, pos, element) -> tuple:
    return (snapshot_id, pos) + tuple(
        type_vector_element(element[i], dtype.simpleString()) for i, (_, dtype) in enumerate(VECTOR_FIELDS)
    )


def plain(v):
    """Parsed JSON with raw numbers turned into Python numbers."""
    if isinstance(v, Num):
        return int(v.text) if v.kind == "int" else float(v.text)
    if isinstance(v, list):
        return [plain(x) for x in v]
    if isinstance(v, dict):
        return {k: plain(x) for k, x in v.items()}
    return v


def same_json_value(a, b) -> bool:
    """Equality for parsed JSON: numbers by value, NaN/Infinity as token or string."""
    specials = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}
    if isinstance(a, str) and a in specials and isinstance(b, float):
        a = specials[a]
    if isinstance(b, str) and b in specials and isinstance(a, float):
        b = specials[b]
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_json_value(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_json_value(a[k], b[k]) for k in a)
    return a == b
