"""Decoding, encoding and sparse documents of topic records."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from airstate.functions.codec import sparse_document
from airstate.operators import messages as M
from airstate.schema import OBSERVATION_NAMES
from airstate.sources.tables import read_documents, read_history, read_messages
from tests.brute import decode_message_value, same_json_value
from tests.helpers import assert_same_rows

# Hand-made records covering the decoding rules; the values are invented.
CASES = [
    ('{"icao24":"a","sensors":[7],"squawk":null}', {"icao24": "a"}),
    ('{"icao24":"a","velocity":230}', {"icao24": "a", "velocity": 230.0}),
    ('{"icao24":"a","last_contact":1.5}', {"icao24": "a"}),
    ('{"icao24":"a","velocity":"2.5","on_ground":"true"}', {"icao24": "a"}),
    ('{"squawk":1000}', {"squawk": "1000"}),
    ('{"ICAO24":"a"}', {}),
    ('{"icao24":"a","velocity":NaN}', {"icao24": "a", "velocity": "NaN"}),
    ('{"icao24":"a","heading":"-Infinity"}', {"icao24": "a", "heading": "-Infinity"}),
    ('{"icao24":"a","velocity":', {}),
    ("junk", {}),
    ("", {}),
    (None, {}),
    ('[{"icao24":"a"}]', {}),
    ('{"icao24":"a"} \n', {"icao24": "a"}),
    ('{"icao24":"a","sensors":[{"b":1}]}', {"icao24": "a"}),
    ('{"icao24":"a"}]', {}),
    ('{"icao24":"a"} ] junk', {}),
    ('{"icao24":"a"}}', {}),
    ('{"icao24":"a"} {}', {}),
    ('{"icao24":"a"},', {}),
    ('{"icao24":"a"}],"value":[{}', {}),
    ('{"icao24":"a"},"end":1', {}),
    ('{"callsign":"  AB \\u00a0","spi":true,"position_source":2}', {"callsign": "  AB  ", "spi": True, "position_source": 2}),
]


def _records(spark, values):
    rows = [(None if v is None else bytearray(v.encode("utf-8")),) for v in values]
    return spark.createDataFrame(rows, "value binary")


def test_decode_cases_and_sparse_documents(spark):
    frame = _records(spark, [v for v, _ in CASES])
    docs = [r.document for r in M.message_documents(frame).collect()]
    assert len(docs) == len(CASES)
    for (_, expected), doc in zip(CASES, docs):
        assert same_json_value(json.loads(doc), expected), (doc, expected)


def test_invalid_utf8_gives_all_null_row(spark):
    frame = spark.createDataFrame([(bytearray(b"\xff\xfe\x00garbage\x80"),)], "value binary")
    row = M.decode_messages(frame).collect()[0]
    assert all(v is None for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_decode_matches_brute_force(spark, data_root, scale):
    messages = read_messages(spark, f"{data_root}/{scale}")
    actual = M.decode_messages(messages).collect()
    expected = [decode_message_value(r.value) for r in messages.select("value").collect()]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_sparse_documents_hold_exactly_the_non_null_fields(spark, data_root, scale):
    messages = read_messages(spark, f"{data_root}/{scale}")
    pairs = M.decode_messages(messages, keep=["value"]).select("value", sparse_document().alias("document")).collect()
    for row in pairs:
        decoded = decode_message_value(row.value)
        expected = {n: v for n, v in zip(OBSERVATION_NAMES, decoded) if v is not None}
        got = json.loads(row.document)
        assert same_json_value(got, expected), (got, expected)


def test_encode_then_decode_gives_back_the_history(spark, data_root):
    history = read_history(spark, f"{data_root}/odd")
    encoded = M.encode_observations(history)
    keys = {tuple(json.loads(r.value).keys()) for r in encoded.limit(50).collect()}
    assert all(len(k) == 17 and "sensors" in k for k in keys)
    decoded = M.decode_messages(encoded.select(F.encode("value", "UTF-8").alias("value")))
    assert_same_rows(decoded.collect(), history.collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_document_import_keeps_ids_and_types(spark, data_root, scale):
    documents = read_documents(spark, f"{data_root}/{scale}")
    imported = M.import_documents(documents).collect()
    source = {r["_id"]: r.document for r in documents.collect()}
    assert len(imported) == len(source)
    actual = [tuple(r) for r in imported]
    expected = [(i,) + decode_message_value(doc) for i, doc in source.items()]
    assert_same_rows(actual, expected)


def test_damaged_messages_name_lost_fields(spark):
    full = {name: None for name in OBSERVATION_NAMES} | {"sensors": None, "other": {"a": [1]}}
    cases = [
        (json.dumps(full), []),
        (json.dumps(full | {"icao24": "a", "squawk": 7000, "velocity": "NaN"}), []),
        (json.dumps(full | {"velocity": "2.5", "last_contact": 1.5, "on_ground": "true"}), ["last_contact", "on_ground", "velocity"]),
        (json.dumps({k: v for k, v in full.items() if k != "spi"} | {"SPI": True, "callsign": True}), ["callsign", "spi"]),
        ("{}", OBSERVATION_NAMES),
        ("{} ]", None),
        ("[]", None),
        ("", None),
        (None, None),
    ]
    rows = [(0, i, None if text is None else bytearray(text.encode())) for i, (text, _) in enumerate(cases)]
    found = M.damaged_messages(spark.createDataFrame(rows, "partition int, offset long, value binary")).collect()
    assert {r.offset: r.lost_fields for r in found} == {i: lost for i, (_, lost) in enumerate(cases) if lost != []}
    assert all(r.value == rows[r.offset][2] for r in found)
