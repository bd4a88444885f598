"""Physical plans have the shape the jobs are designed for: no Python
evaluation, filters and column pruning reach the Parquet scan, rankings are
top-k selections, and the dashboard document scans the history once for all
counted figures."""

from __future__ import annotations

import pytest

from airstate.operators import aircraft as A
from airstate.operators import dashboard as D
from airstate.operators import messages as M
from airstate.operators import snapshots as S
from airstate.sources.tables import read_history, read_messages, read_snapshots


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def history(spark, data_root):
    return read_history(spark, f"{data_root}/sf0.001")


def test_no_python_evaluation_anywhere(spark, data_root, history):
    frames = [
        D.dashboard_document(history, 1710028800),
        A.latest_per_aircraft(history),
        A.callsign_last_position(history),
        M.decode_messages(read_messages(spark, f"{data_root}/sf0.001")),
        S.snapshot_states(read_snapshots(spark, f"{data_root}/sf0.001"), None),
    ]
    for df in frames:
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text


def test_histogram_filters_pushed_to_scan(history):
    text = plan(D.speed_histogram(history))
    pushed = text[text.index("PushedFilters: [") :].split("]")[0]
    assert "IsNotNull(velocity)" in pushed and "EqualTo(on_ground,true)" in pushed
    assert "ReadSchema: struct<on_ground:boolean,velocity:double>" in text


def test_rankings_are_top_k(history):
    assert "TakeOrderedAndProject" in plan(D.top_countries(history))
    assert "TakeOrderedAndProject" in plan(D.recent_observations(history))


def test_document_reuses_one_scan_for_counted_figures(history):
    doc = D.dashboard_document(history, 1710028800)
    doc.collect()
    text = doc._jdf.queryExecution().executedPlan().toString()
    assert text.count("ReusedExchange") >= 3


def test_latest_per_aircraft_aggregates_before_shuffle(history):
    text = plan(A.latest_per_aircraft(history))
    assert "partial_min" in text
    assert "Window" not in text


def test_snapshot_unnesting_does_not_shuffle(spark, data_root):
    text = plan(S.snapshot_states(read_snapshots(spark, f"{data_root}/sf0.001"), None))
    # The vectors are parsed once; the other look, at suspicious texts only,
    # builds no values.
    assert "Exchange" not in text and text.count("from_json(ArrayType(") == 1 and text.count("from_json(") == 2


def test_country_sketches_aggregate_without_expand(history):
    text = plan(A.country_sketches(history))
    assert "Expand" not in text and "partial_hll_sketch_agg" in text
