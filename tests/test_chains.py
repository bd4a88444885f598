"""End-to-end chains: responses to dashboard, documents to dashboard, and
the history jobs that write tables."""

from __future__ import annotations

import json

from airstate.operators import dashboard as D
from airstate.operators.aircraft import latest_per_aircraft
from airstate.operators import messages as M
from airstate.operators import snapshots as S
from airstate.plans import ingest_jobs as ingest
from airstate.schema import OBSERVATION_NAMES
from airstate.sources.tables import read_documents, read_history, read_messages, read_snapshots
from tests.helpers import assert_same_rows

AS_OF = 1710028800


def test_snapshot_chain_equals_dashboard_of_published_states(spark, data_root, run_dir):
    folder = f"{data_root}/sf0.01"
    got = ingest.snapshot_to_dashboard(spark, folder, as_of=AS_OF, run_dir=run_dir).collect()
    expected = D.dashboard_document(S.published_observations(read_snapshots(spark, folder)), AS_OF).collect()
    assert_same_rows(got, expected)


def test_document_dashboard_counts_every_document(spark, data_root):
    folder = f"{data_root}/odd"
    doc = ingest.document_dashboard(spark, folder, AS_OF).collect()[0]
    assert doc.stats.total_flights == read_documents(spark, folder).count()
    served = json.loads(D.document_json(ingest.document_dashboard(spark, folder, AS_OF)).collect()[0].json)
    assert set(served) == {"stats", "countries", "recentFlights", "velocity", "altitude"}


def test_history_append_is_history_plus_decoded_batch(spark, data_root, run_dir):
    folder = f"{data_root}/odd"
    got = ingest.history_append(spark, folder, run_dir=run_dir)
    expected = read_history(spark, folder).unionByName(M.decode_messages(read_messages(spark, folder)))
    assert_same_rows(got.collect(), expected.collect())


def test_document_import_writes_history(spark, data_root, run_dir):
    folder = f"{data_root}/odd"
    got = ingest.document_import(spark, folder, run_dir=run_dir)
    assert got.columns == ["_id"] + OBSERVATION_NAMES
    assert got.count() == read_documents(spark, folder).count()


def test_current_state_upsert_equals_ranking_all_candidates(spark, data_root, run_dir):
    folder = f"{data_root}/odd"
    got = ingest.aircraft_current_state(spark, folder, run_dir=run_dir)
    candidates = read_history(spark, folder).unionByName(M.decode_messages(read_messages(spark, folder)))
    assert_same_rows(got.collect(), latest_per_aircraft(candidates).collect())
