"""The command-line runner lists the jobs and runs one over a folder."""

from __future__ import annotations

import json

from airstate.__main__ import main


def test_list_names_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    for job in ("dashboard_document", "snapshot_states", "stream_ingest", "aircraft_current_state"):
        assert job in out


def test_runs_a_job_as_json(spark, data_root, capsys):
    main(["headline_stats", f"{data_root}/sf0.001", "--as-of", "1710028800", "--json"])
    row = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(row) == {"total_flights", "active_flights", "airborne_flights", "grounded_flights"}
    assert row["airborne_flights"] + row["grounded_flights"] <= row["total_flights"]
