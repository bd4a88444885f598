"""Reference SQL for the queries whose result plain SQL can state exactly.

Each ``<query>.sql`` file beside this module computes, in DuckDB's dialect
over views named after the tables, what the Spark job of the same name
returns.  Tests run both and compare them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
