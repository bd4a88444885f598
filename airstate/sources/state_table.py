"""The latest-observation table of every aircraft address.

The table is a base plus deltas in a ``HistoryStore``: an upsert appends the
latest row of each address in the new observations as its own segment, and
readers fold all segments with the same latest-first rule.  That rule is a
total order and folding is idempotent, so upserts commute, a replayed batch
changes nothing, and an upsert costs the size of its batch, not of the table.
``fold`` rewrites the segments into one, bounding what readers merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.operators.aircraft import latest_per_aircraft
from airstate.schema import OBSERVATION_SCHEMA
from airstate.sources.history_store import HistoryStore


class LatestStateTable:
    def __init__(self, spark: SparkSession, root: str):
        self.store = HistoryStore(spark, root, OBSERVATION_SCHEMA)

    def upsert(self, observations: DataFrame, segment: str) -> None:
        """Merge observations into the table, under a segment name that
        identifies the batch (the same name replaces, never adds)."""
        self.store.append(latest_per_aircraft(observations), segment=segment)

    def read(self) -> DataFrame:
        """One row per address: its latest observation across all upserts."""
        return latest_per_aircraft(self.store.read())

    def fold(self, segment: str) -> None:
        """Rewrite the current segments into one and switch readers to it;
        deltas upserted meanwhile stay listed beside it."""
        folded = self.store.segments()
        if len(folded) > 1:
            self.store.rewrite(folded, latest_per_aircraft(self.store.read_segments(folded)), segment)

    def segment_count(self) -> int:
        return len(self.store.segments())
