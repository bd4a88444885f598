"""State kept as one version per micro-batch.

Version N is computed from the newest version of a batch before N and batch
N itself, and written under a fresh name, so replaying batch N recomputes
the same content from the same base and readers only ever see complete
versions (see ``HistoryStore``)."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airstate.sources.history_store import HistoryStore

_NAME = re.compile(r"^b(\d{15})-")
INITIAL = -1  # the batch id of a version that exists before the first batch


class VersionedState:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.store = HistoryStore(spark, root, schema)
        self.schema = schema

    @staticmethod
    def _name(batch_id: int) -> str:
        return f"b{batch_id + 1:015d}-{uuid.uuid4().hex[:12]}"

    def all_versions(self) -> list[tuple[int, int, str]]:
        """(batch id, table version, segment) of every committed version;
        for inspection, its cost grows with the number of versions."""
        out = []
        for version, segment in self.store.manifests():
            m = _NAME.match(segment)
            if m:
                out.append((int(m.group(1)) - 1, version, segment))
        return out

    def _batch_of(self, segment: str) -> int | None:
        m = _NAME.match(segment)
        return int(m.group(1)) - 1 if m else None

    def before(self, batch_id: int) -> DataFrame | None:
        """The newest version written by a batch before ``batch_id``.  Walks
        back from the newest version; only a replayed batch needs more than
        one step."""
        version = self.store.current_version()
        while version is not None and version >= 0:
            batches = [self._batch_of(s) for s in self.store.segments(version)]
            if any(b is not None and b < batch_id for b in batches):
                return self.store.read_version(version)
            version -= 1
        return None

    def latest(self) -> DataFrame | None:
        found = self.latest_with_batch()
        return None if found is None else found[1]

    def latest_with_batch(self) -> tuple[int, DataFrame] | None:
        """(batch id, rows) of the newest version."""
        version = self.store.current_version()
        if version is None:
            return None
        return self._batch_of(self.store.segments(version)[0]), self.store.read_version(version)

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        self.store.replace(rows, segment=self._name(batch_id))

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)
