"""Summing tables of counters, of a fixed size, over all rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Counters sent together: few enough that a chunk is no large object for the
#: JVM's garbage collector, which would hold twice its size.
CHUNK = 1 << 14


def count_table(df: DataFrame, count: Callable[..., None], cells: int, tools: Callable[[], tuple] = tuple) -> np.ndarray:
    """The sum of the tables that ``count(table, batch, *tools())`` fills, one per
    task, which makes its tools once.
    Tasks send the used chunks of their tables, and chunks are summed apart from
    each other, so the driver receives one table, whatever the number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(-(-cells // CHUNK) * CHUNK, np.uint32)
        made = tools()
        for batch in batches:
            count(table, batch, *made)
        chunks = table.reshape(-1, CHUNK)
        for i in np.flatnonzero(chunks.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([chunks[i].tobytes()], pa.binary())], ["chunk", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(CHUNK, np.int64)
        for counts in rows.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.uint32)
        return pa.table({"chunk": rows.column("chunk")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    total = np.zeros(-(-cells // CHUNK) * CHUNK, np.int64)
    summed = df.mapInArrow(run, "chunk long, counts binary").groupBy("chunk").applyInArrow(add, "chunk long, counts binary")
    for row in summed.collect():
        total[row.chunk * CHUNK : (row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, np.int64)
    return total[:cells]
