"""Documents with exactly the same text.

Comparing all texts would shuffle all of them.  Instead every partition sends
sorted, Golomb-coded fingerprints to the owners of their ranges.  The owners
answer with bitmaps of the fingerprints that occur more than once.  Only texts
marked there are shuffled, and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm import golomb
from airstate.llm.staging import shuffle_partitions, sieve, split, written

#: Bits of a fingerprint.  Two different texts that share one cost a needless
#: comparison, never a wrong result.
FINGERPRINT_BITS = 52
#: Fingerprints that a task gathers before it sends them on.
MESSAGE_ROWS = 1 << 20


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def fingerprint(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - FINGERPRINT_BITS)


def _send(owners: int):
    """Split sorted fingerprints by owner.  A value that a message holds more
    than twice is sent twice: that already marks it as repeated."""
    span = -(-(1 << FINGERPRINT_BITS) // owners)

    def messages(prints: np.ndarray) -> pa.RecordBatch:
        prints = np.sort(prints)
        again = np.zeros(len(prints), bool)
        again[2:] = prints[2:] == prints[:-2]
        prints = prints[~again]
        bounds = np.searchsorted(prints, np.arange(owners + 1, dtype=np.int64) * span)
        rows = [
            (owner, int(b - a), *golomb.encode(prints[a:b] - owner * span))
            for owner, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if b > a
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["owner", "n", "width", "unary", "rest"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy())
            rows += len(held[-1])
            if rows >= MESSAGE_ROWS:
                yield messages(np.concatenate(held))
                held, rows = [], 0
        if rows:
            yield messages(np.concatenate(held))

    return send, span


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The fingerprints, one column of longs, that occur more than once."""
    owners = shuffle_partitions(prints)
    send, span = _send(owners)

    def repeated(messages: pa.Table) -> pa.Table:
        columns = [messages.column(c).to_pylist() for c in ("n", "width", "unary", "rest")]
        values = np.sort(np.concatenate([golomb.decode(*row) for row in zip(*columns)]))
        values = np.unique(values[1:][values[1:] == values[:-1]])
        return pa.table({"print": values + messages.column("owner")[0].as_py() * span})

    sent = prints.mapInArrow(send, "owner long, n long, width long, unary binary, rest binary")
    return sent.groupBy("owner").applyInArrow(repeated, "print long")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each text, that with the largest id; all columns are kept.
    A null text counts as empty.  Of rows that also share the id, or have none,
    one stays."""
    text = _text(text_column)
    bitmap = sieve(repeated_fingerprints(docs.select(fingerprint(text).alias("print"))), "print")
    single, suspects = split(docs, fingerprint(text), bitmap)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    verified = (
        suspects.groupBy(text.alias("same_text"))
        .agg(F.max_by(row, F.coalesce(F.col(id_column), F.lit(-(1 << 63)))).alias("row"))
        .select("row.*")
    )
    return single.unionByName(verified)


def copy_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, keep_id (the largest id with the same text), group_size,
    kept and the text's SHA-256.  A null text counts as empty.  Rows without an
    id are kept only if no row with their text has one."""
    text = _text(text_column)
    docs = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    rows = written(docs.select("doc_id", F.sha2("text", 256).alias("text_sha256"), fingerprint(F.col("text")).alias("print")), "copies")
    bitmap = sieve(repeated_fingerprints(rows.select("print")), "print")
    groups = (
        split(docs, fingerprint(F.col("text")), bitmap)[1]
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
