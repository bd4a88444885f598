"""Scoring documents for toxicity, disguised words included.

Words are restored first (see ``deobfuscation``).  The score adds up the
evidence of a document's distinct words: whole words, and word beginnings, that
labelled toxic documents hold many times more often than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.counting import count_table
from airstate.llm.deobfuscation import SPACED, SYMBOLS, Restorer, count_characters, language_model
from airstate.llm.staging import map_with, unused_name, with_ids
from airstate.llm.wordhash import mix, prefix_hashes

#: Score from which a document is taken as toxic.
THRESHOLD = 0.7
#: Cells of the table of word features.
CELLS = 1 << 21
#: Lengths, in bytes, of the word beginnings that count as features.
PREFIXES = (3, 4, 5, 6, 8)
#: A feature counts if its log odds reach MIN_ODDS and their likelihood ratio
#: against chance reaches MIN_RATIO.
MIN_ODDS, MIN_RATIO = 4.0, 25.0
#: Log odds against toxicity, on top of its share, before any evidence: toxic
#: documents seldom hold a single telling word.
ABSENCE = 1.0
#: Restored words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 1 << 17


def _words(text: str) -> set[str]:
    """Distinct lower-case words; letters set apart by single signs also count
    as one word."""
    text = text.lower()
    words = set(text.split())
    words.update("".join(m.split()) for m in SPACED.findall(text))
    return words


def _features(words: list[str]) -> np.ndarray:
    """A row of table cells for each restored word: the word itself, and its
    beginnings; a beginning as long as the word repeats the cell of the word."""
    whole, parts, long_enough = prefix_hashes([w.encode("utf-8", "surrogatepass") for w in words], PREFIXES)
    cells = np.where(long_enough, mix(parts + np.arange(1, len(PREFIXES) + 1, dtype=np.uint64)), whole[:, None])
    return (np.concatenate([whole[:, None], cells], axis=1) % np.uint64(CELLS)).astype(np.int64)


def _character_costs(docs: DataFrame) -> np.ndarray:
    def count(table: np.ndarray, batch: pa.RecordBatch) -> None:
        cells = table[: SYMBOLS**3]
        texts = batch.column(0)
        for begin in range(0, len(texts), 64):
            count_characters(cells, " \n ".join(t for t in texts.slice(begin, 64).to_pylist() if t))

    return language_model(count_table(docs.select("text"), count, SYMBOLS**3))


def fit(docs: DataFrame, labels: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learn from all of ``labels(doc_id, toxic)`` and the texts of ``docs``, and
    return a function that adds the column ``toxicity``, 0 to 1, to documents.

    The character model covers every text.  Without labels of both kinds, all
    documents get the score of an unremarkable one.
    """
    context = docs.sparkSession.sparkContext
    costs = context.broadcast(_character_costs(docs))
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))

    def count(table: np.ndarray, batch: pa.RecordBatch, restorer: Restorer, known: dict[str, np.ndarray]) -> None:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = _words(text.as_py() or "")
            new = [w for w in words if w not in known]
            if new:
                known.update(zip(new, _features([restorer.restore(w) for w in new])))
            side = CELLS * (toxic > 0)
            if words:
                table[np.unique(np.stack([known[w] for w in words])) + side] += 1
            table[2 * CELLS + (toxic > 0)] += 1

    labelled = with_ids(docs.select("doc_id", "text"), labels).select("text", "toxic")
    counts = count_table(labelled, count, 2 * CELLS + 2, lambda: (Restorer(costs.value), {}))
    n_clean, n_toxic = counts[2 * CELLS :]
    held = np.flatnonzero(counts[CELLS : 2 * CELLS])
    clean, toxic = counts[held], counts[CELLS + held]
    share = (n_toxic + 1) / (n_clean + n_toxic + 2)
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    seen = np.maximum(toxic + clean, 1)
    ratio = 2 * (toxic * np.log(np.maximum(toxic, 1) / (seen * share)) + clean * np.log(np.maximum(clean, 1) / (seen * (1 - share))))
    telling = np.flatnonzero((odds >= MIN_ODDS) & (ratio >= MIN_RATIO))
    model = context.broadcast((held[telling], odds[telling].astype(np.float32), float(np.log(share / (1 - share)) - ABSENCE)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, weights, prior = model.value
        table = np.zeros(CELLS, np.float32)
        table[cells] = weights
        restorer, known = Restorer(costs.value), {}
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                words = _words(text.as_py() or "")
                new = [w for w in words if w not in known]
                if new:
                    if len(known) > REMEMBERED_WORDS:
                        known, new = {}, list(words)
                    known.update(zip(new, table[_features([restorer.restore(w) for w in new])].max(axis=1).tolist()))
                scores.append(1 / (1 + np.exp(-min(30.0, prior + sum([known[w] for w in words])))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "toxicity"])

    return lambda frame: map_with(frame, score, "toxicity", "double")


def held_out(docs_or_labels: DataFrame):
    """True for the third of documents that nothing is learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: held_out, score and predicted (0 or 1), learnt from the
    labels of documents that are not held out."""
    docs = docs.select("doc_id", "text")
    scored = fit(docs, labels.where(~held_out(labels)))(docs)
    return scored.select(
        "doc_id",
        held_out(docs).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those taken as toxic; learns from all labels."""
    spare = unused_name(docs, "toxicity_")
    kept = docs.withColumnRenamed("toxicity", spare)
    kept = fit(docs, labels)(kept).where(F.col("toxicity") < THRESHOLD).drop("toxicity")
    return kept.withColumnRenamed(spare, "toxicity").select(docs.columns)
