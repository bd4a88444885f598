"""Language identification: multinomial naive Bayes over hashed n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.counting import count_table
from airstate.llm.staging import map_with, unused_name
from airstate.llm.wordhash import text_slices

#: Hash buckets of n-grams, per language.
BUCKETS = 1 << 18
#: Lengths of n-grams, in characters of lower-case text.
LENGTHS = (2, 3, 4)
UNKNOWN = "und"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _lower_case(size: int = 0x10000) -> np.ndarray:
    """The lower-case form of each code point, where that is one character."""
    lower = [chr(i).lower() for i in range(size)]
    return np.array([ord(c) if len(c) == 1 else i for i, c in enumerate(lower)], np.uint32)


_LOWER = _lower_case()


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of UTF-8 texts, with each text's first character."""
    at = np.flatnonzero(data & 0xC0 != 0x80)
    codes = data[at].astype(np.uint32)
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    wide = np.flatnonzero(codes >= 0xC0)
    lead, value = codes[wide], codes[wide] & 0x1F
    for place, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
        more = lead >= least
        value[more] = value[more] << np.uint32(6) | padded[at[wide[more]] + place] & np.uint32(0x3F)
    codes[wide] = value & np.uint32(0x1FFFFF)
    known = codes < len(_LOWER)
    codes[known] = _LOWER[codes[known]]
    return codes, np.searchsorted(at, offsets)


def _grams(codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the bucket of the n-gram at each character, and whether
    it lies within one text."""
    n = len(codes)
    padded = np.append(codes, np.zeros(max(LENGTHS), np.uint32)).astype(np.uint64)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    packed = padded[:n]
    for length in range(2, max(LENGTHS) + 1):
        packed = (packed + np.uint64(1)) * _FACTOR + padded[length - 1 : length - 1 + n]
        if length in LENGTHS:
            yield ((packed * _FACTOR) >> np.uint64(32)).astype(np.uint32) % np.uint32(BUCKETS), left >= length


def fit(docs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``docs(text, lang)``, rows without a language left out, and
    return a function that adds ``lang_pred`` and ``lang_score`` to documents, in
    place of columns of these names.

    The score is the probability of the language under the model.  A text that
    is null or has no letter is ``und`` with score 0, as is every text if there
    was nothing to learn from; ties go to the first language by name."""
    docs = docs.where("lang is not null and text is not null")
    languages = sorted(row.lang for row in docs.select("lang").distinct().collect())
    number = {language: i for i, language in enumerate(languages)}

    def count(table: np.ndarray, batch: pa.RecordBatch) -> None:
        labels = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64)
        for first, data, offsets in text_slices(batch.column(0)):
            codes, offsets = characters(data, offsets)
            base = np.repeat(labels[first : first + len(offsets) - 1] * BUCKETS, np.diff(offsets))
            for buckets, inside in _grams(codes, offsets):
                table[: len(languages) * BUCKETS] += np.bincount(
                    (base + buckets)[inside], minlength=len(languages) * BUCKETS
                ).astype(np.uint32)
        np.add.at(table, len(languages) * BUCKETS + labels, 1)

    cells = len(languages) * (BUCKETS + 1)
    counts = count_table(docs.select("text", "lang"), count, cells) if languages else np.zeros(0, np.int64)
    grams = counts[: len(languages) * BUCKETS].reshape(-1, BUCKETS).T + 0.5
    prior = counts[len(languages) * BUCKETS :] + 1.0
    matrix = np.ascontiguousarray(np.log(grams / grams.sum(axis=0)), np.float32)
    model = docs.sparkSession.sparkContext.broadcast((matrix, np.log(prior / prior.sum())))

    def predict(name: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix, prior = model.value
        for batch in batches:
            best, sure = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for first, data, offsets in text_slices(batch.column("text")) if languages else ():
                codes, offsets = characters(data, offsets)
                total = np.tile(prior, (len(offsets) - 1, 1))
                filled = np.flatnonzero(np.diff(offsets))
                for buckets, inside in _grams(codes, offsets):
                    if len(filled):
                        values = np.where(inside[:, None], matrix[buckets], np.float32(0))
                        total[filled] += np.add.reduceat(values, offsets[filled], axis=0, dtype=np.float64)
                chances = np.exp(total - total.max(axis=1, keepdims=True))
                rows = slice(first, first + len(offsets) - 1)
                best[rows], sure[rows] = total.argmax(axis=1), 1 / chances.sum(axis=1)
            found = pa.StructArray.from_arrays(
                [pa.array([languages[i] for i in best] if languages else [UNKNOWN] * len(batch)), pa.array(sure)], ["name", "score"]
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    def add(frame: DataFrame) -> DataFrame:
        name = unused_name(frame, "language_found")
        letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        return (
            map_with(frame, partial(predict, name), name, "struct<name: string, score: double>")
            .withColumn("lang_pred", F.when(letters, F.col(f"{name}.name")).otherwise(UNKNOWN))
            .withColumn("lang_score", F.when(letters, F.col(f"{name}.score")).otherwise(0.0))
            .drop(name)
        )

    return add


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: held_out, lang_pred and score.  A quarter of the documents
    is held out: nothing is learnt from them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    predict = fit(docs.where(~held_out).select("text", "lang"))
    return predict(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
