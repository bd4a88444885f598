"""Filtering pages by URL: rules first, then a comparison of language models.

URLs that a rule settles teach two character models, one of accepted and one of
blocked URLs.  A URL that no rule covers is judged by the difference of its mean
log-likelihoods, against a threshold calibrated on URLs kept apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.counting import count_table
from airstate.llm.staging import map_with
from airstate.llm.wordhash import mix, text_slices

#: (rule, verdict): a host with all its subdomains, then the start of the path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Longest context, in bytes, and table cells for each model's counts.
ORDER, CELLS = 5, 1 << 19
#: Weight of the shorter context's estimate, in observations.
BACKOFF = 2.0
#: Share of the settled URLs, in hundredths, that calibrates the threshold.
CALIBRATION_PERCENT = 20
#: Bins of the score, which lies between -LIMIT and LIMIT.
BINS, LIMIT = 4000, 20.0


def with_rule(pages: DataFrame, rules=RULES) -> DataFrame:
    """``pages`` with host, path, and the longest fitting rule with its verdict,
    null if none fits.  A URL that is null or has no ``://`` has neither host
    nor path."""
    rest = F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    pages = pages.withColumns(
        {
            "host": F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")),
            "path": F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit("")),
        }
    )
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, path = text.partition("/")
        fits = ((F.col("host") == domain) | F.col("host").endswith("." + domain)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return pages.withColumns({"rule": rule, "rule_verdict": verdict})


def _contexts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each context length from 0, the cells of (context, byte) and of the
    context alone; contexts stop at the URL's start."""
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    codes = data.astype(np.uint64) + np.uint64(1)
    context = np.zeros(len(data), np.uint64)
    for length in range(ORDER + 1):
        if length:
            earlier = np.zeros(len(data), np.uint64)
            earlier[length:] = codes[:-length]
            context = context * np.uint64(257) + np.where(place >= length, earlier, np.uint64(0))
        key = mix(context + np.uint64(length << 56))
        yield ((mix(key + codes) % np.uint64(CELLS)).astype(np.int64), CELLS + (key % np.uint64(CELLS)).astype(np.int64))


def _scores(urls: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Mean log-likelihood under the accepted model less that under the blocked."""
    out = np.zeros(len(urls))
    for first, data, offsets in text_slices(urls):
        chance = np.full((2, len(data)), 1 / 256)
        for pairs, contexts in _contexts(data, offsets):
            chance = (counts[:, pairs] + BACKOFF * chance) / (np.maximum(counts[:, contexts], counts[:, pairs]) + BACKOFF)
        total = np.concatenate([[0.0], np.cumsum(np.log(chance[1]) - np.log(chance[0]))])
        lengths = np.maximum(np.diff(offsets), 1)
        out[first : first + len(lengths)] = (total[offsets[1:]] - total[offsets[:-1]]) / lengths
    return out


def judge(pages: DataFrame, rules=RULES) -> DataFrame:
    """``pages(url, ...)`` with host, path, rule and verdict (allow or block).
    URLs without characters, and all if the rules settle none, are allowed."""
    pages = with_rule(pages, rules)
    settled = pages.where("rule_verdict is not null").select("url", (F.col("rule_verdict") == "allow").cast("int").alias("allowed"))
    apart = F.pmod(F.xxhash64("url"), F.lit(100)) < CALIBRATION_PERCENT

    def count(table: np.ndarray, batch: pa.RecordBatch) -> None:
        allowed = np.array(batch.column(1).to_pylist(), np.int64)
        for first, data, offsets in text_slices(batch.column(0)):
            side = np.repeat(allowed[first : first + len(offsets) - 1], np.diff(offsets)) * 2 * CELLS
            for cells in _contexts(data, offsets):
                for c in cells:
                    table[: 4 * CELLS] += np.bincount(side + c, minlength=4 * CELLS).astype(np.uint32)

    context = pages.sparkSession.sparkContext
    counts = context.broadcast(count_table(settled.where(~apart), count, 4 * CELLS).reshape(2, -1).astype(np.float32))

    def tally(table: np.ndarray, batch: pa.RecordBatch) -> None:
        bins = ((_scores(batch.column(0), counts.value) / LIMIT + 1) * BINS / 2).clip(0, BINS - 1).astype(np.int64)
        np.add.at(table, np.array(batch.column(1).to_pylist(), np.int64) * BINS + bins, 1)

    blocked, allowed = count_table(settled.where(apart), tally, 2 * BINS).reshape(2, BINS)
    right = np.cumsum(blocked) / max(1, blocked.sum()) - np.cumsum(allowed) / max(1, allowed.sum())
    best = np.flatnonzero(right >= right.max() - 1e-12)
    threshold = ((best[0] + best[-1]) / 2 + 1) * 2 * LIMIT / BINS - LIMIT if blocked.sum() and allowed.sum() else -np.inf

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(batch.column("url"), counts.value))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "url_score"])

    judged = F.when((F.col("url_score") >= float(threshold)) | (F.coalesce(F.length("url"), F.lit(0)) == 0), "allow").otherwise("block")
    return (
        map_with(pages, score, "url_score", "double")
        .withColumn("verdict", F.coalesce("rule_verdict", judged))
        .drop("rule_verdict")
    )


def url_report(pages: DataFrame) -> DataFrame:
    return judge(pages.select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "url_score")
