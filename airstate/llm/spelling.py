"""Grouping the spelling variants of words.

Words that differ by a single letter are found with a bit-sliced index: for each
position and letter, a bitset over a slice of the vocabulary says which words
have that letter there.  Going through a word letter by letter, a few operations
on whole bitsets keep track of all words that agree so far, and of those that
agree but for one letter.

Slices hold words that may be near each other: a single changed letter lies in
one window of a word, so two near words agree in everything outside it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.staging import written
from airstate.llm.wordhash import mix

#: Letters of a word; of these, only A-Z are lower-cased.
LETTERS = "[a-zÀ-ÿ]"
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Letters of a window, and windows of a word at most.
WINDOW, WINDOWS = 4, 8
#: Words indexed together, and letters of all of them padded to the longest.
SLICE_WORDS, SLICE_LETTERS = 1024, 1 << 17
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 18

_BASE = 0x9E3779B97F4A7C15


def lower_case(text: pa.StringScalar) -> str:
    """A text, empty for null, with A-Z in lower case."""
    return text.as_buffer().to_pybytes().translate(_LOWER).decode() if text.is_valid else ""


def count_words(docs: DataFrame, min_letters: int) -> DataFrame:
    """(word, n) for the words of ``docs(text)`` with ``min_letters`` or more, in
    lower case, and how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        words_of = re.compile(f"{LETTERS}{{{min_letters},}}").findall

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(lower_case(text)))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: list[str], length: int) -> np.ndarray:
    """Code points of words, padded with zeros."""
    joined = "".join(word.ljust(length, "\0") for word in words)
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length)


def window_keys(codes: np.ndarray, shorter: int) -> np.ndarray:
    """For words of one length, a key for everything outside each window.  Windows
    are those of the shorter word of a pair; a longer one has one letter more in
    each of them."""
    length = codes.shape[1]
    factors = np.full(length + 1, _BASE, np.uint64)
    factors[0] = 1
    factors = np.multiply.accumulate(factors)
    letters = mix(codes.astype(np.uint64) + np.uint64(1))
    zero = np.zeros((len(codes), 1), np.uint64)
    before = np.concatenate([zero, np.cumsum(letters * factors[:-1], axis=1, dtype=np.uint64)], axis=1)
    after = np.concatenate([zero, np.cumsum(letters[:, ::-1] * factors[:-1], axis=1, dtype=np.uint64)], axis=1)
    windows = min(WINDOWS, -(-shorter // WINDOW))
    ends = shorter * np.arange(windows + 1) // windows
    keys = mix(before[:, ends[:-1]]) + np.uint64(3) * mix(after[:, shorter - ends[1:]] + np.uint64(1))
    return mix(keys + (np.arange(windows) + WINDOWS * shorter).astype(np.uint64)).view(np.int64)


def _entries(min_letters: int):
    """Each word under its keys, with the length of the shorter word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            lengths = np.array([len(w) for w in words])
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                codes = _codes([words[i] for i in rows], length)
                part = batch.take(pa.array(rows))
                for shorter in range(max(min_letters, length - 1), length + 1):
                    for keys in window_keys(codes, shorter).T:
                        columns = [pa.array(np.full(len(rows), shorter, np.int32)), pa.array(keys), *part.columns]
                        yield pa.RecordBatch.from_arrays(columns, ["shorter", "key", "word", "n"])

    return run


def near_pairs(asked: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``asked`` differ from which of ``words`` by exactly one inserted,
    deleted or replaced letter."""
    length = max(map(len, asked + words)) + 2
    codes = _codes(asked + words, length)
    letters, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(-1, length)
    asked_codes, codes = codes[: len(asked)], codes[len(asked) :]
    width = -(-len(words) // 64) * 64
    # index[position, letter] is a bitset over the words.  One more position
    # follows, and one comes before the first, at the end.
    index = np.zeros((length + 2, len(letters), width // 64), np.uint64)
    one_hot = np.zeros((len(letters), width), bool)
    for position in range(length):
        one_hot[:] = False
        one_hot[codes[:, position], np.arange(len(words))] = True
        index[position] = np.packbits(one_hot, axis=1, bitorder="little").view(np.uint64)
    index[length, 0] = ~np.uint64(0)
    equal = np.full((len(asked), width // 64), ~np.uint64(0))
    replaced, inserted, deleted = np.zeros_like(equal), np.zeros_like(equal), np.zeros_like(equal)
    for position in range(length):
        letter = asked_codes[:, position]
        here = index[position, letter]
        replaced = (replaced & here) | (equal & ~here)
        inserted = (inserted | equal) & index[position + 1, letter]
        deleted = (deleted & index[position - 1, letter]) | equal
        equal &= here
    near = (replaced | inserted | deleted) & ~equal
    row, word = np.nonzero(near)
    which, bit = np.nonzero(np.unpackbits(near[row, word][:, None].view(np.uint8), axis=1, bitorder="little"))
    return row[which], 64 * word[which] + bit


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among entries sorted by length and key.  Words with one key
    are always searched together; most slices hold many keys."""

    def pairs(count: dict[str, int], step: int) -> Iterator[pa.RecordBatch]:
        words = list(count)
        for a in range(0, len(words), step):
            for b in range(0, len(words), step):
                asked, found = words[a : a + step], words[b : b + step]
                which, near = (x.tolist() for x in near_pairs(asked, found))
                near = [found[i] for i in near]
                columns = [pa.array([asked[i] for i in which], pa.string()), pa.array(near, pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([count[w] for w in near], pa.int64())], ["word", "near", "near_n"])

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        shorter, key = rows.column("shorter").to_numpy(), rows.column("key").to_numpy()
        same = (key[1:] == key[:-1]) & (shorter[1:] == shorter[:-1])
        shared = np.append(same, False) | np.append(False, same)
        starts = np.flatnonzero(~np.append(False, same)[shared])
        rows, shorter = rows.filter(pa.array(shared)), shorter[shared]
        words, counts = rows.column("word").to_pylist(), rows.column("n").to_pylist()
        begin = 0
        while begin < len(words):
            step = max(1, min(SLICE_WORDS, SLICE_LETTERS // int(shorter[begin] + 1)))
            at = np.searchsorted(starts, begin + step)
            end = min(int(starts[at]) if at < len(starts) else len(words), int(np.searchsorted(shorter, shorter[begin], "right")))
            yield from pairs(dict(zip(words[begin:end], counts[begin:end])), step)
            begin = end

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < 16 * SLICE_WORDS:
            continue
        rows = pa.Table.from_batches(held)
        shorter, key = rows.column("shorter").to_numpy(), rows.column("key").to_numpy()
        last = int(np.argmax((shorter == shorter[-1]) & (key == key[-1])))
        if last:
            yield from search(rows[:last])
        held = rows[last:].to_batches()
    if held:
        yield from search(pa.Table.from_batches(held))


def near_words(words: DataFrame, min_letters: int) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words(word, n)``, in both
    directions, that differ by one letter."""
    entries = words.select("word", "n").mapInArrow(_entries(min_letters), "shorter int, key long, word string, n long")
    found = entries.repartition("shorter", "key").sortWithinPartitions("shorter", "key").mapInArrow(
        _search, "word string, near string, near_n long"
    )
    return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms(word, form)``, following forms to the last one.
    Each round doubles the steps taken; forms never lead back to a word."""
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        next_ = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(next_, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling")
        if roots.where("next is not null").isEmpty():
            return roots.drop("next")
        roots = roots.drop("next")


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Per distinct word of ``docs(text)`` with ``min_letters`` or more that occurs
    ``min_count`` times or more: n, its occurrences; n_near, the words that differ
    from it by one letter; form, the most frequent of these (of several the first
    in code-point order), if it occurs ``ratio`` times as often or more; form_n;
    and root, the last word reached by going from form to form, or the word itself.

    A null text has no words.  Rows count as often as they are repeated.
    ``ratio`` must be above 1 and ``min_letters`` above 2.
    """
    words = written(count_words(docs, min_letters).where(F.col("n") >= min_count), "spelling")
    near = near_words(words, min_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    near = written(near, "spelling")
    words = words.join(near, "word", "left")
    best_n = -F.col("best.rank")
    words = words.select(
        "word",
        F.when(best_n >= ratio * F.col("n"), F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(best_n >= ratio * F.col("n"), best_n).alias("form_n"),
    )
    words = written(words, "spelling")
    words = words.join(_roots(words.where("form is not null")), "word", "left")
    return words.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
