"""Words and word shingles of whole Arrow batches as numpy arrays.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Words and shingles are represented by 64-bit hashes, computed for all texts of
a slice at once, so a text costs no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once, in bytes; one longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, as far as the longest slice."""

    up = _powers(_BASE, 1)
    down = _powers(pow(_BASE, -1, 1 << 64), 1)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        return cls.up[:n], cls.down[:n]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of bounded size.  A null
    text has no bytes."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each text the number of its
    first word (one more entry than texts)."""
    inside = ~_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    edge = offsets[offsets < len(data)]
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    joined = before & after
    joined[edge] = False
    starts = np.flatnonzero(after & ~joined)
    ends = np.flatnonzero(before & ~joined)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _Powers.of(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, at a cost that doesn't
    depend on ``size``."""
    up, down = _Powers.of(len(words) + 1)
    total = np.append(np.uint64(0), np.cumsum(words * up[:-1]))
    return mix((total[size:] - total[:-size]) * down[: len(total) - size])


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in text order, and the number of
    each text's first shingle.  A text with fewer words, but at least one, has
    its whole word sequence as its only shingle."""
    counts = np.diff(first_word)
    end = np.repeat(first_word[1:], counts)
    at = np.arange(len(words))
    short = np.repeat(counts < size, counts)
    starts = np.flatnonzero(np.where(short, at == np.repeat(first_word[:-1], counts), at + size <= end))
    total = np.zeros(len(starts), np.uint64)
    factor = 1
    for j in range(size):
        factor = factor * _BASE % (1 << 64)
        there = starts + j < end[starts]
        total[there] += words[starts[there] + j] * np.uint64(factor)
    total += (np.minimum(end[starts] - starts, size) - size).astype(np.uint64)
    return mix(total), np.searchsorted(starts, first_word)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text."""
    for first, data, offsets in text_slices(texts):
        starts, ends, first_word = word_spans(data, offsets)
        shingles, bounds = shingle_hashes(word_hashes(data, starts, ends), first_word, size)
        for row in range(len(offsets) - 1):
            yield first + row, np.unique(shingles[bounds[row] : bounds[row + 1]])


def prefix_hashes(words: list[bytes], lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of whole words; of their beginnings, one column per length; and
    whether a word is longer than that."""
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    starts = np.append(0, ends[:-1])
    up, down = _Powers.of(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:-1], out=total[1:])
    cut = np.minimum(starts[:, None] + np.array(lengths), ends[:, None])
    hashed = lambda at, begin: mix((total[at] - total[begin]) * down[begin])
    return hashed(ends, starts), hashed(cut, starts[:, None]), cut < ends[:, None]
