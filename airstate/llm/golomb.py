"""Golomb-Rice coding of sorted integers."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """(remainder bits, quotients in unary, remainders) of the gaps between
    sorted non-negative integers below 2^62."""
    gaps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    width = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    ends = np.cumsum((gaps >> width) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    bits = (gaps[:, None] >> np.arange(width, dtype=np.int64)) & 1
    return width, np.packbits(unary).tobytes(), np.packbits(bits.astype(np.uint8)).tobytes()


def decode(count: int, width: int, unary: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * width).reshape(count, width)
    low = np.zeros(count, np.int64)
    for place in range(width):
        low |= bits[:, place].astype(np.int64) << place
    return np.cumsum((quotients << width) + low)
