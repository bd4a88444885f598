"""The E8 lattice: points of eight whole numbers, or eight halves, with an even
sum.  It packs eight-dimensional space more densely than any other lattice."""

from __future__ import annotations

import itertools

import numpy as np


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest points of whole numbers with an even sum: of those with an odd
    sum, the number that was rounded most is rounded the other way."""
    points = np.rint(x)
    rows = np.flatnonzero(points.sum(axis=1) % 2)
    rest = x[rows] - points[rows]
    worst = np.abs(rest).argmax(axis=1)
    points[rows, worst] += np.where(rest[np.arange(len(rows)), worst] >= 0, 1, -1)
    return points


def nearest_points(x: np.ndarray) -> np.ndarray:
    whole, half = _even(x), _even(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def _steps() -> np.ndarray:
    """The 240 steps from a point to its neighbours."""
    signs = np.array(list(itertools.product((0.5, -0.5), repeat=8)))
    halves = signs[(signs < 0).sum(axis=1) % 2 == 0]
    pairs = np.array(list(itertools.combinations(range(8), 2)))
    wholes = np.zeros((4, len(pairs), 8))
    for row, (a, b) in zip(wholes, itertools.product((1, -1), repeat=2)):
        row[np.arange(len(pairs)), pairs[:, 0]] = a
        row[np.arange(len(pairs)), pairs[:, 1]] = b
    return np.concatenate([wholes.reshape(-1, 8), halves])


STEPS = _steps()


def cells(x: np.ndarray, probes: int) -> np.ndarray:
    """For each row the doubled coordinates of its nearest lattice point and of
    the ``probes`` next ones around it."""
    home = nearest_points(x)
    nearest = np.argpartition((home - x) @ STEPS.T, range(probes), axis=1)[:, :probes] if probes else np.zeros((len(x), 0), int)
    return np.rint(2 * np.concatenate([home[:, None], home[:, None] + STEPS[nearest]], axis=1)).astype(np.int64)
