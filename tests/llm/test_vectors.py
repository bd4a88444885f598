"""Near copies of vectors and whitening, against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from airstate.llm import vector_copies as copies_module
from airstate.llm.lattice import STEPS, cells, nearest_points
from airstate.llm.vector_copies import vector_copies
from airstate.llm.whitening import whiten

INFINITE, NONE = float("inf"), float("nan")
ODD = [None, [], [0.0] * 16, [None] * 16, [INFINITE] * 16, [NONE] * 16, [1.0, 2.0]]


def groups_of_vectors(seed: int) -> list[tuple]:
    """(vec_id, label, embedding): groups around a common direction, equal rows,
    rows of any length, and rows that can't be compared."""
    rng = np.random.default_rng(seed)
    rows = []
    for group in range(60):
        centre = rng.normal(size=16)
        for _ in range(rng.choice([1, 2, 5, 40])):
            noise = rng.normal(size=16) * rng.choice([0, 0.05, 0.2, 0.3])
            vector = ((centre + noise) * rng.choice([1, 1, 1e-3, 1e18])).astype(np.float32)
            rows.append((vector.tolist(), int(group % 3)))
    rows += [(row, 1) for row in ODD] + [(rows[0][0], None)]
    order = rng.permutation(len(rows))
    return [(int(i) - 5, rows[j][1], rows[j][0]) for i, j in enumerate(order)]


def linked_vectors(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    out = {row[0]: (0, row[0]) for row in rows}
    usable = [r for r in rows if r[1] is not None and r[2] and len(r[2]) == 16 and np.isfinite(np.array(r[2], float)).all() and any(r[2])]
    ids, labels = np.array([r[0] for r in usable]), np.array([r[1] for r in usable])
    vectors = np.array([r[2] for r in usable], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(ids), dtype=bool)
    root = ids.copy()
    for _ in ids:
        root = np.minimum(root, np.where(linked, root, 10**9).min(axis=1))
    return out | {int(i): (int(n), int(r)) for i, n, r in zip(ids, linked.sum(axis=1), root)}


@pytest.mark.parametrize("block", [copies_module.BLOCK_ROWS, 16])
def test_near_copies_of_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(copies_module, "BLOCK_ROWS", block)
    rows = groups_of_vectors(3)
    table = spark.createDataFrame([(*row, 0, "x") for row in rows], "vec_id long, label int, embedding array<float>, node int, cell string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_copies(table.repartition(4)).collect()}
    expected = linked_vectors(rows)
    assert len(got) == len(rows)
    found, all_links = sum(n for n, _ in got.values()), sum(n for n, _ in expected.values())
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert found >= 0.98 * all_links
    assert sum(got[i] != expected[i] for i in got) <= 0.02 * len(rows)


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, 1000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = np.tile([0.931, 0.929], 500)[:, None]
    both = np.concatenate([a, cosine * a + np.sqrt(1 - cosine**2) * b])
    rows = [(i, 1, v.tolist()) for i, v in enumerate(both)]
    links = {r.vec_id: r.n_links for r in vector_copies(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()}
    assert sum(links[i] for i in range(0, 1000, 2)) >= 0.95 * 500
    assert not any(links[i] for i in range(1, 1000, 2))


def test_equal_rows_are_linked(spark):
    rows = [(1, 5, [1.0, 2.0]), (1, 5, [1.0, 2.0]), (2, 5, [1.0, 2.0]), (3, 5, [-1.0, 2.0])]
    got = vector_copies(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, True)] * 2 + [(2, 2, 1, False), (3, 0, 3, True)]
    assert vector_copies(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 8)) * 3
    points = nearest_points(x)
    assert ((2 * points) % 2 == (2 * points[:, :1]) % 2).all() and (points.sum(axis=1) % 2 == 0).all()
    assert len(np.unique(STEPS, axis=0)) == 240 and np.allclose((STEPS**2).sum(axis=1), 2)
    distance = ((x - points) ** 2).sum(axis=1)
    around = ((x[:, None] - points[:, None] - STEPS) ** 2).sum(axis=2)
    assert (distance <= around.min(axis=1) + 1e-9).all()
    probed = cells(x, 3)[:, 1:] / 2
    assert np.allclose(((x[:, None] - probed) ** 2).sum(axis=2), np.sort(around, axis=1)[:, :3])


@pytest.mark.parametrize("weights", ["rows", "one"])
def test_whitening(spark, weights):
    rng = np.random.default_rng(4)
    distinct = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 1000
    rows = np.repeat(distinct, rng.integers(1, 4, 200), axis=0)
    rows = np.concatenate([rows, np.tile(distinct[:1], (500, 1))])
    table = [(i % 50, v.tolist(), "mine") for i, v in enumerate(rows)] + [(-1, v, None) for v in ODD if v is None or len(v) < 16]
    table = spark.createDataFrame(table, "n_rows long, v array<double>, whitened string").repartition(3)
    got, model, check = whiten(table, "v", 4, weights)
    assert got.columns == ["n_rows", "v", "whitened"]
    got = got.collect()
    assert len(got) == len(rows)
    fitted = rows if weights == "rows" else distinct
    values = np.linalg.eigvalsh(np.cov(fitted.T, bias=True))[::-1]
    assert np.allclose(model.eigenvalues, values) and np.allclose(model.explained, values / values.sum())
    assert np.allclose(check.covariance, np.eye(4), atol=1e-9)
    expected = ((np.array([r.v for r in got]) - fitted.mean(axis=0)) @ model.components[:4].T) / np.sqrt(values[:4])
    assert np.allclose([r.whitened for r in got], expected, atol=1e-8)


@pytest.mark.parametrize("rows", [[], [(None,)], [([1.0, 2.0],)], [([1.0, 2.0],), ([1.0, 2.0],)]])
def test_whitening_without_variance(spark, rows):
    got, model, _ = whiten(spark.createDataFrame(rows, "v array<double>"), "v", 4)
    assert [r.whitened for r in got.collect()] == [[] for row in rows if row[0]]
    assert len(model.eigenvalues) == 0
