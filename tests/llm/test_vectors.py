"""Lattice hashing against brute force over all pairs of made-up vectors, and its recall at the limit."""

import numpy as np
import pytest

from riverbed.llm import vectors
from riverbed.llm.vectors import NEIGHBOURS, Lattice, near_vectors, nearest_e8


def brute(rows, least=0.93):
    unit = []
    for _, v, label in rows:
        a = np.array([np.nan if x is None else x for x in v] if v else [0.0], np.float64)
        size = np.linalg.norm(a)
        unit.append(a / size if label is not None and np.isfinite(a).all() and size > 0 else None)
    n = len(rows)
    near = lambda i, j: unit[i] is not None and unit[j] is not None and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least
    links = [[j for j in range(n) if j != i and near(i, j)] for i in range(n)]
    root = list(range(n))
    for _ in range(n):
        root = [min(root[i], *(root[j] for j in links[i]), root[i]) for i in range(n)]
    return sorted((rows[i][0], len(links[i]), rows[root[i]][0], root[i] == i) for i in range(n))


@pytest.mark.parametrize("block", [1024, 7])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(30):
        base = rng.standard_normal(64)
        for _ in range(rng.choice((1, 1, 3, 20))):
            rows.append((base + 0.15 * rng.standard_normal(64), int(rng.integers(0, 2))))
    rows += [(rows[0][0], rows[0][1]), (rows[0][0] * 3, rows[0][1]), (rows[0][0], 5), (rows[0][0], None)]
    rows = [([float(x) for x in v], label) for v, label in rows]
    rows += [(None, 1), ([], 1), ([0.0] * 64, 1), ([None] + [1.0] * 63, 1), ([float("nan")] * 64, 1), ([float("inf")] * 64, 1), ([1.0, 2.0], 1), ([1.0, 2.1], 1)]
    rows = [(i, v, label) for i, (v, label) in enumerate(rows)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, id int").repartition(4)
    assert sorted(map(tuple, near_vectors(frame).collect())) == brute(rows)
    assert near_vectors(frame.where("vec_id < 0")).count() == 0


def test_lattice_points():
    assert len({tuple(v) for v in NEIGHBOURS}) == 240 and np.allclose((NEIGHBOURS**2).sum(1), 2)
    x = np.random.default_rng(1).standard_normal((500, 8)) * 3
    point = nearest_e8(x)
    least = ((x - point) ** 2).sum(1)
    assert (((x[:, None] - point[:, None] - NEIGHBOURS) ** 2).sum(2) >= least[:, None] - 1e-9).all()


def test_recall_at_the_limit():
    rng = np.random.default_rng(2)
    one = rng.standard_normal((4000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away = rng.standard_normal((4000, 64))
    away -= (away * one).sum(1, keepdims=True) * one
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    lattice = Lattice(64)
    a, b = lattice(one), lattice(0.93 * one + (1 - 0.93**2) ** 0.5 * away)
    assert ((a[:, :, :1] == b).any((1, 2)) | (b[:, :, :1] == a).any((1, 2))).mean() > 0.99
