"""Whitening against numpy's own eigenvectors, and the eigenvector search on hard matrices."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from aerolake.llm.spectrum import leading_components
from aerolake.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<double>, size int, steps string"


def rotated(values):
    turn, _ = np.linalg.qr(np.random.default_rng(4).normal(size=(len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize(
    "matrix",
    [
        rotated(np.linspace(1, 9, 40)), rotated([5.0] * 10 + [5 + 1e-9] * 5 + [1.0] * 20), np.eye(7), np.ones((9, 9)), np.zeros((3, 3)),
        np.array([[4.0]]), np.array([[2.0, 1.0], [1.0, 2.0]]), rotated([1e8, 1e7] + [1.0] * 6) * 1e-30,
    ],
)
def test_leading_components(matrix):
    values, vectors = leading_components(matrix, 32)
    size = np.abs(matrix).max() or 1.0
    assert np.allclose(values / size, np.linalg.eigvalsh(matrix)[::-1][:32] / size, rtol=0, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T / size, vectors.T * values / size, atol=1e-12)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 40)) * np.linspace(0.1, 2, 40)
    vectors[:200] = vectors[0]
    odd = [None, [], [float("nan")] + [1.0] * 39, [float("inf")] + [1.0] * 39, [None] + [1.0] * 39]
    short = [[0.0, 1.0], [0.5, 1.0], [1e300, 1.0], [-1e300, 1.0]]
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)] + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    rows += [(2000 + i, v, 1, "x") for i, v in enumerate(short)] + [(None, vectors[0].tolist(), None, None)]
    found = defaultdict(list)
    for r in whiten_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect():
        found[r["vec_id"]].append(r)
    assert set(found) == {None, *range(600), *range(2000, 2004)}

    steps = np.floor(np.vstack([vectors, vectors[0]]) * 64).astype(int) + 1_000_000
    n, away = len(steps), steps - steps.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / n)
    white = away @ axes[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    mine = np.array([[r["whitened"] for r in sorted(found[i], key=lambda r: r["component"])] for i in range(600)])
    assert np.allclose(np.abs(mine), np.abs(white[:600]), atol=1e-6)
    assert np.allclose([r["explained"] for r in found[0]], values[::-1][:32] / values.sum(), rtol=1e-6)
    totals = steps.sum(axis=0).tolist()
    for i in (0, 300, 599):
        assert found[i][0]["deviation"] == sum((n * x - s) ** 2 for x, s in zip(steps[i].tolist(), totals))
    assert {r["n"] for i in range(600) for r in found[i]} == {n} and found[0][0]["identity_error"] < 1e-9
    # The second of two dimensions never varies.
    assert all(len(found[i]) == 2 and found[i][1]["whitened"] is None and found[i][1]["explained"] == 0 for i in range(2000, 2004))
    assert found[2002][0]["deviation"] > 2**63


def test_few_or_equal_vectors(spark):
    made = lambda rows: whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert made([]) == []
    assert [(r["whitened"], r["deviation"], r["identity_error"]) for r in made([(1, [1.0, 2.0], 1, "x")] * 3)] == [(None, 0, 0.0)] * 6
