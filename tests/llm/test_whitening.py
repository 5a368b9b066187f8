"""Whitening against dense linear algebra on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tickwork.llm import whitening
from tickwork.llm.eigen import largest_eigenvalues, leading_eigenvectors, tridiagonal


@pytest.mark.parametrize("spectrum", [[9, 5, 4, 1, 0.5], [7, 7, 7, 2, 2], [3, 3 - 1e-9, 1, 0, 0], [1, 0, 0, 0, 0]])
def test_eigenvectors_of_known_matrices(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((5, 5)))
    matrix = turn @ np.diag(spectrum) @ turn.T * 1e6
    diagonal, off, basis = tridiagonal(matrix)
    assert np.allclose(basis @ (np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)) @ basis.T, matrix, atol=1e-6)
    assert np.allclose(largest_eigenvalues(diagonal, off, 5), np.array(spectrum) * 1e6, atol=1e-6)
    values, vectors = leading_eigenvectors(matrix, 4)
    assert np.allclose(values, [v * 1e6 for v in spectrum[:4] if v], atol=1e-6)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-6)


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    data = (random.standard_normal((400, 6)) @ random.standard_normal((6, 6)) * 300 + 100_000).astype(int)
    rows = [(i, row.tolist(), "x") for i, row in enumerate(data)] + [(900, None, "x"), (901, [1, 2], "x"), (902, [], None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string").repartition(5)
    fitted = whitening.fit(table, most=3)
    assert (fitted.n, fitted.sums.tolist()) == (400, data.sum(axis=0).tolist())
    found = sorted(whitening.whiten(table, fitted).collect())
    assert [row.vec_id for row in found] == list(range(400))
    assert [row.deviation for row in found] == [sum((400 * int(x) - int(s)) ** 2 for x, s in zip(row, data.sum(axis=0))) for row in data]
    spread = np.cov(data.T, bias=True)
    values, vectors = np.linalg.eigh(spread)
    expected = (data - data.mean(axis=0)) @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1])
    whitened = np.array([row.whitened for row in found])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert np.allclose(fitted.explained, values[:-4:-1] / values.sum())
    assert whitening.identity_error(table, fitted) < 1e-9


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [5, 6]), (1, [5, 6])], "vec_id long, vector array<long>")
    for table, vectors in ((same, 2), (same.limit(0), 0)):
        fitted = whitening.fit(table)
        assert (fitted.n, len(fitted.variances), whitening.identity_error(table, fitted)) == (vectors, 0, 0.0)
        assert [row.whitened for row in whitening.whiten(table, fitted).collect()] == [[]] * vectors
