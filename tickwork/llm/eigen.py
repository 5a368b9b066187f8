"""Leading eigenvectors of a symmetric matrix that fits one machine."""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix norm form a cluster whose vectors are kept orthogonal.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal basis of a similar tridiagonal matrix, by Householder reflections."""
    a, basis = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size == 0:
            continue
        mirror /= size
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point: the sign changes of the Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = np.zeros(len(points), int), np.ones(len(points))
    for d, o in zip(diagonal, [0.0, *off]):
        pivot = d - points - o * o / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` eigenvalues, the largest first, each by bisection."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    ranks = np.arange(n, max(0, n - most), -1)
    low, high = np.full(len(ranks), (diagonal - reach).min()), np.full(len(ranks), (diagonal + reach).max())
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return high
        below = count_below(diagonal, off, middle) >= ranks
        high, low = np.where(below, middle, high), np.where(below, low, middle)


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues, the largest first, and their unit eigenvectors as columns.

    Directions without variance, up to rounding, are left out.
    """
    norm = np.abs(matrix).max(initial=0.0)
    if norm == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, off, basis = tridiagonal(matrix / norm)
    values = largest_eigenvalues(diagonal, off, most)
    values = values[values > 4 * len(matrix) ** 2 * np.finfo(float).eps]
    whole, vectors = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1), []
    random = np.random.default_rng(1)
    for k, value in enumerate(values):
        near = [v for v, other in zip(vectors, values) if other - value < CLUSTER]
        vector = random.standard_normal(len(matrix))
        # A little off the eigenvalue, so that the equations can be solved.
        shifted = whole - (value + (k + 1) * 4 * np.finfo(float).eps) * np.eye(len(matrix))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            for other in near * 2:
                vector -= other * (other @ vector)
            vector /= np.linalg.norm(vector)
        vectors.append(vector)
    return values * norm, basis @ np.array(vectors).reshape(len(values), len(matrix)).T
