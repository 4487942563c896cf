"""The leading eigenvectors of a symmetric matrix of a few thousand rows at most."""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and basis ``q`` with ``matrix = q @ t @ q.T``, by reflections."""
    t, q = np.array(matrix, float), np.eye(len(matrix))
    for k in range(len(t) - 2):
        largest = np.abs(t[k + 2 :, k]).max()
        if largest <= EPSILON**2 * np.abs(t).max():
            continue
        mirror = t[k + 1 :, k] / largest
        length = np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] += length
        mirror /= np.linalg.norm(mirror)
        rest = t[k + 1 :, k + 1 :]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        t[k + 1 :, k] = t[k, k + 1 :] = 0
        t[k + 1, k] = t[k, k + 1] = -length * largest
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(t).copy(), np.diag(t, -1).copy(), q


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling.

    The signs of the matrix's leading minors tell how many eigenvalues lie below a number, which
    halves the interval of every wanted eigenvalue until it holds no other number.
    """
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = EPSILON**2 * max(np.abs([low[0], high[0]]).max(), np.finfo(float).tiny)
    wanted = len(diagonal) - np.arange(count)  # how many eigenvalues are at most the wanted one
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for value, left in zip(diagonal, np.append(0, side)):
            pivot = value - middle - left**2 / pivot
            pivot[np.abs(pivot) < tiny] = -tiny
            below += pivot < 0
        high = np.where(below >= wanted, middle, high)
        low = np.where(below >= wanted, low, middle)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out. Vectors come from solving with the
    shifted tridiagonal matrix again and again; those of close eigenvalues are kept at right angles.
    The largest entry of each is positive.
    """
    diagonal, side, q = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, side, min(count, len(diagonal)))
    size = max(np.abs(diagonal).max(initial=0), np.abs(side).max(initial=0))
    values = values[values > len(diagonal) * EPSILON * size]
    t = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    random = np.random.default_rng(0)
    found = np.empty((len(diagonal), 0))
    for i, value in enumerate(values):
        close = found[:, np.abs(values[:i] - value) < 1e-3 * size]
        # Equal eigenvalues get shifts a little apart, and no shift makes the matrix singular.
        shifted = t - (value + (i + 1) * 4 * EPSILON * size) * np.eye(len(t))
        vector = random.normal(size=len(t))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= close @ (close.T @ vector)
            vector /= np.linalg.norm(vector)
        found = np.column_stack([found, vector])
    vectors = q @ found
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]) if len(values) else 1.0
    return values, vectors * signs
