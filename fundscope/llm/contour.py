"""The largest eigenvalues of a symmetric matrix by contour integration.

A contour around an interval of the real axis turns solves with the shifted
matrix into a projection onto the eigenvectors of that interval.  A small
Rayleigh-Ritz problem then separates them.  The signs of the pivots of a
shifted matrix (its inertia) count the eigenvalues above the shift, which both
places the interval and proves that none of it was missed.
"""

from __future__ import annotations

import numpy as np

POINTS = 16  # quadrature nodes on the upper half of the contour
ROUNDS = 60
CLOSE = 1e-4  # eigenvalues nearer than this, relative to the largest, share an interval


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = 0, np.inf
    for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def interval_components(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues in ``(low, high)``, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    centre, radius = (low + high) / 2, (high - low) / 2
    # One inverse for each node serves all rounds.
    solves = np.linalg.inv((centre + radius * turns)[:, None, None] * np.eye(size) - matrix)
    projection = np.einsum("n,nij->ij", weights * radius * turns, solves).real / 2
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    scale = np.abs(matrix).sum(axis=1).max()
    best = np.inf
    for _ in range(ROUNDS):
        basis = np.linalg.qr(projection @ basis)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        found = values[inside], basis[:, inside]
        error = np.linalg.norm(matrix @ found[1] - found[1] * found[0]) / scale
        if len(inside) == count and error < 1e-14 or len(inside) == count and error >= best / 2 and best < 1e-11:
            return found
        best = min(best, error) if len(inside) == count else np.inf
    raise ArithmeticError(f"{len(inside)} of {count} eigenvalues found between {low} and {high}")


def largest_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues (all, if fewer), falling, and their unit eigenvectors as columns.

    Bisection by inertia finds where the eigenvalues lie.  Each gets its own
    interval, ending halfway to its neighbours; those too close to tell apart share one.
    """
    count = min(count, len(matrix))
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not count or not reach:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    parts = tridiagonal(matrix)

    def place(rank: int) -> float:
        """The eigenvalue of this rank from the top, roughly; a value below all others after the last."""
        low, high = -2 * reach, 2 * reach
        while rank <= len(matrix) and high - low > CLOSE * reach / 100:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(*parts, middle) >= rank else (low, middle)
        return low

    values, vectors, high, here = [], [], 2 * reach, place(1)
    found = 0
    while found < count:
        last, rank = here, found + 2
        while last - (below := place(rank)) <= CLOSE * reach:
            last, rank = below, rank + 1
        low = (last + below) / 2
        # A contour as close above the group as it is below keeps its neighbours at a distance.
        top = min(high, here + (last - low))
        inside = count_above(*parts, low) - count_above(*parts, top)
        part = interval_components(matrix, low, top, inside)
        values.append(part[0])
        vectors.append(part[1])
        found, high, here = found + inside, low, below
    return np.concatenate(values)[:count], np.hstack(vectors)[:, :count]
