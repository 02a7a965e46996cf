"""Largest eigenpairs of a symmetric matrix by contour integration (FEAST).

An interval is chosen so that it holds the wanted eigenvalues and few others.
The integral of the resolvent around it, taken by quadrature, projects vectors
onto its eigenvectors; a Rayleigh-Ritz step extracts them, and both are repeated
until the residuals vanish. Counting signs of pivots (inertia) says how many
eigenvalues the interval holds, so that none is missed.
"""

from __future__ import annotations

import numpy as np

CONTOUR_POINTS = 8
MAX_ROUNDS = 40


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues greater than ``shift``.

    Symmetric elimination with pivots of one or two rows keeps the signs of
    the eigenvalues of ``matrix - shift``.
    """
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        off = np.abs(rest - np.diag(np.diag(rest)))
        at, (i, j) = int(diagonal.argmax()), divmod(int(off.argmax()), len(rest))
        if not max(diagonal[at], off[i, j]):
            break
        pivot = [at] if diagonal[at] >= 0.64 * off[i, j] else [i, j]
        block = rest[np.ix_(pivot, pivot)]
        positive += int((np.linalg.eigvalsh(block) > 0).sum())
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return positive


def _interval(matrix: np.ndarray, wanted: int, least: float, most: float) -> tuple[float, float, int]:
    """Bounds around the ``wanted`` largest eigenvalues, and how many eigenvalues lie inside."""
    low, high = least, most
    while high - low > 1e-3 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) else (low, middle)
    top = high + 0.01 * (most - least)
    inside, outside, held = least, high, count_above(matrix, least)
    # A few more than wanted do no harm; equal eigenvalues cannot be told apart anyway.
    while held > wanted + 2 and outside - inside > 1e-9 * high:
        middle = (inside + outside) / 2
        found = count_above(matrix, middle)
        if found >= wanted:
            inside, held = middle, found
        else:
            outside = middle
    return inside, top, held


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues in falling order, and unit eigenvectors as columns.

    ``matrix`` is symmetric and has no negative eigenvalues. Those that are
    zero to working precision are left out, so fewer pairs may come back.
    """
    size = len(matrix)
    most = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    least = most * size * np.finfo(float).eps * 4
    wanted = min(wanted, count_above(matrix, least)) if most else 0
    if not wanted:
        return np.empty(0), np.empty((size, 0))
    low, high, held = _interval(matrix, wanted, least, most)
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(0.5j * np.pi * (1 + points))
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * held + 4)))
    for _ in range(MAX_ROUNDS):
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights, strict=True):
            shifted = (centre + radius * turn) * np.eye(size) - matrix
            projected += 0.5 * weight * (radius * turn * np.linalg.solve(shifted, basis.astype(complex))).real
        frame, _ = np.linalg.qr(projected)
        values, turned = np.linalg.eigh(frame.T @ matrix @ frame)
        basis = frame @ turned
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        found = np.flatnonzero((values > low) & (errors <= most * size * np.finfo(float).eps * 4))
        if len(found) == held:
            best = found[::-1][:wanted]
            return values[best], basis[:, best]
    raise ArithmeticError(f"found {len(found)} of {held} eigenvalues above {low}")
