"""Singular values and right singular vectors of a small square matrix, to high relative accuracy.

The matrix is reduced to an upper bidiagonal one by Householder reflections. Its squared singular
values come from the shifted differential quotient-difference transform (dqds), which works on
squares of the entries and never subtracts what would cancel. Vectors come from twisted
factorisations of the tridiagonal Gram matrix, one value at a time.

Everything here is one matrix as wide as the vectors; the rows are reduced to it elsewhere.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = np.finfo(np.float64).eps


def _reflector(column: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection sends ``column`` to a multiple of the first axis."""
    normal = column / (np.abs(column).max() or 1.0)
    normal[0] += math.copysign(np.linalg.norm(normal), normal[0])
    return normal / (np.linalg.norm(normal) or 1.0)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal``, ``above`` and orthogonal ``right`` with ``matrix @ right`` = Q times the
    upper bidiagonal matrix of these two diagonals, for some orthogonal Q."""
    work = np.array(matrix, np.float64)
    size = len(work)
    right = np.eye(size)
    for k in range(size - 1):
        normal = _reflector(work[k:, k].copy())
        work[k:, k:] -= 2 * np.outer(normal, normal @ work[k:, k:])
        if k < size - 2:
            normal = _reflector(work[k, k + 1 :].copy())
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ normal, normal)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ normal, normal)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _safe_shift(q: np.ndarray, e: np.ndarray) -> float:
    """A lower bound of the smallest eigenvalue, close to it once the others are far.

    One pass of the transform carries the pivots and their first two derivatives by the shift.
    They give the sums of the inverse eigenvalues and of their squares, hence Laguerre's bound.
    """
    size, pivot, first, second = len(q), q[0], -1.0, 0.0
    inverses = squares = 0.0
    for k in range(size):
        whole = pivot + (e[k] if k < size - 1 else 0.0)
        if not whole > 0 or not pivot > 0:
            return 0.0
        slope, bend = first / whole, second / whole
        inverses -= slope
        squares += slope * slope - bend
        if k < size - 1:
            kept = q[k + 1] * e[k] / whole
            pivot, first, second = pivot * q[k + 1] / whole, kept * slope - 1, kept * (bend - 2 * slope * slope)
    spread = math.sqrt(max(0.0, (size - 1) * (size * squares - inverses * inverses)))
    bound = size / (inverses + spread)
    return bound if math.isfinite(bound) else 0.0


def _transform(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds step, or None if ``shift`` is above the smallest eigenvalue."""
    new_q, new_e, pivot = np.empty_like(q), np.empty_like(e), q[0] - shift
    for k in range(len(e)):
        if pivot < 0:
            return None
        new_q[k] = pivot + e[k]
        ratio = q[k + 1] / new_q[k] if new_q[k] else 0.0
        new_e[k] = e[k] * ratio
        pivot = pivot * ratio - shift
    if pivot < 0:
        return None
    new_q[-1] = pivot
    return new_q, new_e


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix, largest first."""
    found: list[float] = []
    # Parts of the matrix still to be solved, each with the sum of the shifts taken off it.
    parts = [(np.square(diagonal), np.square(above), 0.0)]
    while parts:
        q, e, taken = parts.pop()
        if len(q) == 1:
            found.append(taken + q[0])
            continue
        # An entry this small beside its neighbours changes no value in its last digit.
        cut = np.flatnonzero(e <= _EPS * _EPS * (taken + np.minimum(q[:-1], q[1:])))
        if len(cut):
            k = int(cut[-1]) + 1
            parts += [(q[:k], e[: k - 1], taken), (q[k:], e[k:], taken)]
            continue
        shift = _safe_shift(q, e)
        while (step := _transform(q, e, shift)) is None:
            # Rounding put the bound above the smallest value.
            shift = shift * (1 - 1e-3) if shift > _EPS * q.max() else 0.0
        parts.append((*step, taken + shift))
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers of the factorisations of the Gram matrix less ``value`` from above and from
    below, and the pivot left over where the two meet at each place."""
    q, e, size = np.square(diagonal), np.square(above), len(diagonal)
    main = q + np.concatenate([[0.0], e])
    off = diagonal[:-1] * above
    tiny = _EPS * _EPS * (main.max() or 1.0)
    down, up, meet = np.zeros(size - 1), np.zeros(size - 1), np.empty(size)
    # From above the rest of a pivot follows the stationary transform, from below the progressive one.
    rest = -value
    rests = np.empty(size)
    for k in range(size):
        rests[k] = rest
        pivot = q[k] + rest
        if k < size - 1:
            pivot = pivot or tiny
            down[k] = off[k] / pivot
            rest = rest * e[k] / pivot - value
    rest = q[-1] - value
    for k in range(size - 1, -1, -1):
        meet[k] = rests[k] + rest + value
        if k:
            pivot = (e[k - 1] + rest) or tiny
            up[k - 1] = off[k - 1] / pivot
            rest = rest * q[k - 1] / pivot - value
    return down, up, meet


def _vector(down: np.ndarray, up: np.ndarray, at: int) -> np.ndarray:
    vector = np.zeros(len(down) + 1)
    vector[at] = 1.0
    for k in range(at - 1, -1, -1):
        vector[k] = -down[k] * vector[k + 1]
    for k in range(at, len(up)):
        vector[k + 1] = -up[k] * vector[k]
    return vector / np.linalg.norm(vector)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, for squared singular ``values``, largest first.

    Vectors of close values are made orthogonal to each other. For values equal to the last
    digit, twists at other places give the further vectors; the one that fits best is taken.
    """
    size = len(diagonal)
    vectors = np.zeros((size, len(values)))
    band = np.diag(diagonal) + np.diag(above, 1)
    enough = 4 * size * _EPS * (values[0] or 1.0)
    start = 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > 1e-3 * values[j - 1]:
            start = j
        close = vectors[:, start:j]
        down, up, meet = _twisted(diagonal, above, value)
        least = math.inf
        for at in np.argsort(np.abs(meet), kind="stable"):
            vector = _vector(down, up, at)
            for _ in range(2):
                vector = vector - close @ (close.T @ vector)
                vector /= np.linalg.norm(vector) or 1.0
            wrong = float(np.linalg.norm(band.T @ (band @ vector) - value * vector))
            if wrong < least and vector.any():
                least, vectors[:, j] = wrong, vector
            if least <= enough:
                break
    return vectors


def right_singular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, largest first, and its right singular vectors
    as columns."""
    scale = float(np.abs(matrix).max()) or 1.0
    diagonal, above, right = bidiagonalise(matrix / scale)
    values = squared_singular_values(diagonal, above)
    return values * scale * scale, right @ right_vectors(diagonal, above, values)
