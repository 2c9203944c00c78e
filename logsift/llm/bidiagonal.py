"""Singular values and right singular vectors of one small square matrix.

The matrix is made bidiagonal by Householder reflections.  The differential
quotient-difference algorithm with shifts (dqds) then finds its singular
values, the small ones as accurately as the large ones, and twisted
factorisations give a vector for each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Values closer than this, relative to their size, count as a cluster whose vectors are made orthogonal.
_CLUSTER = 1e-3


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and V of ``matrix`` = U B V'; V has the reflections from the right."""
    left = np.array(matrix, float)
    size = len(left)
    right = np.eye(size)

    def reflection(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for i in range(size):
        v = reflection(left[i:, i])
        left[i:] -= 2 * np.outer(v, v @ left[i:])
        if i + 2 < size:
            v = reflection(left[i, i + 1 :])
            left[:, i + 1 :] -= 2 * np.outer(left[:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(left).copy(), np.diag(left, 1).copy(), right


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One quotient-difference transform: new q and e, and the differences on the way."""
    d = q[0] - shift
    new_q, new_e, differences = [], [], [d]
    for ei, following in zip(e, q[1:]):
        new_q.append(d + ei)
        ratio = following / new_q[-1]
        new_e.append(ei * ratio)
        d = d * ratio - shift
        differences.append(d)
    return [*new_q, d], new_e, differences


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first.

    The shift is the reciprocal of the sum of reciprocal differences.  That is
    Newton's step from zero, and it never passes the smallest value.
    """
    found: list[float] = []
    parts = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, taken = parts.pop()
        while len(q) > 1:
            cut = next((i for i, ei in enumerate(e) if ei <= EPS**2 * (taken + q[i])), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], taken))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            q, e, differences = _dqds(q, e, 0.0)
            if min(differences) <= 0:
                continue
            shift = 1 / sum(1 / d for d in differences)
            shifted = _dqds(q, e, shift)
            if min(shifted[2]) >= 0:
                q, e, taken = shifted[0], shifted[1], taken + shift
        found.append(taken + q[0])
    return np.sort(found)[::-1]


def _twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float):
    """Unit eigenvectors of B'B for one eigenvalue, one for each place to join the factorisations.

    The factorisation from the top and the one from the bottom meet where
    their remainder is smallest; that vector comes first.
    """
    size, tiny = len(diagonal), np.finfo(float).tiny
    q, ratio = diagonal**2, above / diagonal[:-1]
    down, up = np.zeros(size - 1), np.zeros(size - 1)
    s, p = np.full(size, -value), np.full(size, q[-1] - value)
    for i in range(size - 1):
        down[i] = q[i] * ratio[i] / ((s[i] + q[i]) or tiny)
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    for i in range(size - 2, -1, -1):
        part = q[i] / ((q[i] * ratio[i] ** 2 + p[i + 1]) or tiny)
        up[i] = ratio[i] * part
        p[i] = p[i + 1] * part - value
    for k in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(size)
        z[k] = 1
        for i in range(k - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, size - 1):
            z[i + 1] = -up[i] * z[i]
        length = np.linalg.norm(z)
        if np.isfinite(length):
            yield z / length


def _part_vectors(diagonal: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values and their vectors (columns) of a bidiagonal matrix without zeros above."""
    values = squared_singular_values(diagonal, above)
    vectors = np.zeros((len(diagonal), len(diagonal)))
    for i, value in enumerate(values):
        near = vectors[:, :i][:, values[:i] - value <= _CLUSTER * values[:i]]
        for vector in _twisted_vectors(diagonal, above, value):
            # Vectors of nearly equal values may point the same way; another place to join gives a new one.
            for _ in range(2):
                vector = vector - near @ (near.T @ vector)
            length = np.linalg.norm(vector)
            if length > 0.1:
                break
        vectors[:, i] = vector / length
    return values, vectors


def right_singular_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, largest first, and its right singular vectors as columns."""
    diagonal, above, right = bidiagonalised(matrix)
    size = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not size:
        return np.zeros(len(diagonal)), right
    # A zero on the diagonal would end the factorisations; one far below rounding does not change the result.
    diagonal = np.where(np.abs(diagonal) < EPS**2 * size, EPS**2 * size, diagonal)
    ends = [*(np.flatnonzero(np.abs(above) <= EPS * size) + 1), len(diagonal)]
    values, vectors, begin = np.zeros(len(diagonal)), np.zeros(right.shape), 0
    for end in ends:
        part = slice(begin, end)
        values[part], vectors[part, part] = _part_vectors(diagonal[part], above[begin : end - 1])
        begin = end
    order = np.argsort(-values, kind="stable")
    return values[order], right @ vectors[:, order]
