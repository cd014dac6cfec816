"""Eigenvectors of a symmetric matrix to more than double precision.

Cheap single-precision eigenvectors are corrected by iterations that only multiply
matrices (Ogita and Aishima, 2018), carried out in numpy's extended precision; each
doubles the number of right digits. Eigenvalues that lie too close together to tell
their vectors apart are solved again as a small matrix of their own (the same authors,
2019): less their mean, what sets them apart is no longer small beside them.
"""

from __future__ import annotations

import numpy as np

EXTENDED = np.longdouble
MOST_ROUNDS = 40


def _corrected(a: np.ndarray, x: np.ndarray, closest: float) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One correction of the columns of ``x``: the new columns and their eigenvalues, the
    distance below which eigenvalues cannot be told apart, and the size of the change."""
    r = np.eye(len(a), dtype=EXTENDED) - x.T @ x
    s = x.T @ (a @ x)
    s = (s + s.T) / 2  # rounding must not tilt close vectors towards each other
    values = np.diag(s) / (1 - np.diag(r))
    unsure = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(r.astype(float)))
    unsure = max(unsure, closest)
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > unsure
    e = np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
    return x + x @ e, values, unsure, float(np.abs(e).max())


def _clusters(values: np.ndarray, unsure: float) -> list[np.ndarray]:
    order = np.argsort(values)
    ends = np.flatnonzero(np.diff(values[order]) > unsure) + 1
    return [c for c in np.split(order, ends) if len(c) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and their unit eigenvectors as columns, in extended precision.

    The vectors of equal eigenvalues are any orthonormal basis of their space. A matrix
    of zeros has the unit vectors, one without rows has none."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(size, EXTENDED), np.eye(size, dtype=EXTENDED)
    a = matrix.astype(EXTENDED) / scale
    exact = size * np.finfo(EXTENDED).eps
    # Dividing by a smaller distance would leave errors of more than rounding.
    closest = float(np.sqrt(exact))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(EXTENDED)
    for _ in range(MOST_ROUNDS):
        x, values, unsure, change = _corrected(a, x, closest)
        for cluster in _clusters(values, unsure):
            own = x[:, cluster]
            inner = own.T @ (a @ own)
            inner = (inner + inner.T) / 2 - np.eye(len(cluster), dtype=EXTENDED) * np.trace(inner) / len(cluster)
            if np.abs(inner - np.diag(np.diag(inner))).max() > exact:
                x[:, cluster] = own @ eigenvectors(inner)[1]
                change = 1.0
        if change <= closest / size:  # the error left is its square
            break
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values)
    return values[order] * scale, x[:, order]
