"""The leading eigenvectors of a covariance, with a proof of which is which.

For any shift s, the factors L D Lᵀ of V - s I have as many positive numbers in
D as V has eigenvalues above s.  Such counts slice the spectrum until each
leading eigenvalue lies alone in a small interval.  From there Rayleigh
quotient iteration triples its correct digits at every step, and counts on both
sides of the value that it finds certify its number.
"""

from __future__ import annotations

import numpy as np

HALVINGS = 36
STEPS = 60


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``v``."""
    v, size = v.copy(), len(v)
    beside = np.zeros(max(size - 1, 0))
    for k in range(size - 1):
        column = v[k + 1 :, k]
        length = np.linalg.norm(column)
        beside[k] = column[0] if k == size - 2 else -np.copysign(length, column[0])
        if length and k < size - 2:
            mirror = column.copy()
            mirror[0] -= beside[k]
            mirror /= np.linalg.norm(mirror)
            rest = v[k + 1 :, k + 1 :]
            image = 2 * rest @ mirror
            image -= (mirror @ image) * mirror
            rest -= np.outer(mirror, image) + np.outer(image, mirror)
    return np.diag(v).copy(), beside


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of L D Lᵀ."""
    least = np.finfo(float).tiny ** 0.5 * max(1.0, np.abs(diagonal).max(initial=0))
    pivot, above = np.ones_like(shifts), np.zeros(len(shifts), int)
    for value, link in zip(diagonal, np.append(0.0, beside)):
        pivot = value - shifts - link * link / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        above += pivot > 0
    return above


def _refined(v: np.ndarray, shift: float, close: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair next to ``shift`` whose vector is orthogonal to those in ``found``."""
    size, norm = len(v), np.abs(v).sum(axis=1).max()
    vector = np.random.default_rng(len(found)).normal(size=size)
    best, target = (np.inf, shift, vector), shift
    for _ in range(STEPS):
        for nudge in (0, 1, 2):
            try:
                vector = np.linalg.solve(v - (target + nudge * np.spacing(norm)) * np.eye(size), vector)
                break
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                continue
        for _ in range(2):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        value = vector @ v @ vector
        error = np.linalg.norm(v @ vector - value * vector)
        if error >= best[0] / 2 and best[0] < 1e-12 * norm:
            break
        best = min(best, (error, value, vector), key=lambda x: x[0])
        # Before the quotient is in its interval it could lead to another eigenvalue.
        target = value if abs(value - shift) <= close else shift
    return best[1], best[2]


def leading_components(v: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as rows.

    Equal eigenvalues get orthogonal vectors.  Raises ArithmeticError if the
    counts contradict the number of a value.
    """
    size, norm = len(v), np.abs(v).sum(axis=1).max(initial=0)
    number = np.arange(1, min(size, most) + 1)
    if not norm:
        return np.zeros(len(number)), np.eye(size)[: len(number)]
    matrix = tridiagonal(v / norm)
    low, high = np.full(len(number), -1.1), np.full(len(number), 1.1)
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        above = count_above(*matrix, middle) >= number
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    close = 4 * (high - low).max() + 64 * size * np.finfo(float).eps
    values, vectors = np.zeros(len(number)), np.zeros((len(number), size))
    for k, shift in enumerate((low + high) / 2):
        values[k], vectors[k] = _refined(v / norm, shift, close, vectors[:k])
    if (count_above(*matrix, values - close) < number).any() or (count_above(*matrix, values + close) >= number).any():
        raise ArithmeticError("an eigenvalue of the covariance could not be certified")
    order = np.argsort(-values, kind="stable")  # values that no double tells apart may come in any order
    return values[order] * norm, vectors[order]
