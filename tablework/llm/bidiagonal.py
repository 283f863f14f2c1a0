"""Singular values and right singular vectors of a small square matrix by way of a bidiagonal one."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonalised(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections turn ``r`` into ``U B V'``: the diagonal of B, the one above it, and V."""
    b, n = np.array(r, float), len(r)
    v = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        """Unit vector whose reflection leaves only the first entry of ``x``."""
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size else w

    for k in range(n):
        w = mirror(b[k:, k])
        b[k:, k:] -= 2 * np.outer(w, w @ b[k:, k:])
        if k < n - 2:
            w = mirror(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, bool]:
    """One shifted differential quotient-difference step, its least remainder, and whether all others are at least 0."""
    d, least = q[0] - shift, q[0] - shift
    new_q, new_e = [], []
    for k, link in enumerate(e):
        if d < 0:
            return q, e, d, False
        total = d + link
        new_q.append(total)
        if total == 0:  # the matrix falls apart here
            new_e.append(0.0)
            d = q[k + 1] - shift
        else:
            ratio = q[k + 1] / total
            new_e.append(link * ratio)
            d = d * ratio - shift
        least = min(least, d)
    new_q.append(d)
    return new_q, new_e, least, True


def _bottom_estimate(q: list[float], e: list[float]) -> float:
    """Least eigenvalue of the last two rows' squares."""
    a, b, c = q[-2] + e[-1], q[-1], q[-1] * e[-1]
    half = (a - b) / 2
    root = np.hypot(half, np.sqrt(c))
    return max(0.0, b - c / (half + root) if half + root > 0 else b - root)


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Singular values of a bidiagonal matrix in falling order, by shifted quotient-difference steps (dqds).

    The steps only add, multiply and divide numbers that aren't negative, so
    small values are as exact as large ones.  A shift beyond the least value
    is taken back and tried smaller.
    """
    q, e = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above]
    found, moved = [], 0.0
    while q:
        if len(q) == 1:
            found.append(q.pop() + moved)
        elif e[-1] <= (_EPS ** 2) * (moved + q[-1]) or e[-1] == 0:
            found.append(q.pop() + moved)
            e.pop()
        elif cut := next((k + 1 for k in range(len(e) - 1, -1, -1) if e[k] == 0), 0):
            # independent parts are solved apart
            part = singular_values(np.sqrt(np.array(q[cut:]) + 0.0), np.sqrt(np.array(e[cut:])))
            found.extend(part ** 2 + moved)
            q, e = q[:cut], e[:cut - 1]
        else:
            if 1.5 * q[0] < q[-1]:  # read from its other end the matrix has the same values; small ones at the end are found sooner
                q, e = q[::-1], e[::-1]
            shift = _bottom_estimate(q, e)
            for trial in range(4):
                new_q, new_e, least, complete = _sweep(q, e, shift)
                if complete and least >= 0:
                    break
                # failing only at the end, the remainder says how far the shift went beyond the least value
                shift = max(0.0, (shift + least) * (1 - 4 * _EPS)) if complete and trial == 0 else shift / 4 if trial < 2 else 0.0
            q, e, moved = new_q, new_e, moved + shift
    return np.sqrt(np.sort(np.maximum(found, 0))[::-1])


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors (columns) of a bidiagonal matrix for its singular ``values``.

    Each comes from a twisted factorisation of ``B'B - value^2``: factors from
    the top and from the bottom meet at the row with the least pivot.  Vectors
    of values that lie too close to tell apart are made orthogonal.
    """
    n = len(diagonal)
    main = diagonal ** 2 + np.append(0.0, above ** 2)
    side = diagonal[:-1] * above
    scale = max(main.max(initial=0.0), np.finfo(float).tiny)
    tiny = max(_EPS * _EPS * scale, np.finfo(float).tiny)
    vectors = np.zeros((n, len(values)))
    for j, value in enumerate(values):
        rest = main - value ** 2
        down, up = rest.copy(), rest.copy()
        for k in range(n - 1):
            down[k + 1] -= side[k] ** 2 / (down[k] if abs(down[k]) > tiny else tiny)
            i = n - 1 - k
            up[i - 1] -= side[i - 1] ** 2 / (up[i] if abs(up[i]) > tiny else tiny)
        at = int(np.argmin(np.abs(down + up - rest)))
        z = np.zeros(n)
        z[at] = 1.0
        for k in range(at - 1, -1, -1):
            z[k] = -side[k] * z[k + 1] / (down[k] if abs(down[k]) > tiny else tiny)
        for k in range(at, n - 1):
            z[k + 1] = -side[k] * z[k] / (up[k + 1] if abs(up[k + 1]) > tiny else tiny)
        vectors[:, j] = z / np.linalg.norm(z)
        close = [i for i in range(j) if values[i] ** 2 - value ** 2 <= 1e-5 * scale]
        if close:
            vectors[:, j] = _apart(vectors[:, close], vectors[:, j], main, side, value, scale)
    return vectors


def _apart(others: np.ndarray, z: np.ndarray, main, side, value, scale) -> np.ndarray:
    """``z`` made orthogonal to ``others``; inverse iteration finds another direction if little of it is left."""
    random = np.random.default_rng(others.shape[1])
    for _ in range(5):
        left = z - others @ (others.T @ z)
        size = np.linalg.norm(left)
        if size > 0.5:
            left -= others @ (others.T @ left)
            return left / np.linalg.norm(left)
        start = random.standard_normal(len(z)) if size < 1e-3 else left / size
        start -= others @ (others.T @ start)
        shifted = np.diag(main - value ** 2 + 4 * _EPS * scale) + np.diag(side, 1) + np.diag(side, -1)
        z = np.linalg.solve(shifted, start)
        z /= np.linalg.norm(z)
    return left / max(size, np.finfo(float).tiny)
