"""Principal axes of a growing set of vectors, kept up by rank-one updates."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# A last step this small leaves an error near its square.
CLOSE = 1e-6


def _secular_roots(d: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``d[i] - root[j]`` for the roots of 1 + sum(w / (d - x)) = 0.

    ``d`` rises strictly and ``w`` is positive, so one root lies above each d,
    below the next.  A root is sought as its distance from the nearer of the two,
    which keeps small differences exact.  Each step solves the equation with the
    two neighbouring poles alone, and halves the bracket where that leaves it.
    """
    top = np.append(d[1:], d[-1] + w.sum())
    gap = top - d
    middle = 1 + (w[:, None] / (d[:, None] - (d + gap / 2))).sum(0)
    upper = (middle < 0) & (np.arange(len(d)) < len(d) - 1)
    apart = d[:, None] - np.where(upper, top, d)
    low = np.where(upper, -gap / 2, np.where(middle < 0, gap / 2, 0))
    high = np.where(upper, 0, np.where(middle < 0, gap, gap / 2))
    earlier = np.where(np.tri(len(d), dtype=bool).T, w[:, None], 0)
    left, right = np.where(upper, -gap, 0), np.where(upper, 0, gap)
    x = (low + high) / 2
    for _ in range(60):
        near = 1 / (apart - x)
        f = 1 + w @ near
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        near *= near
        slope, psi = w @ near, np.einsum("ij,ij->j", earlier, near)
        a, b = left - x, right - x
        c = f - a * psi - b * (slope - psi)
        p, q = (a + b) * f - a * b * slope, a * b * f
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        new = x + np.where(p > 0, 2 * q / (p + root), (p - root) / (2 * c))
        new = np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)
        done = (np.abs(new - x) <= CLOSE * np.abs(new)).all()
        x = new
        if done:
            break
    return apart - x


class Spectrum:
    """Count, mean and eigenvectors of the scatter of vectors seen so far.

    ``values`` rise and belong to the columns of ``vectors``.
    """

    def __init__(self, size: int):
        self.n, self.mean = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, x: np.ndarray) -> None:
        """Take in one vector, centred on the mean of the earlier ones."""
        apart = x - self.mean
        self.n += 1
        self.mean = self.mean + apart / self.n
        if self.n > 1:
            self.update(apart * np.sqrt((self.n - 1) / self.n))

    def merge(self, n: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        """Take in another set of vectors by its count, mean and scatter."""
        for value, vector in zip(values, vectors.T):
            if value > 0:
                self.update(np.sqrt(value) * vector)
        apart = mean - self.mean
        self.update(apart * np.sqrt(self.n / (self.n + n) * n))
        self.n += n
        self.mean = self.mean + apart * (n / self.n)

    def update(self, v: np.ndarray) -> None:
        """Add the product of ``v`` with itself to the scatter."""
        z = v @ self.vectors
        size = np.sqrt(z @ z)
        if not size:
            return
        close = 8 * EPS * max(self.values[-1], size * size)
        # Among equal values any axes will do: turn them so that one takes all of v.
        groups = np.flatnonzero(np.diff(self.values, prepend=-np.inf, append=np.inf) > close)
        for a, b in zip(groups, groups[1:]):
            if b - a > 1:
                mirror = z[a:b].copy()
                length = np.sqrt(mirror @ mirror)
                mirror[-1] += np.copysign(length, mirror[-1])
                if scale := mirror @ mirror:
                    part = self.vectors[:, a:b]
                    self.vectors[:, a:b] = part - np.outer(part @ mirror, 2 / scale * mirror)
                    z[a:b], z[b - 1] = 0, -np.copysign(length, z[b - 1])
        # Axes that v hardly touches stay as they are.
        use = np.flatnonzero(np.abs(z) * size > close)
        if not len(use):
            return
        d = self.values[use]
        with np.errstate(all="ignore"):
            apart = _secular_roots(d, z[use] ** 2)
        # Weights for which these roots are exact keep the new axes at right angles.
        i = np.arange(len(use))
        ratio = -apart
        others = d[None, :] - d[:, None]
        ratio[:, :-1] /= np.where(i[None, :-1] < i[:, None], others[:, :-1], others[:, 1:])
        weight = np.copysign(np.sqrt(np.abs(ratio.prod(1))), z[use])
        turn = weight[:, None] / apart
        turn /= np.sqrt((turn * turn).sum(0))
        self.vectors[:, use] = self.vectors[:, use] @ turn
        self.values[use] = d - np.diagonal(apart)
        if len(use) < len(z):
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]
