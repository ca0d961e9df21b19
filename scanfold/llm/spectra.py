"""Incrementally maintain the eigendecomposition of a scatter matrix using rank-one updates.

Adding ``z z^T`` to a diagonal matrix moves its eigenvalues to the roots of the *secular equation*
``1 + sum(z_j^2 / (d_j - lambda)) = 0`` (Bunch, Nielsen and Sorensen, 1978). The roots are found by rational
interpolation (Li, "Solving secular equations stably and efficiently", 1993), and ``z`` is recomputed from them to
keep the eigenvectors orthogonal (Gu and Eisenstat, 1994). This code runs within a single task in ``whitening``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPSILON = np.finfo(float).eps

_MAX_ITERATIONS = 200


class Scatter(NamedTuple):
    """Summary of ``n`` vectors: their ``mean`` and a factor ``rows`` such that ``rows.T @ rows`` is their scatter matrix."""

    n: int
    mean: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Scatter:
        """Compute the scatter of a matrix's rows. The matrix may be empty."""
        mean = vectors.sum(axis=0) / max(len(vectors), 1)
        return cls(len(vectors), mean, vectors - mean)

    def added_to(self, n: int, mean: np.ndarray) -> Scatter:
        """Return the count and mean after merging with ``n`` other vectors, and the update rows for their scatter."""
        delta = self.mean - mean
        weight = self.n / max(n + self.n, 1)
        return Scatter(
            n + self.n,
            mean + weight * delta,
            np.vstack([self.rows, np.sqrt(n * weight) * delta]),
        )

    def joined(self, other: Scatter) -> Scatter:
        """Merge two scatters, using a QR decomposition to keep at most one row per dimension."""
        n, mean, rows = other.added_to(self.n, self.mean)
        return Scatter(n, mean, np.linalg.qr(np.vstack([self.rows, rows]), mode="r"))


class Spectrum(NamedTuple):
    """Summary of ``n`` vectors: their ``mean`` and their scatter matrix's ascending eigenvalues and row eigenvectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, n_dims: int) -> Spectrum:
        """Return the spectrum of an empty set of vectors."""
        return cls(0, np.zeros(n_dims), np.zeros(n_dims), np.eye(n_dims))

    def as_scatter(self) -> Scatter:
        """Convert to a ``Scatter`` with one row (rank-one term) per positive eigenvalue."""
        return Scatter(
            self.n,
            self.mean,
            (np.sqrt(self.values)[:, None] * self.vectors)[self.values > 0],
        )

    def absorbing(self, other: Scatter) -> Spectrum:
        """Return the merged spectrum, applying one rank-one update per row of ``other`` and one for the mean shift."""
        n, mean, rows = other.added_to(self.n, self.mean)
        values, vectors = self.values, self.vectors
        for row in rows:
            values, vectors = rank_one_update(values, vectors, row)
        return Spectrum(n, mean, values, vectors)


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs after adding ``row row^T`` to the matrix with the given eigenpairs.

    Eigenpairs along which ``row`` has a negligible component are *deflated*: they are left unchanged and excluded
    from the secular equation. For repeated eigenvalues, a Householder reflection first zeroes all but one component.
    """
    values, vectors, weights = values.copy(), vectors.copy(), vectors @ row
    norm = np.linalg.norm(weights)
    scale = max(values[-1], norm**2)
    tolerance = 8 * EPSILON * scale
    bounds = np.flatnonzero(np.diff(values, prepend=-np.inf, append=np.inf) > tolerance)
    for group in np.flatnonzero(np.diff(bounds) > 1):
        repeated = slice(bounds[group], bounds[group + 1])
        if np.linalg.norm(weights[repeated]) * norm > tolerance:
            _apply_householder_reflection(weights[repeated], vectors[repeated])
    active = np.flatnonzero(np.abs(weights) * norm > tolerance)
    if len(active):
        roots, rotation = _solve_secular(
            values[active] / scale, weights[active] / np.sqrt(scale)
        )
        values[active], vectors[active] = roots * scale, rotation @ vectors[active]
    order = np.argsort(values)
    return values[order], vectors[order]


def _apply_householder_reflection(weights: np.ndarray, vectors: np.ndarray) -> None:
    signed_norm = -np.copysign(np.linalg.norm(weights), weights[-1])
    normal = np.append(weights[:-1], weights[-1] - signed_norm)
    normal /= np.linalg.norm(normal)
    vectors -= 2 * np.outer(normal, normal @ vectors)
    weights[:-1], weights[-1] = 0, signed_norm


def _solve_secular(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of ``diag(poles) + weights weights^T``, for strictly increasing poles and nonzero weights."""
    pole_diffs = poles - poles[:, None]
    distances = _distances_to_roots(pole_diffs, weights**2)
    np.fill_diagonal(pole_diffs, -1)
    eigenvectors = (
        np.copysign(np.sqrt(np.prod(distances / pole_diffs, axis=0)), weights)
        / distances
    )
    return poles - distances.diagonal(), eigenvectors / np.linalg.norm(
        eigenvectors, axis=1, keepdims=True
    )


def _distances_to_roots(pole_diffs: np.ndarray, sq_weights: np.ndarray) -> np.ndarray:
    """Return the matrix of pole j minus root i, solving for all roots at once. Root i lies between poles i and i + 1.

    Each root is computed as an offset from the nearer of its two poles, so tiny distances keep full precision.
    """
    gaps = np.append(pole_diffs.diagonal(1), 2 * sq_weights.sum())
    use_next_pole = 1 + (1 / (pole_diffs - gaps[:, None] / 2)) @ sq_weights < 0
    use_next_pole[-1] = False
    poles = pole_diffs[np.arange(len(gaps)) + use_next_pole]
    left = np.where(use_next_pole, -gaps, 0)
    right = np.where(use_next_pole, 0, gaps)
    low = left
    high = right
    roots = (left + right) / 2
    left_mask = np.tri(len(gaps))
    for _ in range(_MAX_ITERATIONS):
        inverse = 1 / (poles - roots[:, None])
        residual = 1 + inverse @ sq_weights
        unconverged = np.abs(residual) > 8 * EPSILON * (
            1 + np.abs(inverse) @ sq_weights
        )
        low = np.where(residual < 0, roots, low)
        high = np.where(residual > 0, roots, high)
        unconverged &= high - low > 4 * EPSILON * np.abs(roots)
        if not unconverged.any():
            break
        # Approximate the poles on each side by the nearest one, matching value and derivative. This gives a quadratic.
        slopes = inverse * inverse
        left_slopes = slopes * left_mask
        delta_left = left - roots
        delta_right = right - roots
        term_left = delta_left * (left_slopes @ sq_weights)
        term_right = delta_right * ((slopes - left_slopes) @ sq_weights)
        weight_left = term_left * delta_left
        weight_right = term_right * delta_right
        quadratic = residual - term_left - term_right
        linear = quadratic * (left + right) + weight_left + weight_right
        constant = weight_left * right + weight_right * left
        sqrt_disc = np.sqrt(np.abs(linear**2 - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            estimate = np.where(
                linear > 0,
                2 * constant / (linear + sqrt_disc),
                (linear - sqrt_disc) / (2 * quadratic),
            )
        roots = np.where(
            unconverged,
            np.where((low < estimate) & (estimate < high), estimate, (low + high) / 2),
            roots,
        )
    return poles - roots[:, None]
