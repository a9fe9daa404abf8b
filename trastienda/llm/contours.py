"""FEAST eigensolver (Polizzi, 2009) for symmetric matrices, with spectrum slicing.

The contour integral of the resolvent around a circle is the projector onto the eigenvectors whose
eigenvalues lie inside it. Quadrature reduces the integral to a few linear solves with complex
shifts, and Rayleigh-Ritz extracts the eigenpairs from a projected random block. Sylvester's law of
inertia gives each interval's eigenvalue count in advance, so none can be missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_QUADRATURE_NODES = 12
_MAX_PASSES = 20
# An interval is bisected while it has more than this many eigenvalues in or near it.
_BLOCK_SIZE = 6
# Minimum interval width for bisection and the zero threshold, both relative to the matrix norm.
_NARROWEST, _NEGLIGIBLE = 1e-6, 1e-11
_EPSILON = np.finfo(float).eps


class Interval(NamedTuple):
    """A spectral interval with `inside` eigenvalues in it and `nearby` within twice its radius."""

    low: float
    high: float
    inside: int
    nearby: int


class InertiaCounter:
    """Counts a matrix's eigenvalues above a given shift without computing them."""

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix.copy()
        self._diagonal = [matrix[0, 0]]
        self._squares_beside = [0.0]
        # Reduce to tridiagonal form with Householder reflections, which preserve the eigenvalues.
        while len(submatrix) > 1:
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            norm = np.linalg.norm(reflector)
            if norm:
                reflector[0] += np.copysign(norm, reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = np.outer(
                    2 * reflector, product - (reflector @ product) * reflector
                )
                submatrix -= update + update.T
            self._diagonal.append(submatrix[0, 0])
            self._squares_beside.append(norm**2)

    def above(self, *shifts: float) -> np.ndarray:
        """Count the eigenvalues above each shift from the shifted matrix's positive LDL pivots."""
        shifts = np.array(shifts)
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        for diagonal, off_diagonal_sq in zip(self._diagonal, self._squares_beside):
            pivots = diagonal - shifts - off_diagonal_sq / pivots
            pivots[np.abs(pivots) < _EPSILON**2] = -(_EPSILON**2)
            counts += pivots > 0
        return counts


def find_leading_intervals(matrix: np.ndarray, num_eigenvalues: int) -> list[Interval]:
    """Return intervals containing the largest positive eigenvalues, in descending order.

    The matrix must have unit Frobenius norm. The intervals may contain more than `num_eigenvalues`
    eigenvalues to avoid splitting a cluster.
    """
    inertia = InertiaCounter(matrix)

    def bisect_interval(low: float, high: float) -> Iterator[Interval]:
        width = high - low
        counts_above = inertia.above(
            low - width / 2, low, high, high + width / 2
        ).tolist()
        inside = counts_above[1] - counts_above[2]
        nearby = counts_above[0] - counts_above[3]
        if not inside or counts_above[2] >= num_eigenvalues:
            return
        if nearby <= _BLOCK_SIZE or width <= _NARROWEST:
            yield Interval(low, high, inside, nearby)
            return
        # With more grid cells than eigenvalues, at least one cell is empty. Splitting there keeps
        # the boundary away from every eigenvalue.
        grid = np.linspace(low + width / 4, high - width / 4, inside + 2)
        candidates = ((grid[:-1] + grid[1:]) / 2)[np.diff(inertia.above(*grid)) == 0]
        split_point = float(
            candidates[np.argmin(np.abs(candidates - (low + high) / 2))]
        )
        yield from bisect_interval(split_point, high)
        yield from bisect_interval(low, split_point)

    return list(bisect_interval(_NEGLIGIBLE, 1.25))


def compute_eigenpairs(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in the interval and their eigenvectors as rows.

    The matrix must have unit Frobenius norm.

    Raises:
        ArithmeticError: If fewer than `interval.inside` eigenpairs converge.
    """
    centre = (interval.low + interval.high) / 2
    radius = (interval.high - interval.low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    # Integrate over the upper semicircle only, since the lower half is its complex conjugate.
    offsets = radius * np.exp(0.5j * np.pi * (nodes + 1))
    identity = np.eye(len(matrix))
    tolerance = 16 * np.sqrt(len(matrix)) * _EPSILON

    block = np.random.default_rng(0).standard_normal((len(matrix), interval.nearby))
    for _ in range(_MAX_PASSES):
        projected = sum(
            weight
            / 2
            * (
                offset * np.linalg.solve((centre + offset) * identity - matrix, block)
            ).real
            for weight, offset in zip(weights, offsets)
        )
        basis = np.linalg.qr(projected).Q
        ritz_values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ rotation
        distances = np.abs(ritz_values - centre)
        distances[
            np.linalg.norm(matrix @ block - block * ritz_values, axis=0) > tolerance
        ] = np.inf
        selected = np.argsort(distances)[: interval.inside]
        if distances[selected].max() <= radius + tolerance:
            return ritz_values[selected], block[:, selected].T
    raise ArithmeticError(f"not all eigenvalues of {interval} converged")
