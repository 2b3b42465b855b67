"""Batched non-negative least squares (NNLS) with ridge regularization."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_TOLERANCE = 1e-10
_MAX_FULL_EXCHANGES = 3

# Below this batch size, solving the systems individually is faster.
_MIN_VECTORIZED_SYSTEMS = 96


def solve_nonnegative(
    inputs: np.ndarray,
    targets: np.ndarray,
    ridges: np.ndarray,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Minimize |Ax - t|^2 + ridge |x|^2 subject to x >= 0 for each (A, t, ridge) in the batch.

    An optional ``prior`` matrix P adds x'Px to every loss.
    """
    _, n_rows, rank = inputs.shape
    if n_rows < rank and prior is None:
        return _block_principal_pivoting(_solve_dual, inputs, targets, ridges)
    # Without the copy, A'A would dispatch to a routine that is slow on small matrices.
    grams = inputs.mT @ inputs.copy()
    if prior is not None:
        grams += prior
    return _block_principal_pivoting(
        _solve_primal, grams, np.matvec(inputs.mT, targets), ridges
    )


def _block_principal_pivoting(
    solver: Callable[..., np.ndarray], *solver_args: np.ndarray
) -> np.ndarray:
    """Solve a batch of NNLS problems by block principal pivoting (Kim and Park, 2011).

    ``solver`` returns the value of each ``free`` variable (initially all of them) and the scaled
    negative gradient for the others. Infeasible variables are exchanged until none remain. A
    problem that stops improving falls back to single exchanges, which can only cycle on rounding
    error; the tolerance grows gradually until it absorbs that error.
    """
    candidate = solver(*solver_args)
    solutions = np.maximum(candidate, 0.0)
    free = np.ones(candidate.shape, bool)
    unsolved = np.arange(len(free))
    min_infeasible = np.full(len(free), free.shape[1] + 1)
    exchanges_left = np.full(len(free), _MAX_FULL_EXCHANGES)
    tolerance = _TOLERANCE
    infeasible = candidate < -tolerance
    while len(pending := np.flatnonzero(infeasible.any(axis=1))):
        unsolved, free, infeasible = (
            unsolved[pending],
            free[pending],
            infeasible[pending],
        )
        n_infeasible = infeasible.sum(axis=1)
        exchanges_left = np.where(
            n_infeasible < min_infeasible[pending],
            _MAX_FULL_EXCHANGES,
            exchanges_left[pending] - 1,
        )
        min_infeasible = np.minimum(min_infeasible[pending], n_infeasible)
        if exchanges_left.min() < 0:
            infeasible[exchanges_left < 0] &= (
                infeasible[exchanges_left < 0].cumsum(axis=1) == 1
            )
        free ^= infeasible
        tolerance *= 1.01
        mask = free.astype(float)
        candidate = solver(*(arg.take(unsolved, axis=0) for arg in solver_args), mask)
        solutions[unsolved] = np.maximum(candidate, 0.0) * mask
        infeasible = candidate * (2 * mask - 1) < -tolerance
    return solutions


def _solve_primal(
    grams: np.ndarray,
    pulls: np.ndarray,
    ridges: np.ndarray,
    free: np.ndarray | None = None,
) -> np.ndarray:
    """Solve the normal equations, with right-hand sides ``pulls``, where ``free`` is 1.

    The entries for the other variables hold the negative gradient, scaled by the ridge penalty.
    """
    if free is None:
        return _solve_ridge(grams, pulls, ridges)
    solutions = _solve_ridge(
        grams * np.einsum("ni,nj->nij", free, free), pulls * free, ridges
    )
    return (
        solutions + (1 - free) * (pulls - np.matvec(grams, solutions)) / ridges[:, None]
    )


def _solve_dual(
    inputs: np.ndarray,
    targets: np.ndarray,
    ridges: np.ndarray,
    free: np.ndarray | None = None,
) -> np.ndarray:
    """Solve the equivalent dual form (one equation per row), which is much cheaper for few rows."""
    masked_inputs = (
        inputs.copy() if free is None else np.einsum("nij,nj->nij", inputs, free)
    )
    return np.matvec(
        inputs.mT, _solve_ridge(masked_inputs @ inputs.mT, targets, ridges)
    )


def _solve_ridge(
    systems: np.ndarray, rhs: np.ndarray, ridges: np.ndarray
) -> np.ndarray:
    """Solve positive semidefinite ``systems`` with a ridge penalty added to their diagonals.

    LAPACK call overhead exceeds the arithmetic for a small system, so the Cholesky factorization
    is vectorized across the batch.
    """
    n_systems, size = rhs.shape
    if n_systems < _MIN_VECTORIZED_SYSTEMS:
        systems = systems.copy()
        np.einsum("nii->ni", systems)[:] += ridges[:, None]
        return np.linalg.solve(systems, rhs[:, :, None])[:, :, 0]
    upper = np.empty((size, size + 1, n_systems))
    upper[:, size] = rhs.T
    for i in range(size):
        row = upper[i, i:]
        row[:-1] = systems[:, i, i:].T
        row -= np.einsum("kin,kn->in", upper[:i, i:], upper[:i, i])
        row[0] = np.maximum(row[0], 0.0) + ridges
        row *= 1 / np.sqrt(row[0])
    solutions = upper[:, size]
    for i in reversed(range(size)):
        solutions[i] -= np.einsum(
            "kn,kn->n", upper[i, i + 1 : size], solutions[i + 1 :]
        )
        solutions[i] /= upper[i, i]
    return np.ascontiguousarray(solutions.T)
