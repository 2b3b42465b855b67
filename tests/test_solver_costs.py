"""Tests that batched non-negative least squares solves return exact solutions."""

import numpy as np
import pytest

from reelwise.kernels.nnls import solve_nonnegative

pytestmark = pytest.mark.filterwarnings("error::RuntimeWarning")


@pytest.mark.parametrize("rank", [1, 5, 30])
@pytest.mark.parametrize("n_rows", [1, 7, 29, 40])
def test_small_regressions_are_solved_in_batch(n_rows, rank, monkeypatch):
    rng = np.random.default_rng(0)
    inputs = rng.integers(0, 4, (600, n_rows, rank)) * rng.random((600, 1, rank))
    targets = rng.random((600, n_rows)) * 5
    penalties = rng.choice([1e-3, 0.1, 5], 600)
    original_solve = np.linalg.solve

    def solve_with_batch_limit(systems, rhs):
        assert len(systems) < 100
        return original_solve(systems, rhs)

    monkeypatch.setattr(np.linalg, "solve", solve_with_batch_limit)
    x = solve_nonnegative(inputs, targets, penalties)
    gradients = (
        np.vecmat(np.matvec(inputs, x) - targets, inputs) + penalties[:, None] * x
    )
    assert np.minimum(gradients, x) == pytest.approx(0, abs=1e-7)
