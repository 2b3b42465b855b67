"""Ridge regressions of one block of ratings against the fixed factors.

Each id has an augmented matrix with one row per rating: the fixed factor vector followed by the
rating, scaled by the square root of the rating's weight. Its *moments* are the Gram matrix of that
matrix. Partial moments are additive, so a hot key too large for one block can be split across many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelwise.kernels.arrays import to_lists, to_matrix
from reelwise.kernels.nnls import solve_nonnegative

_MAX_ROWS_PER_BATCH = 8192
_MAX_IDS_PER_BATCH = 1024
_SIZE_BUCKETS_PER_DOUBLING = 4

# For one RidgeSpec: the inputs, indexed by (id, reg_param, rating, factor), and their targets.
_Regressions = tuple[np.ndarray, np.ndarray]

FIT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_ratings": pa.int64(),
        "features": pa.list_(pa.float64()),
        "squared_error": pa.float64(),
        "own_penalty": pa.float64(),
        "held_penalty": pa.float64(),
        "moments": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class RidgeSpec:
    """Spec for one factor vector x of length ``rank`` per value in ``reg_params``, concatenated.

    The penalty is reg_param * |x|^2 per rating, plus x'Px if a ``prior`` matrix P is given.
    """

    rank: int
    reg_params: Sequence[float]
    prior: np.ndarray | None = None


def fit_block(
    block: pa.Table,
    fixed_factors: np.ndarray,
    factor_idx: np.ndarray,
    layout: Sequence[RidgeSpec],
    with_losses: bool = True,
) -> pa.Table:
    """Solve the ids fully contained in this block and return partial moments for the rest.

    ``factor_idx`` maps each row of ``block`` to its vector in ``fixed_factors``.
    """
    order = np.argsort(block["id"].to_numpy())
    factors_by_spec = _split_by_layout(fixed_factors, layout, lambda rank: (rank,))
    ratings = block["rating"].to_numpy()
    sqrt_weights = np.sqrt(block["weight"].to_numpy())
    ids, sizes = np.unique(block["id"].to_numpy(), return_counts=True)
    starts = np.cumsum(sizes) - sizes
    counts = np.add.reduceat(block["copies"].to_numpy()[order], starts)
    is_complete = block["pieces"].to_numpy()[order[starts]] == 1

    def build_regressions(batch: np.ndarray) -> Iterator[_Regressions]:
        offsets = np.arange(sizes[batch].max())
        is_rating = offsets < sizes[batch, None]
        row = order[starts[batch, None] + offsets * is_rating]
        scale = sqrt_weights[row] * is_rating
        batch_factor_idx = factor_idx[row]
        targets = (ratings[row] * scale)[:, None, :]
        # Most weights are 1, so only scale the rows that need it.
        id_idx, rating_idx = np.nonzero(scale != 1)
        for factors in factors_by_spec:
            inputs = (
                factors[batch_factor_idx].swapaxes(1, 2).astype(np.float64, order="C")
            )
            inputs[id_idx, :, rating_idx] *= scale[id_idx, rating_idx, None, None]
            yield inputs, targets.repeat(factors.shape[1], axis=1)

    fits = [FIT_SCHEMA.empty_table()]
    for batch in _batch_by_size(np.flatnonzero(is_complete), sizes):
        fits.append(
            _solve(
                ids[batch], counts[batch], build_regressions(batch), layout, with_losses
            )
        )
    for batch in _batch_by_size(np.flatnonzero(~is_complete), sizes):
        augmented = (
            np.concatenate([x, t[..., None]], axis=3)
            for x, t in build_regressions(batch)
        )
        moments = [(matrix.mT @ matrix).reshape(len(batch), -1) for matrix in augmented]
        columns = [ids[batch], counts[batch], to_lists(np.hstack(moments))]
        fits.append(pa.table(columns, ["id", "n_ratings", "moments"]))
    return pa.concat_tables(fits, promote_options="default").combine_chunks()


def fit_from_moments(totals: pa.Table, layout: Sequence[RidgeSpec]) -> pa.Table:
    """Solve each id from its summed moments, using a square matrix with the same Gram matrix."""
    regressions = []
    for moments in _split_by_layout(
        to_matrix(totals["moments"]), layout, lambda rank: (rank + 1, rank + 1)
    ):
        eigenvalues, eigenvectors = np.linalg.eigh(moments)
        augmented = np.sqrt(np.maximum(eigenvalues, 0.0))[..., None] * eigenvectors.mT
        regressions.append((augmented[..., :-1], augmented[..., -1]))
    return _solve(
        totals["id"].to_numpy(), totals["n_ratings"].to_numpy(), regressions, layout
    )


def _split_by_layout(
    matrix: np.ndarray, layout: Sequence[RidgeSpec], shape_fn: Callable
) -> list[np.ndarray]:
    """Split the columns into one array per spec, of shape (rows, reg_params, *shape_fn(rank))."""
    shapes = [(len(spec.reg_params), *shape_fn(spec.rank)) for spec in layout]
    parts = np.hsplit(matrix, np.prod(shapes, axis=1).cumsum()[:-1])
    return [part.reshape(-1, *shape) for part, shape in zip(parts, shapes)]


def _batch_by_size(indices: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield small batches of ``indices`` with similar row counts, to limit padding."""
    size_buckets = np.ceil(_SIZE_BUCKETS_PER_DOUBLING * np.log2(sizes[indices]))
    for bucket in np.unique(size_buckets):
        bucket_idx = indices[size_buckets == bucket]
        batch_size = np.clip(
            _MAX_ROWS_PER_BATCH // sizes[bucket_idx].max(), 1, _MAX_IDS_PER_BATCH
        )
        yield from np.split(bucket_idx, range(batch_size, len(bucket_idx), batch_size))


def _solve(
    ids: np.ndarray,
    counts: np.ndarray,
    regressions: Iterable[_Regressions],
    layout: Sequence[RidgeSpec],
    with_losses: bool = True,
) -> pa.Table:
    features, losses = [], np.zeros((3, len(ids)))
    for spec, arrays in zip(layout, regressions):
        inputs, targets = (array.reshape(-1, *array.shape[2:]) for array in arrays)
        penalties = np.outer(counts, spec.reg_params).ravel()
        solutions = solve_nonnegative(inputs, targets, penalties, spec.prior)
        features.append(solutions.reshape(len(ids), -1))
        if with_losses:
            residuals = np.matvec(inputs, solutions) - targets
            flat_inputs = inputs.reshape(len(inputs), -1)
            loss_terms = (
                np.vecdot(residuals, residuals),
                penalties * np.vecdot(solutions, solutions),
                np.tile(spec.reg_params, len(ids))
                * np.vecdot(flat_inputs, flat_inputs),
            )
            losses += np.reshape(loss_terms, (3, len(ids), -1)).sum(axis=2)
    columns = [
        ids,
        counts,
        to_lists(np.hstack(features)),
        *(losses if with_losses else []),
    ]
    return pa.table(columns, FIT_SCHEMA.names[: len(columns)])
