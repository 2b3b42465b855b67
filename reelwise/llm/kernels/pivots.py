"""Top-k inner product search within one tile, pruned with a table of pivot distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelwise.kernels.arrays import position_in_run
from reelwise.llm.kernels.ragged import flatten

_INITIAL_STEP_SIZE = 64
# Allows for float32 rounding error in the distances, relative to the largest squared norm.
_BOUND_TOLERANCE = 1e-5
# Below this squared norm, float32 represents every partial sum of an inner product exactly.
_MAX_EXACT_FLOAT32_INT = 1 << 24


class PivotTable:
    """An index of integer vectors and their distances to pivots chosen by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, n_pivots: int):
        self._ids = ids
        self._vectors = vectors
        self._squares = (vectors * vectors).sum(axis=1)
        self._singles = vectors.astype(np.float32)
        pivots = []
        distance_rows = []
        min_distances = np.full(len(ids), np.inf)
        for _ in range(min(n_pivots, len(ids))):
            pivots.append(min_distances.argmax())
            distance_rows.append(self._distances(vectors[pivots[-1]], slice(None)))
            min_distances = np.minimum(min_distances, distance_rows[-1])
        self._pivots = np.array(pivots)
        self._table = np.array(distance_rows)

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores, excluding ``query_id``, and the number of vectors scored."""
        upper_bounds = self._ceilings(query)
        order = np.argsort(-upper_bounds)
        order = order[self._ids[order] != query_id]
        ids, scores = np.zeros((2, 0), dtype=np.int64)
        fits_float32 = max(self._squares.max(), query @ query) < _MAX_EXACT_FLOAT32_INT
        vectors = self._singles if fits_float32 else self._vectors
        n_scored = 0
        # A vector whose upper bound equals the k-th score may still win the tie-break.
        while n_scored < len(order) and (
            len(ids) < k or upper_bounds[order[n_scored]] >= scores[-1]
        ):
            batch = order[n_scored : 2 * n_scored + _INITIAL_STEP_SIZE]
            products = (
                vectors.take(batch, axis=0) @ query.astype(vectors.dtype)
            ).astype(np.int64)
            candidates = slice(None) if len(ids) < k else products >= scores[-1]
            ids = np.append(ids, self._ids[batch[candidates]])
            scores = np.append(scores, products[candidates])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            n_scored = n_scored + len(batch)
        return ids, scores, n_scored

    def _ceilings(self, query: np.ndarray) -> np.ndarray:
        """Return upper bounds on the inner products, from the triangle inequality at each pivot."""
        diffs = self._table - self._distances(query, self._pivots)[:, None]
        distance_lower_bounds = np.abs(diffs, out=diffs).max(axis=0)
        squared_norm_sums = self._squares + query @ query
        return (
            squared_norm_sums - distance_lower_bounds**2
        ) / 2 + _BOUND_TOLERANCE * squared_norm_sums.max()

    def _distances(self, vector: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        squared_distances = (
            self._squares[rows] + vector @ vector - 2 * (self._vectors[rows] @ vector)
        )
        return np.sqrt(squared_distances).astype(np.float32)


def search_tile(tile: pa.Table, k: int, n_pivots: int) -> pa.Table:
    """Return the top ``k`` non-query rows by inner product for each query row in the tile."""
    values, rows = flatten(tile["vector"])
    columns = position_in_run(rows)
    vectors = np.zeros((len(tile), columns.max(initial=0) + 1), dtype=np.int64)
    vectors[rows, columns] = values
    ids = np.asarray(tile["vec_id"])
    is_query = np.asarray(tile["is_query"])

    results = [np.zeros((3, 0), dtype=np.int64)]
    if not is_query.all():
        table = PivotTable(ids[~is_query], vectors[~is_query], n_pivots)
        for query_id, query in zip(ids[is_query], vectors[is_query]):
            top_ids, scores, _ = table.search(query_id, query, k)
            results.append(np.array([np.full_like(top_ids, query_id), top_ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
