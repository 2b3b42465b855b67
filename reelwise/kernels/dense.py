"""Top-k maximum inner product search within one tile of dense vectors.

A float32 matrix product selects a few candidates per query, which are then rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import list_lengths, position_in_run, to_matrix

WINNERS = pa.schema(
    {
        "query_id": pa.int64(),
        "place": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "wanted": pa.int64(),
    }
)

_QUERIES_AT_ONCE = 512
_ITEMS_AT_ONCE = 4096
_CONTENDERS_AT_ONCE = 200_000
_SCORED_AT_ONCE = 8192
_MIN_GROUPS = 64
_TINY = 1e-100

# In float32, products below this magnitude may lose all precision to underflow.
_UNDERFLOW = 1e-30


class _ItemTile:
    """Item vectors sorted by descending L2 norm."""

    def __init__(self, items: pa.Table):
        ids = items["item_id"].to_numpy()
        vectors = to_matrix(items["features"])
        norms = np.maximum(np.linalg.norm(vectors, axis=1), _TINY)
        _, unique_idx = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )
        order = np.lexsort((ids, unique_idx, -norms))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        self.shrunk = (self.vectors / self.lengths[0]).astype(np.float32)
        self.by_id = np.argsort(self.ids)
        self.id_rank = np.argsort(self.by_id)
        is_first_occurrence = np.diff(unique_idx[order], prepend=-1) != 0
        self.earlier_copies = position_in_run(np.cumsum(is_first_occurrence))


def top_k_in_tile(queries: pa.Table, items: pa.Table, scale: float | None) -> pa.Table:
    """Return each query's top ``wanted`` items that are not ``barred`` and may reach its ``floor``.

    Ties go to the smaller item id. If ``scale`` is set, scores are compared in steps of 1 / scale.
    """
    if not queries.num_rows or not items.num_rows:
        return WINNERS.empty_table()
    tile = _ItemTile(items)
    queries = queries.combine_chunks()
    # Among duplicate vectors, only this many (those with the smallest ids) can reach the top k.
    effective_k = queries["wanted"].to_numpy() + list_lengths(queries["barred"])
    pending, results = np.argsort(-effective_k), []
    while len(pending):
        max_k = effective_k[pending[0]]
        batch_size = np.clip(_CONTENDERS_AT_ONCE // max_k, 1, _QUERIES_AT_ONCE)
        batch = queries.take(pending[:batch_size])
        pending = pending[batch_size:]
        eligible = np.flatnonzero(tile.earlier_copies < max_k)
        row, item, scores = _select_top_k(batch, tile, eligible, scale)
        ranks = position_in_run(row) + 1
        k = batch["wanted"].to_numpy()[row]
        columns = [batch["query_id"].take(row), ranks, tile.ids[item], scores, k]
        results.append(pa.table(columns, WINNERS))
    # Keep the result in small chunks so it reaches Spark without a full copy.
    return pa.concat_tables(results)


def _select_top_k(
    queries: pa.Table, tile: _ItemTile, eligible: np.ndarray, scale: float | None
) -> list[np.ndarray]:
    """Return sorted top-k query rows, item rows and exact scores, for any number of near ties."""
    query_vectors = to_matrix(queries["features"])
    k = queries["wanted"].to_numpy()
    top_k = [np.empty(0, int), np.empty(0, int), np.empty(0)]
    for rows, items in _iter_candidate_pairs(
        queries, tile, eligible, tolerance=2 / scale if scale else 0.0
    ):
        scored, split_points = [top_k], range(
            _SCORED_AT_ONCE, len(rows), _SCORED_AT_ONCE
        )
        for row, item in zip(
            np.split(rows, split_points), np.split(items, split_points)
        ):
            # Sum left to right so identical vectors get identical scores in every tile.
            partial_sums = (query_vectors[row] * tile.vectors[item]).cumsum(axis=1)
            scored.append([row, item, partial_sums[:, -1].copy()])
        row, item, scores = columns = [
            np.concatenate(chunks) for chunks in zip(*scored)
        ]
        order = np.lexsort(
            (tile.ids[item], -(np.rint(scores * scale) if scale else scores), row)
        )
        top_k_idx = order[position_in_run(row[order]) < k[row[order]]]
        top_k = [column[top_k_idx] for column in columns]
    return top_k


def _iter_candidate_pairs(
    queries: pa.Table, tile: _ItemTile, eligible: np.ndarray, tolerance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size batches of (query, item) pairs whose approximate score may make the top k.

    Scores are normalized to at most 1. A query stops early once item norms are too small to reach
    its cutoff. The cutoff is the k-th largest (k = ``wanted``) of the maxima over disjoint item
    groups, which is much cheaper than sorting the scores.
    """
    query_vectors = to_matrix(queries["features"])
    k = queries["wanted"].to_numpy()
    norms = np.maximum(np.linalg.norm(query_vectors, axis=1), _TINY)
    unit_queries = (query_vectors / norms[:, None]).astype(np.float32)
    score_bounds = norms * tile.lengths[0]
    is_zero = ~query_vectors.any(axis=1)
    relative_error = 2 * (query_vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)
    margin = ~is_zero * tolerance / score_bounds
    cutoff = np.clip(queries["floor"].to_numpy() / score_bounds - margin, -2, 2)

    excluded_rows = np.repeat(
        np.arange(len(query_vectors)), list_lengths(queries["barred"])
    )
    excluded_ids = pc.list_flatten(queries["barred"]).to_numpy()
    excluded_items = tile.by_id[
        np.searchsorted(tile.ids, excluded_ids, sorter=tile.by_id)
    ]

    def compute_approx_scores(items: np.ndarray, active: np.ndarray) -> np.ndarray:
        scores = tile.shrunk[items] @ unit_queries[active].T
        # A zero query ties on every item; break ties by id here to keep its candidate set small.
        scores[:, is_zero[active]] = -tile.id_rank[items, None] / len(tile.ids)
        in_batch = np.isin(excluded_items, items) & np.isin(excluded_rows, active)
        excluded = items.searchsorted(excluded_items[in_batch]), active.searchsorted(
            excluded_rows[in_batch]
        )
        scores[excluded] = -np.inf
        return scores

    def prune_candidates(
        candidates: list[tuple[np.ndarray, ...]],
    ) -> tuple[np.ndarray, np.ndarray]:
        row, item, upper_bound = map(np.concatenate, zip(*candidates))
        return row[upper_bound >= cutoff[row]], item[upper_bound >= cutoff[row]]

    n_groups = max(_MIN_GROUPS, 2 * min(int(k.max()), len(eligible)))
    item_batch_size = max(1, _ITEMS_AT_ONCE // n_groups) * n_groups
    running_max = np.full((len(query_vectors), n_groups), -np.inf)
    candidates = []
    for items in np.split(
        eligible, range(item_batch_size, len(eligible), item_batch_size)
    ):
        # Rounding error scales with the norm, so small-norm items are resolved just as precisely.
        max_norm = tile.lengths[items[0]] / tile.lengths[0]
        error_bound = relative_error * max_norm + _UNDERFLOW
        active = np.flatnonzero(cutoff <= max_norm + error_bound)
        if not len(active):
            break
        scores = compute_approx_scores(items, active)
        if padding := -len(items) % n_groups:
            scores = np.pad(scores, ((0, padding), (0, 0)), constant_values=-np.inf)
        grouped = scores.reshape(-1, n_groups, len(active))
        group_max = grouped.max(axis=0).astype(np.float64)
        running_max[active] = np.maximum(running_max[active], group_max.T - error_bound)
        kth_max = np.sort(running_max[active])[
            np.arange(len(active)), -np.minimum(k[active], n_groups)
        ]
        cutoff[active] = np.maximum(cutoff[active], kth_max - margin[active])

        hits = np.array(np.nonzero(group_max + error_bound >= cutoff[active]))
        hit_batch_size = max(1, _CONTENDERS_AT_ONCE // len(grouped))
        for group, row in np.hsplit(
            hits, range(hit_batch_size, hits.shape[1], hit_batch_size)
        ):
            upper_bound = grouped[:, group, row].astype(np.float64) + error_bound
            member, hit = np.nonzero(upper_bound >= cutoff[active[row]])
            item = items[member * n_groups + group[hit]]
            candidates.append((active[row[hit]], item, upper_bound[member, hit]))
            if sum(len(rows) for rows, *_ in candidates) >= _CONTENDERS_AT_ONCE:
                yield prune_candidates(candidates)
                candidates = []
    if candidates:
        yield prune_candidates(candidates)
