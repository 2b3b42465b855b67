"""Top-k sparse dot-product search over tiles of an inverted index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa

from reelwise.kernels.arrays import list_lengths, position_in_run, to_matrix

MATCHES = pa.schema(
    {
        "id": pa.int64(),
        "match_id": pa.int64(),
        "score": pa.float64(),
        "shared": pa.int64(),
    }
)

_ARRAYS = {
    "features": np.int64,
    "lengths": np.int32,
    "owner": np.int32,
    "weights": np.float64,
    "ids": np.int64,
    "hubs": np.float64,
}

# Stored as binary because Spark copies binary values in bulk, but arrays element by element.
PACKED = pa.schema(
    {"part": pa.int32(), "lists": pa.struct(dict.fromkeys(_ARRAYS, pa.binary()))}
)

_PRODUCTS_AT_ONCE = 30_000
_BUSY_PRODUCTS = 120_000
_SLOTS = 4_000_000
_MATCHES_AT_ONCE = 5_000


@dataclass(frozen=True)
class _PostingLists:
    """Concatenated posting lists, one per feature, with ``features`` in ascending order.

    Each posting's ``owner`` is an index into ``ids`` and ``hubs``.
    """

    features: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray
    weights: np.ndarray
    ids: np.ndarray
    hubs: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ChunkedArray, n_hubs: int) -> _PostingLists:
        entries = lists.combine_chunks().flatten()
        encoded = entries.field("id").dictionary_encode()
        ids = encoded.dictionary.to_numpy()
        owner = encoded.indices.to_numpy()
        hubs = np.zeros((len(ids), n_hubs))
        if n_hubs and (has_hubs := list_lengths(entries.field("hubs")) > 0).any():
            hubs[owner[has_hubs]] = to_matrix(entries.field("hubs").drop_null())
        weights = entries.field("weight").to_numpy()
        return cls(
            np.arange(len(lists)), list_lengths(lists), owner, weights, ids, hubs
        )

    @classmethod
    def from_packed(cls, packed: pa.StructScalar) -> _PostingLists:
        """Create zero-copy views of the packed arrays. They keep the whole batch in memory."""
        arrays = {
            key: np.frombuffer(packed[key].as_buffer(), dtype)
            for key, dtype in _ARRAYS.items()
        }
        return cls(**arrays | {"hubs": arrays["hubs"].reshape(len(arrays["ids"]), -1)})


class _TopKAccumulator:
    """Track each query's top matches and the minimum scores (``floors``) new ones must reach.

    Queries are ranked in small groups, and only once a group's buffered matches have doubled.
    """

    def __init__(self, ids: np.ndarray, n: int, scale: float):
        self.n = n
        self.scale = scale
        self.floors = np.zeros(len(ids))
        self.group_size = max(1, _MATCHES_AT_ONCE // max(n, 1))
        self._ids = ids
        self._found: dict[int, list[list[np.ndarray]]] = {}
        self._counts: dict[int, int] = {}

    def add(self, matches: list[np.ndarray]) -> None:
        """Buffer the ``MATCHES`` columns of one group, with query indices in place of ids."""
        if len(matches[0]):
            group = int(matches[0][0]) // self.group_size
            query_idx, match_id, score, shared = matches
            compact = [
                _downcast_counts(query_idx),
                match_id,
                score,
                _downcast_counts(shared),
            ]
            self._found.setdefault(group, []).append(compact)
            self._counts[group] = self._counts.get(group, 0) + len(matches[0])
            if self._counts[group] >= 2 * self.n * min(self.group_size, len(self._ids)):
                self._rank(group)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``n`` matches as ``MATCHES`` batches, draining the buffer."""
        for group in list(self._found):
            query_idx, match_id, score, shared = self._rank(group)
            del self._found[group]
            yield pa.record_batch(
                [self._ids[query_idx], match_id, score, shared.astype(int)], MATCHES
            )

    def _rank(self, group: int) -> list[np.ndarray]:
        query_idx, match_id, score, _ = columns = [
            np.concatenate(c) for c in zip(*self._found[group])
        ]
        order = np.lexsort((match_id, -np.rint(score * self.scale), query_idx))
        ranks = position_in_run(query_idx[order])
        top_k = order[ranks < self.n]
        kth = order[ranks == self.n - 1]
        self.floors[query_idx[kth]] = score[kth]
        self._found[group], self._counts[group] = [[c[top_k] for c in columns]], len(
            top_k
        )
        return self._found[group][0]


def pack_lists(
    batches: Iterable[pa.RecordBatch], n_hubs: int
) -> Iterator[pa.RecordBatch]:
    """Pack the rows of one ``part``, which must be sorted by id, into a single ``PACKED`` row.

    Each vector's id and ``hubs`` are stored once, regardless of how many entries it has.
    """
    entry_chunks, hub_ids, hub_weights = [], [], []
    for batch in filter(len, batches):
        part = batch["part"][0].as_py()
        entry_chunks.append(
            [np.array(batch[name]) for name in ("id", "feature", "weight")]
        )
        if n_hubs:
            ids, first_idx = np.unique(batch["id"].to_numpy(), return_index=True)
            hub_vectors = batch["hubs"].take(first_idx)
            if hub_vectors.null_count < len(hub_vectors):
                hub_ids.append(ids[list_lengths(hub_vectors) > 0])
                hub_weights.append(to_matrix(hub_vectors.drop_null()))
    if not entry_chunks:
        return
    entry_ids, entry_features, weights = map(np.concatenate, zip(*entry_chunks))
    entry_chunks.clear()
    ids, sizes = np.unique(entry_ids, return_counts=True)
    owner = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    hubs = np.zeros((len(ids), n_hubs))
    if hub_ids:
        hubs[ids.searchsorted(np.concatenate(hub_ids))] = np.concatenate(hub_weights)
    features, lengths = np.unique(entry_features, return_counts=True)
    order = np.argsort(entry_features, kind="stable")
    postings = _PostingLists(features, lengths, owner[order], weights[order], ids, hubs)
    lists = {
        key: np.asarray(getattr(postings, key), dtype).tobytes()
        for key, dtype in _ARRAYS.items()
    }
    yield pa.RecordBatch.from_pylist([{"part": part, "lists": lists}], PACKED)


def best_in_shards(
    batches: Iterable[pa.RecordBatch], n: int, scale: float
) -> Iterator[pa.RecordBatch]:
    """Like ``top_k_in_index``, but stream the consecutive tiles of each ``block`` one at a time.

    A tile is a row with the packed posting lists of its candidates (``holders``). The first tile
    of a block also has those of the block's queries (``askers``).
    """
    tiles = (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))
    for _, block_tiles in groupby(tiles, lambda tile: tile["block"][0].as_py()):
        search = None
        for tile in block_tiles:
            search = search or _BlockSearch(
                _PostingLists.from_packed(tile["askers"][0]), n, scale
            )
            search.meet(_PostingLists.from_packed(tile["holders"][0]))
        yield from search.leaders.batches()


def top_k_in_index(tile: pa.Table, n: int, n_hubs: int, scale: float) -> pa.Table:
    """Return the top ``n`` candidates (``holders``) for each query (``askers``) in a tile.

    The tile has one row per feature. Scores are compared after rounding to multiples of
    1 / ``scale``, and ties are broken by the smaller id.
    """
    search = _BlockSearch(_PostingLists.from_lists(tile["askers"], n_hubs), n, scale)
    search.meet(_PostingLists.from_lists(tile["holders"], n_hubs))
    return pa.Table.from_batches(search.leaders.batches(), MATCHES)


class _BlockSearch:
    """Search state of a block: its entries sorted by query, and the top matches (``leaders``)."""

    def __init__(self, queries: _PostingLists, n: int, scale: float):
        by_query = np.argsort(queries.owner, kind="stable")
        self._owner = queries.owner[by_query]
        self._weights = queries.weights[by_query]
        list_idx = np.arange(len(queries.features), dtype=np.int32)
        self._list = np.repeat(list_idx, queries.lengths)[by_query]
        self._features = queries.features.copy()
        self._hubs = queries.hubs.copy()
        self._hub_norms = np.linalg.norm(queries.hubs, axis=1)
        self.leaders = _TopKAccumulator(queries.ids.copy(), n, scale)

    def meet(self, candidates: _PostingLists) -> None:
        """Score the pairs that share a feature and accumulate those that may reach the top k."""
        top_k = self.leaders
        margin = 2 / self.leaders.scale
        candidate_list = candidates.features.searchsorted(self._features) % len(
            candidates.features
        )
        list_length = candidates.lengths[candidate_list] * (
            candidates.features[candidate_list] == self._features
        )
        list_end = np.cumsum(candidates.lengths)[candidate_list]
        matched = np.flatnonzero(list_length[self._list])
        if not len(matched):
            return
        product_counts = np.bincount(
            self._owner[matched], list_length[self._list[matched]]
        ).astype(np.int64)
        hub_norms = np.sqrt(np.vecdot(candidates.hubs, candidates.hubs))

        max_queries = max(1, _SLOTS // len(candidates.ids))
        slot_by_pair = np.empty(max_queries * len(candidates.ids), dtype=np.int32)
        position = np.arange(len(product_counts))
        batch_id = np.cumsum(product_counts) // _PRODUCTS_AT_ONCE
        batch_id += position // max_queries + position // top_k.group_size
        is_heavy = product_counts > _BUSY_PRODUCTS
        batch_id += 2 * np.cumsum(is_heavy) - is_heavy

        for entries in np.split(
            matched, np.flatnonzero(np.diff(batch_id[self._owner[matched]])) + 1
        ):
            if is_heavy[self._owner[entries[0]]]:
                self._meet_alone(candidates, entries, list_length, list_end)
                continue
            list_idx = self._list[entries]
            owner = self._owner[entries].astype(np.int64)
            lengths = list_length[list_idx].astype(np.int64)
            product_idx = np.arange(lengths.sum())
            posting_idx = product_idx + np.repeat(
                list_end[list_idx] - np.cumsum(lengths), lengths
            )
            candidate_idx = candidates.owner.take(posting_idx).astype(np.int64)
            queries = owner[0] + np.flatnonzero(
                product_counts[owner[0] : owner[-1] + 1]
            )
            thresholds = top_k.floors[queries]
            spans = product_counts[queries]

            # Sum each pair's products into the slot of one of those products to avoid a sort.
            pair_key = candidate_idx + np.repeat(
                np.arange(len(queries)) * len(candidates.ids), spans
            )
            slot_by_pair[pair_key] = product_idx.astype(np.int32)
            slots = slot_by_pair.take(pair_key).astype(np.int64)
            products = np.repeat(
                self._weights[entries], lengths
            ) * candidates.weights.take(posting_idx)
            sums = np.bincount(slots, products, len(product_idx))

            if 2 * np.count_nonzero(thresholds) < len(thresholds):
                thresholds = np.maximum(
                    thresholds, _kth_largest_lower_bound(sums, spans, top_k.n)
                )
            thresholds = np.repeat(thresholds - margin, spans)
            upper_bounds = sums
            if candidates.hubs.size:
                upper_bounds = sums + np.repeat(
                    self._hub_norms[queries], spans
                ) * hub_norms.take(candidate_idx)
            unpruned = np.flatnonzero(upper_bounds >= thresholds)
            unpruned = unpruned[slots[unpruned] == unpruned]
            query_idx = np.repeat(queries, spans)[unpruned]
            candidate_idx = candidate_idx[unpruned]
            hub_products = self._hubs.take(query_idx, axis=0) * candidates.hubs.take(
                candidate_idx, axis=0
            )
            scores = sums[unpruned] + np.einsum("ij->i", hub_products)

            hits = np.flatnonzero(scores >= thresholds[unpruned])
            shared = np.bincount(slots)[unpruned[hits]] + np.count_nonzero(
                hub_products[hits], axis=1
            )
            top_k.add(
                [
                    query_idx[hits],
                    candidates.ids[candidate_idx[hits]],
                    scores[hits],
                    shared,
                ]
            )

    def _meet_alone(
        self,
        candidates: _PostingLists,
        entries: np.ndarray,
        list_length: np.ndarray,
        list_end: np.ndarray,
    ) -> None:
        """Score a single heavy query's ``entries`` in chunks, keeping one sum per candidate."""
        top_k = self.leaders
        query_idx = self._owner[entries[0]]
        sums = np.zeros(len(candidates.ids))
        shared = np.zeros(len(candidates.ids), np.int64)
        cumulative = np.cumsum(list_length[self._list[entries]])
        splits = cumulative.searchsorted(
            np.arange(_PRODUCTS_AT_ONCE, cumulative[-1], _PRODUCTS_AT_ONCE)
        )
        for chunk in np.split(entries, splits):
            list_idx = self._list[chunk]
            lengths = list_length[list_idx].astype(np.int64)
            product_idx = np.arange(lengths.sum())
            posting_idx = product_idx + np.repeat(
                list_end[list_idx] - np.cumsum(lengths), lengths
            )
            candidate_idx = candidates.owner.take(posting_idx)
            weights = candidates.weights.take(posting_idx)
            np.add.at(
                sums, candidate_idx, np.repeat(self._weights[chunk], lengths) * weights
            )
            np.add.at(shared, candidate_idx, 1)

        matched = np.flatnonzero(shared)
        for candidate_idx in np.split(
            matched, range(_MATCHES_AT_ONCE, len(matched), _MATCHES_AT_ONCE)
        ):
            hub_products = self._hubs[query_idx] * candidates.hubs.take(
                candidate_idx, axis=0
            )
            scores = sums[candidate_idx] + np.einsum("ij->i", hub_products)
            hits = np.flatnonzero(scores >= top_k.floors[query_idx] - 2 / top_k.scale)
            total_shared = shared[candidate_idx[hits]] + np.count_nonzero(
                hub_products[hits], axis=1
            )
            top_k.add(
                [
                    query_idx.repeat(len(hits)),
                    candidates.ids[candidate_idx[hits]],
                    scores[hits],
                    total_shared,
                ]
            )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that fits them."""
    return counts.astype(np.min_scalar_type(counts.max()))


def _kth_largest_lower_bound(
    values: np.ndarray, spans: np.ndarray, count: int
) -> np.ndarray:
    """Return a lower bound on the ``count``-th largest value of each span, or 0 as a fallback.

    Each span is split into groups, and the bound is the ``count``-th largest group maximum.
    """
    n_groups = 4 * count
    starts = (np.cumsum(spans) - spans)[:, None] + spans[:, None] * np.arange(
        n_groups
    ) // n_groups
    maxima = np.maximum.reduceat(values, starts.ravel()).reshape(-1, n_groups)
    return np.sort(maxima, axis=1)[:, -count].clip(min=0) * (spans >= n_groups)
