"""Test the per-task numeric kernels against brute-force results on random tiles."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.kernels import dense, sparse
from reelwise.kernels.arrays import to_lists
from reelwise.kernels.nnls import solve_nonnegative
from tests.comparing import assert_same_rows, to_rows

pytestmark = pytest.mark.filterwarnings("error::RuntimeWarning")
given_rng = given(st.integers(0, 2**32).map(np.random.default_rng))
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)


@deterministic_settings
@given_rng
def test_nnls_solutions_satisfy_kkt_conditions(rng):
    n_rows, rank = rng.integers(1, 40, 2)
    inputs = rng.integers(0, 4, (50, n_rows, rank)) * rng.random((50, 1, rank))
    targets = rng.random((50, n_rows)) * 5
    penalties = np.full(50, rng.choice([1e-3, 0.1, 5]))
    x = solve_nonnegative(inputs, targets, penalties)
    gradients = (
        np.vecmat(np.matvec(inputs, x) - targets, inputs) + penalties[:, None] * x
    )
    assert np.minimum(gradients, x) == pytest.approx(0, abs=1e-7)


def test_nnls_does_not_stall_on_large_duplicate_vectors():
    rng = np.random.default_rng(0)
    inputs = rng.integers(0, 3, (300, 12, 30)) * (rng.random((300, 12, 30)) < 0.4) * 1e4
    inputs[:, -1], inputs[:, :, 3] = inputs[:, 0], inputs[:, :, 4]
    targets = rng.integers(1, 11, (300, 12)) / 2
    x = solve_nonnegative(inputs, targets, np.full(300, 0.012))
    assert x.min() >= 0
    assert (
        ((np.matvec(inputs, x) - targets) ** 2).sum(axis=1) < (targets**2).sum(axis=1)
    ).all()


@deterministic_settings
@given_rng
def test_dense_top_k_is_exact_with_ties_and_exclusions(rng):
    n_items = rng.integers(1, 400)
    rank = rng.integers(1, 6)
    low = rng.choice([0, -2])
    items, queries = (
        rng.integers(low, 4, (count, rank)) / 4 for count in (n_items, 30)
    )
    item_ids = rng.permutation(n_items) * 2**33 - 5
    limits = rng.choice([1, 5, rng.choice([7, 2**31])], 30)
    excluded = [
        item_ids[rng.random(n_items) < rng.choice([0, 0.05, 0.9, 1])] for _ in range(30)
    ]
    probes = {
        "query_id": np.arange(30),
        "features": to_lists(queries),
        "wanted": limits,
        "floor": np.full(30, -np.inf),
        "barred": pa.array(
            [ids if len(ids) else None for ids in excluded], pa.list_(pa.int64())
        ),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dense, "_ITEMS_AT_ONCE", 64)
        patch.setattr(dense, "_QUERIES_AT_ONCE", 8)
        tile = pa.table({"item_id": item_ids, "features": to_lists(items)})
        actual = dense.top_k_in_tile(pa.table(probes), tile, rng.choice([None, 1e9]))

    expected = []
    for query in range(30):
        allowed = ~np.isin(item_ids, excluded[query])
        top_k = sorted(zip(-(items[allowed] @ queries[query]), item_ids[allowed]))[
            : limits[query]
        ]
        expected += [
            (query, position, item, -score)
            for position, (score, item) in enumerate(top_k, 1)
        ]
    assert sorted(to_rows(actual.drop_columns("wanted"))) == expected


@deterministic_settings
@given_rng
def test_sparse_top_k_is_exact_with_hubs(rng):
    k, n_hubs = rng.integers(1, 6), rng.choice([0, 2])
    weights = rng.integers(1, 4, (80, 6)) * (rng.random((80, 6)) < 0.35) / 4
    weights[0] = 0.25
    hubs = rng.integers(0, 2, (80, n_hubs)) / 2
    ids = rng.permutation(80) * 2**33 - 5
    posting_type = pa.struct(
        {"id": pa.int64(), "weight": pa.float64(), "hubs": pa.list_(pa.float64())}
    )
    posting_lists = [
        [
            (ids[v], column[v], hubs[v] if hubs[v].any() else None)
            for v in column.nonzero()[0]
        ]
        for column in weights.T
    ]
    tile = pa.table(
        [pa.array(posting_lists, pa.list_(posting_type))] * 2, ["askers", "holders"]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sparse, "_PRODUCTS_AT_ONCE", 500)
        patch.setattr(sparse, "_SLOTS", 700)
        actual = sparse.top_k_in_index(tile, k, n_hubs, 1e9)

    full_vectors = np.hstack([weights, hubs])
    expected = []
    for query in range(80):
        candidates = (weights @ weights[query]).nonzero()[0]
        terms = full_vectors[candidates] * full_vectors[query]
        top_k = sorted(
            zip(-terms.sum(axis=1), ids[candidates], np.count_nonzero(terms, axis=1))
        )[:k]
        expected += [
            (ids[query], match_id, -score, n_shared)
            for score, match_id, n_shared in top_k
        ]
    assert_same_rows(to_rows(actual), expected)


def test_dense_top_k_results_are_not_concatenated_into_one_batch():
    rng = np.random.default_rng(0)
    items = rng.random((100, 3))
    queries = rng.random((3000, 3))
    probes = {
        "query_id": np.arange(3000),
        "features": to_lists(queries),
        "wanted": np.full(3000, 30),
        "floor": np.full(3000, -np.inf),
        "barred": pa.nulls(3000, pa.list_(pa.int64())),
    }
    tile = pa.table({"item_id": np.arange(100), "features": to_lists(items)})
    actual = dense.top_k_in_tile(pa.table(probes), tile, None)
    assert max(map(len, actual.to_batches())) < 20_000
    actual = actual.sort_by([("query_id", "ascending"), ("place", "ascending")])
    assert (
        actual["item_id"].to_pylist()
        == np.argsort(-queries @ items.T)[:, :30].ravel().tolist()
    )
