"""Tests that top-k searches return exact results with bounded memory and disk usage."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from reelwise.kernels import dense, sparse
from reelwise.kernels.arrays import to_lists
from reelwise.models.user_knn import UserKnn
from reelwise.operators import inverted_index
from reelwise.sources.tables import TableReader
from tests.comparing import to_rows


def test_top_k_results_are_merged_across_shards(spark, monkeypatch):
    monkeypatch.setattr(inverted_index, "TILE_ENTRIES", 100)
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 4, (100, 5)) / 4
    hubs = rng.integers(0, 2, (100, 2)) / 2
    ids, features = np.nonzero(weights)
    columns = [ids, features, weights.ravel(), to_lists(hubs[ids])]
    entries_df = spark.createDataFrame(
        pa.table(columns, ["id", "feature", "weight", "hubs"])
    )
    matches_df = inverted_index.top_dot_products(
        entries_df, entries_df, 3, len(ids), n_hubs=2
    ).drop("shared")

    scores = weights @ weights.T + hubs @ hubs.T
    top_ids = np.argsort(-scores, kind="stable")[:, :3]
    expected = [
        (query, match, scores[query, match])
        for query in range(100)
        for match in top_ids[query]
    ]
    assert sorted(to_rows(matches_df)) == sorted(expected)


def test_knn_fit_cleans_up_large_shuffle_files(spark, larger_dir):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            path
            for root in disk_manager.localDirsString()
            for path in Path(root).glob("*/*.data")
        }

    files_before = list_shuffle_files()
    model = UserKnn.fit(TableReader(spark, larger_dir).usable_ratings)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < 100_000
    )
    assert (
        model.neighbors.count()
        == 19 * model.matrix.select("user_id").distinct().count()
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_does_not_grow_with_shard_count():
    def pack_shard(shard_id):
        ids = np.arange(20_000) // 4 + shard_id * 5000
        features = np.arange(20_000)
        columns = [
            np.full(20_000, shard_id),
            ids,
            features,
            np.full(20_000, shard_id + 1.0),
        ]
        entries = pa.table(columns, ["part", "id", "feature", "weight"])
        return next(sparse.pack_lists(entries.to_batches(999), 0))["lists"]

    def search(n_shards):
        names = ["block", "askers", "holders"]
        tiles = (
            pa.record_batch([[0], pack_shard(0), pack_shard(i)], names)
            for i in range(n_shards)
        )
        return pa.Table.from_batches(sparse.best_in_shards(tiles, 1, 1e9))

    search(1)
    _, peak_few_shards = measure_peak_memory(lambda: search(4))
    matches, peak_many_shards = measure_peak_memory(lambda: search(40))
    assert sorted(to_rows(matches)) == [
        (query, query + 39 * 5000, 160.0, 4) for query in range(5000)
    ]
    assert peak_many_shards < 1.2 * peak_few_shards


def test_dense_search_memory_is_bounded_with_near_ties():
    rng = np.random.default_rng(0)
    items = 1 + rng.random((8000, 30)) * 1e-7
    queries = rng.random((200, 30))
    query_columns = {
        "query_id": np.arange(200),
        "features": to_lists(queries),
        "wanted": np.full(200, 5),
        "floor": np.full(200, -np.inf),
        "barred": pa.nulls(200, pa.list_(pa.int64())),
    }
    items_with_outlier = np.vstack([items[:1], rng.random((7999, 30)) * 1e-9])
    for vectors in (items, items_with_outlier):
        tile = pa.table({"item_id": np.arange(8000), "features": to_lists(vectors)})
        matches, peak = measure_peak_memory(
            lambda: dense.top_k_in_tile(pa.table(query_columns), tile, None)
        )
        matches = matches.sort_by([("query_id", "ascending"), ("place", "ascending")])
        top_ids = np.argsort(-queries @ vectors.T)[:, :5]
        assert matches["item_id"].to_pylist() == top_ids.ravel().tolist()
        assert peak < 100e6


@pytest.mark.parametrize("small_index_tiles", [0, 512])
def test_matches_per_task_are_bounded_for_short_vectors(
    spark, monkeypatch, small_index_tiles
):
    monkeypatch.setattr(inverted_index, "core_count", lambda _: 1)
    monkeypatch.setattr(inverted_index, "SMALL_INDEX_TILES", small_index_tiles)
    monkeypatch.setattr(inverted_index, "BLOCK_MATCHES", 1000, raising=False)
    entries_df = spark.range(1000).selectExpr(
        "id", "id div 10 AS feature", "1D AS weight"
    )
    matches_df = inverted_index.top_dot_products(entries_df, entries_df, 5, 1000)
    rows = to_rows(
        matches_df.selectExpr("id", "match_id", "spark_partition_id() AS task")
    )

    expected = [
        (query, query // 10 * 10 + rank) for query in range(1000) for rank in range(5)
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert np.bincount([task for *_, task in rows]).max() < 1500


def test_queries_are_sent_once_per_task(spark, monkeypatch):
    def count_query_blocks(batches, *_):
        queries = pa.Table.from_batches(batches)["askers"]
        counts = [[len(queries)], [len(queries) - queries.null_count], [0.0], [0]]
        yield pa.record_batch(counts, sparse.MATCHES)

    monkeypatch.setattr(inverted_index, "core_count", lambda _: 1)
    monkeypatch.setattr(inverted_index, "TILE_ENTRIES", 100)
    monkeypatch.setattr(inverted_index, "best_in_shards", count_query_blocks)
    entries_df = spark.range(500).selectExpr(
        "id", "id div 10 AS feature", "1D AS weight"
    )
    counts_df = inverted_index.top_dot_products(entries_df, entries_df, 3, 500)
    assert [row[:2] for row in to_rows(counts_df)] == [(5, 1)] * 5


def test_search_does_not_copy_shard():
    def pack_vectors(ids):
        columns = [
            0 * ids,
            ids,
            ids,
            np.ones(len(ids)),
            to_lists(np.ones((len(ids), 32))),
        ]
        entries = pa.table(columns, ["part", "id", "feature", "weight", "hubs"])
        return next(sparse.pack_lists(entries.to_batches(10_000), 32))["lists"]

    shard = pack_vectors(np.arange(200_000))
    tile = pa.record_batch(
        [[0], pack_vectors(np.arange(3)), shard], ["block", "askers", "holders"]
    )
    matches, peak = measure_peak_memory(
        lambda: list(sparse.best_in_shards([tile], 1, 1e9))
    )
    assert to_rows(pa.Table.from_batches(matches)) == [
        (query, query, 33.0, 33) for query in range(3)
    ]
    assert peak < shard.nbytes / 2


def test_large_shards_are_sent_one_per_batch(spark, monkeypatch):
    def count_shards(batches, *_):
        batch_sizes = [len(batch) for batch in batches]
        yield pa.record_batch(
            [[sum(batch_sizes)], [max(batch_sizes)], [0.0], [0]], sparse.MATCHES
        )

    monkeypatch.setattr(inverted_index, "core_count", lambda _: 1)
    monkeypatch.setattr(inverted_index, "TILE_ENTRIES", 40_000)
    monkeypatch.setattr(inverted_index, "best_in_shards", count_shards)
    columns = ("id", "id AS feature", "1D AS weight", "array_repeat(1D, 32) AS hubs")
    entries_df = spark.range(120_000).selectExpr(*columns)
    counts_df = inverted_index.top_dot_products(
        entries_df.where("id = 0"), entries_df, 3, 120_000, 32, asker_rows=1
    )
    assert [row[:2] for row in to_rows(counts_df)] == [(3, 1)]


def test_dot_products_of_high_fanout_query_are_accumulated_in_chunks():
    def pack_vectors(weights, hubs):
        ids, features = np.nonzero(weights)
        columns = [0 * ids, ids, features, weights[ids, features], to_lists(hubs[ids])]
        entries = pa.table(columns, ["part", "id", "feature", "weight", "hubs"])
        return next(sparse.pack_lists(entries.to_batches(10_000), 2))["lists"]

    rng = np.random.default_rng(0)
    candidates = rng.integers(1, 4, (10_000, 100)) / 4
    hubs = rng.integers(0, 2, (10_000, 2)) / 2
    queries = candidates[:3].copy()
    queries[[0, 2], 1:] = 0
    columns = [[0], pack_vectors(queries, hubs), pack_vectors(candidates, hubs)]
    tile = pa.record_batch(columns, ["block", "askers", "holders"])
    matches, peak = measure_peak_memory(
        lambda: list(sparse.best_in_shards([tile], 5, 1e9))
    )

    query_matrix = np.hstack([queries, hubs[:3]])
    candidate_matrix = np.hstack([candidates, hubs])
    scores = query_matrix @ candidate_matrix.T
    overlap = np.sign(query_matrix) @ np.sign(candidate_matrix).T
    top_ids = np.argsort(-scores, kind="stable")[:, :5]
    expected = [
        (i, j, scores[i, j], overlap[i, j]) for i in range(3) for j in top_ids[i]
    ]
    assert to_rows(pa.Table.from_batches(matches)) == expected
    assert peak < 3 * candidates.nbytes
