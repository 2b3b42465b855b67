"""Test that no search task has to hold all the ratings of a heavily skewed user or movie."""

import numpy as np
import pyarrow as pa
import pytest

from reelwise.cli import JOBS
from reelwise.kernels import sparse
from reelwise.kernels.arrays import to_lists
from reelwise.operators import inverted_index
from tests.comparing import assert_matches_sql, to_rows, get_reference_sql
from tests.odd_tables import write_tables

MAX_VECTOR_ENTRIES = 15


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write synthetic ratings where one user rated every movie and every user rated one movie."""
    rng = np.random.default_rng(0)
    is_rated = rng.random((50, 80)) < 0.08
    is_rated[0] = is_rated[:, 0] = True
    pairs = np.argwhere(is_rated).tolist()
    ratings = [(user, movie, rng.integers(1, 11) / 2, None) for user, movie in pairs]
    movies = [(movie, f"Movie {movie}", None) for movie in range(80)]
    requests = [
        (request_id, *divmod(request_id, 80), None) for request_id in range(800)
    ]
    data_dir = tmp_path_factory.mktemp("skewed")
    return write_tables(
        data_dir, ratings=ratings, movies=movies, score_requests=requests
    )


@pytest.fixture
def short_tiles(monkeypatch):
    """Fail any task that receives more than ``MAX_VECTOR_ENTRIES`` entries of one vector."""

    def pack_lists_with_limit(batches, n_hubs):
        batches = list(batches)
        ids = [vector_id for batch in batches for vector_id in batch["id"].to_pylist()]
        if np.unique(ids, return_counts=True)[1].max(initial=0) > MAX_VECTOR_ENTRIES:
            raise MemoryError("A task was given a long vector.")
        return sparse.pack_lists(batches, n_hubs)

    monkeypatch.setattr(
        inverted_index, "LONG_VECTOR_ENTRIES", MAX_VECTOR_ENTRIES, raising=False
    )
    monkeypatch.setattr(inverted_index, "pack_lists", pack_lists_with_limit)


@pytest.mark.parametrize(
    "name",
    [
        "knn_recommend_by_sum",
        "knn_predict_test_half",
        "knn_global_errors",
        "knn_user_errors",
        "item_knn_recommend",
        "item_knn_predict",
    ],
)
def test_job_is_exact_without_loading_long_vectors_into_one_task(
    spark, skewed_dir, short_tiles, name
):
    assert_matches_sql(
        JOBS[name](spark, skewed_dir), get_reference_sql(JOBS[name]), skewed_dir
    )


def test_long_vector_scores_include_hub_features(spark, short_tiles):
    rng = np.random.default_rng(0)
    is_nonzero = rng.random((40, 30)) < 0.1
    is_nonzero[:2] = True
    weights = is_nonzero * rng.integers(1, 4, (40, 30)) / 4
    hubs = rng.integers(0, 2, (40, 2)) / 2
    ids, features = np.nonzero(weights)
    columns = [ids, features, weights[is_nonzero], to_lists(hubs[ids])]
    entries_df = spark.createDataFrame(
        pa.table(columns, ["id", "feature", "weight", "hubs"])
    )
    entries_df = entries_df.selectExpr(
        "id", "feature", "weight", "if(array_max(hubs) > 0, hubs, NULL) hubs"
    )
    long_vector_kwargs = {"long_askers": [0, 1], "long_holders": [0, 1]}
    actual_df = inverted_index.top_dot_products(
        entries_df, entries_df, 40, len(ids), n_hubs=2, **long_vector_kwargs
    )

    full_vectors = np.hstack([weights, hubs])
    scores = full_vectors @ full_vectors.T
    n_shared = np.sign(full_vectors) @ np.sign(full_vectors).T
    expected = [
        (a, b, scores[a, b], n_shared[a, b])
        for a, b in np.argwhere(weights @ weights.T)
    ]
    assert sorted(to_rows(actual_df)) == expected
