"""Tests that ALS training stays exact with bounded shuffle volume and per-task memory."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.kernels import parcels
from reelwise.kernels.arrays import to_lists
from reelwise.kernels.regression import RidgeSpec
from reelwise.models.als import fit_als, init_random_factors
from reelwise.models.settings import SERVING_SETTINGS, AlsSettings
from reelwise.operators import least_squares
from reelwise.operators.least_squares import RatingCountStats, LeastSquares
from reelwise.sources.workspace import materialize
from tests.plain_als import collect_factors


@pytest.fixture(scope="module")
def tallies(spark):
    """Generate 20 synthetic ratings for each of 3,000 users, with one movie rated by all."""
    movie_expr = "if(id % 20 = 0, -1, pmod(xxhash64(id), 2000)) AS movie_id"
    rating_expr = "1D + pmod(hash(id), 5) AS rating"
    ratings_df = spark.range(60_000).selectExpr(
        "id div 20 AS user_id", movie_expr, rating_expr, "1L AS copies"
    )
    return materialize(ratings_df)


def test_shuffle_replication_is_bounded_with_many_blocks(spark, tallies, monkeypatch):
    monkeypatch.setattr(least_squares, "core_count", lambda _: 12)
    monkeypatch.setattr(least_squares, "BLOCK_ROWS", 1000)
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            path
            for root in disk_manager.localDirsString()
            for path in Path(root).glob("*/*.data")
        }

    by_user, by_movie = (
        LeastSquares(tallies, *keys, 30)
        for keys in (USER_MOVIE_KEY, USER_MOVIE_KEY[::-1])
    )
    with by_user.facing(by_movie):
        users_df = by_user.shareable(
            init_random_factors(by_user.routed_ids(), [SERVING_SETTINGS]).coalesce(1)
        )
        files_before = list_shuffle_files()
        movies_df = by_movie.vectors(users_df, [RidgeSpec(30, [0.1])], "float")
        assert len(movies_df.collect()) == 2001
        shuffle_bytes = sum(
            path.stat().st_size for path in list_shuffle_files() - files_before
        )
    assert 1 < shuffle_bytes / (3000 * 30 * 4) < 3


@pytest.mark.parametrize(
    ("cores", "hot_rows"), [(1, 50_000), (3, 500), (4, 50_000), (6, 500)]
)
def test_factors_do_not_depend_on_task_assignment(
    tallies, monkeypatch, cores, hot_rows
):
    expected_factors = collect_factors(fit_als(tallies, AlsSettings(4, 2)))
    monkeypatch.setattr(least_squares, "core_count", lambda _: cores)
    monkeypatch.setattr(least_squares, "BLOCK_ROWS", 4000)
    monkeypatch.setattr(least_squares, "HOT_ID_ROWS", hot_rows)
    for actual, expected in zip(
        collect_factors(fit_als(tallies, AlsSettings(4, 2))), expected_factors
    ):
        assert actual.keys() == expected.keys()
        assert max(abs(actual[key] - expected[key]).max() for key in actual) < 1e-5


@pytest.mark.parametrize("n_users", [10**6, 10**7, 10**9])
def test_per_task_vector_memory_and_reads_are_bounded(n_users):
    stats = RatingCountStats(
        20 * n_users, {"user_id": 20}, {"user_id": [(n_users, 20)]}
    )
    assignment = least_squares.TaskAssignment.of(stats, "user_id", 30, 4, 12)
    memory_bytes, read_bytes = (
        120 * stats.ids_per_part("user_id", n)
        for n in (assignment.tasks, assignment.teams)
    )
    assert memory_bytes <= least_squares.HELD_BYTES and read_bytes <= 2 * memory_bytes
    assert (
        stats.total / assignment.tasks / assignment.rounds <= least_squares.BLOCK_ROWS
    )


@pytest.mark.parametrize("length", [1, 5])
def test_each_task_receives_exactly_its_vectors_from_group_batches(length):
    rng = np.random.default_rng(0)
    ids = rng.permutation(900) * 2**33 - 5
    vectors = rng.random((900, length))
    routes = rng.random((900, 6)) < 0.5
    blocks = pa.array([np.flatnonzero(route) for route in routes], pa.list_(pa.int32()))
    routed_vectors = pa.table(
        {"other": ids, "features": to_lists(vectors), "blocks": blocks}
    )
    packed_batches = list(parcels.pack_vectors(routed_vectors.to_batches(300), teams=2))

    for block, is_required in enumerate(routes.T):
        lookup = parcels.VectorLookup()
        for batch in packed_batches:
            if (
                batch["block"][0].as_py() == block % 2
                and block // 2 in batch["seats"][0].as_py()
            ):
                lookup.receive(pa.table(batch))
        matrix, row_indices = lookup.look_up(ids[is_required])
        assert (
            len(matrix) == is_required.sum()
            and (matrix[row_indices] == vectors[is_required]).all()
        )
        with pytest.raises(ValueError, match="do not cover"):
            lookup.look_up(ids[~is_required][:1])
