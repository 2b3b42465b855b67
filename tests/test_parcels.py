"""Test that vectors are packed losslessly into a few compact rows for shuffling between blocks."""

import numpy as np
import pyarrow as pa
import pytest

from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.kernels.arrays import to_lists, to_matrix
from reelwise.kernels.parcels import pack_vectors, unpack_vectors
from reelwise.kernels.regression import RidgeSpec
from reelwise.models.als import init_random_factors
from reelwise.models.settings import SERVING_SETTINGS
from reelwise.operators.least_squares import LeastSquares
from reelwise.operators.tallies import collapse_duplicate_ratings
from reelwise.sources.tables import TableReader
from reelwise.sources.workspace import materialize
from tests.comparing import to_rows


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_packing_round_trips_vectors_per_block_and_reduces_size(dtype):
    rng = np.random.default_rng(0)
    ids = np.arange(3000) * 2**33 - 5
    vectors = rng.random((3000, 30)).astype(dtype)
    vectors[0, :4] = 0.0, -0.0, -1e30, 1e-40
    routes = rng.random((3000, 4)) < 0.5
    routes[0] = True
    blocks = pa.array([np.flatnonzero(route) for route in routes], pa.list_(pa.int32()))
    routed = pa.table({"other": ids, "features": to_lists(vectors), "blocks": blocks})
    packed = pa.Table.from_batches(pack_vectors(routed.to_batches(1000)))

    assert len(packed) == 3 * 4
    assert packed.nbytes < routes.sum() * vectors[0].nbytes
    for block, mask in enumerate(routes.T):
        unpacked = unpack_vectors(packed.filter(packed["block"].to_numpy() == block))
        assert unpacked["other"].to_pylist() == ids[mask].tolist()
        assert (
            to_matrix(unpacked["features"], dtype=None).tobytes()
            == vectors[mask].tobytes()
        )


def test_relay_emits_at_most_one_row_per_block_pair(spark, sample_dir):
    rating_counts_df = materialize(
        collapse_duplicate_ratings(TableReader(spark, sample_dir).usable_ratings)
    )
    movies_df = materialize(
        init_random_factors(
            rating_counts_df.select("movie_id").distinct(), [SERVING_SETTINGS]
        )
    )
    user_solver, movie_solver = (
        LeastSquares(rating_counts_df, *keys, 100_000)
        for keys in (USER_MOVIE_KEY, USER_MOVIE_KEY[::-1])
    )
    ridge_specs = [RidgeSpec(SERVING_SETTINGS.rank, [0.1])]
    with user_solver.facing(movie_solver):
        packed_df = materialize(user_solver.relay(movies_df, ridge_specs, "float"))
        actual, expected = (
            dict(
                to_rows(
                    movie_solver.vectors(users_df, ridge_specs, "double").drop("blocks")
                )
            )
            for users_df in (
                packed_df,
                user_solver.vectors(movies_df, ridge_specs, "float"),
            )
        )
    assert 1 < packed_df.count() <= packed_df.select("block").distinct().count() ** 2
    assert actual == {
        movie: pytest.approx(vector, abs=1e-10) for movie, vector in expected.items()
    }
