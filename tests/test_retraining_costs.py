"""Test that a large ALS fit stores its factors compactly between iterations."""

from pathlib import Path

from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.kernels.regression import RidgeSpec
from reelwise.models.als import init_random_factors
from reelwise.models.settings import SERVING_SETTINGS
from reelwise.operators import least_squares
from reelwise.sources.workspace import materialize


def test_materialized_factors_are_smaller_than_raw_floats(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "core_count", lambda _: 4)
    monkeypatch.setattr(least_squares, "BLOCK_ROWS", 10_000)
    columns = (
        "id div 20 user_id",
        "pmod(xxhash64(id), 2000) movie_id",
        "1D + id % 5 rating",
    )
    rating_counts_df = materialize(
        spark.range(100_000).selectExpr(*columns, "1L AS copies")
    )
    movies_df = init_random_factors(
        spark.range(2000).toDF("movie_id"), [SERVING_SETTINGS]
    )
    user_solver, movie_solver = (
        least_squares.LeastSquares(rating_counts_df, *keys, 30)
        for keys in (USER_MOVIE_KEY, USER_MOVIE_KEY[::-1])
    )
    with user_solver.facing(movie_solver):
        users_df = user_solver.vectors(movies_df, [RidgeSpec(30, [0.1])], "float")
    stored_bytes = sum(
        Path(path.removeprefix("file:")).stat().st_size
        for path in users_df.inputFiles()
    )
    assert users_df.count() == 5000
    assert 0 < stored_bytes < 5000 * 30 * 4
