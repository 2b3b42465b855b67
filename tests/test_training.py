"""Tests for the ALS jobs against a NumPy reference, held-out ratings and the saved factors."""

import json
import random
import statistics
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS

from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.kernels.regression import RidgeSpec
from reelwise.models import als, experiment, tuning
from reelwise.models.factors import FactorModel
from reelwise.models.settings import PARAM_GRID, SERVING_SETTINGS, AlsSettings
from reelwise.operators.least_squares import RatingCountStats, LeastSquares
from reelwise.operators.tallies import collapse_duplicate_ratings, expand_rating_counts
from reelwise.plans.common_sql import SPLIT, VALID_RATINGS
from reelwise.sources.literals import literal_table
from reelwise.sources.tables import TableReader
from reelwise.sources.workspace import materialize, get_shared_dir
from tests import plain_als
from tests.comparing import to_rows, run_sql
from tests.plain_als import rmse, collect_factors

SMALL_GRID = [AlsSettings(rank, 3, reg) for rank in (2, 6) for reg in (0.1, 0.001)]


def query_ratings(data_dir, ctes, table_name):
    return to_rows(
        run_sql(
            f"WITH {ctes} SELECT user_id, movie_id, rating FROM {table_name}", data_dir
        )
    )


@pytest.fixture(scope="module")
def train(sample_dir):
    return query_ratings(sample_dir, SPLIT, "train")


@pytest.fixture(scope="module")
def held_out(sample_dir):
    return query_ratings(sample_dir, SPLIT, "test")


@pytest.fixture(scope="module")
def shared_out(tmp_path_factory):
    """Return a shared output directory so that jobs reuse the split and the serving model."""
    return str(tmp_path_factory.mktemp("training"))


@pytest.fixture(scope="module")
def predictions(spark, sample_dir, shared_out, held_out):
    """``user_id, movie_id, rating, prediction``, worked out here from the serving vectors."""
    run = experiment.Experiment.open(spark, sample_dir, shared_out)
    users, movies = collect_factors(run.model(SERVING_SETTINGS))
    return [
        (u, m, r, min(users[u] @ movies[m], 5.0)) for u, m, r in held_out if m in movies
    ]


def test_unclipped_rmse_matches_spark_ml_evaluator(spark, sample_dir, shared_out):
    run = experiment.Experiment.open(spark, sample_dir, shared_out)
    scored_df = expand_rating_counts(run.model(SERVING_SETTINGS).score(run.split.test))
    expected = RegressionEvaluator(labelCol="rating", predictionCol="score").evaluate(
        scored_df
    )
    assert run.evaluation(SERVING_SETTINGS).first().rmse == pytest.approx(expected)


def test_serving_model_rmse_is_close_to_spark_ml_als(
    spark, train, held_out, predictions
):
    id_to_index = {
        key: index
        for index, key in enumerate({key for row in train for key in row[:2]})
    }

    def encode_ids(ratings):
        rows = [
            (id_to_index[user], id_to_index.get(movie, -1), rating)
            for user, movie, rating in ratings
        ]
        return spark.createDataFrame(rows, "user int, item int, rating double")

    estimator = ALS(
        rank=30, regParam=0.1, nonnegative=True, coldStartStrategy="drop", seed=1
    )
    spark_ml_rows = (
        estimator.setNumBlocks(1)
        .fit(encode_ids(train))
        .transform(encode_ids(held_out))
        .collect()
    )
    expected = rmse(min(row.prediction, 5) - row.rating for row in spark_ml_rows)
    assert rmse(row[3] - row[2] for row in predictions) == pytest.approx(
        expected, rel=0.1
    )


def test_large_data_code_paths_produce_same_factors(spark, odd_dir, request):
    rating_counts_df = materialize(
        collapse_duplicate_ratings(TableReader(spark, odd_dir).usable_ratings)
    )
    small_path_factors = collect_factors(
        als.fit_als(rating_counts_df, AlsSettings(4, 3))
    )
    request.getfixturevalue("tiny_limits")
    scratch_dir = Path(get_shared_dir(spark).removeprefix("file:"), "reelwise")
    paths_before = set(scratch_dir.iterdir())
    large_path_factors = collect_factors(
        als.fit_als(rating_counts_df, AlsSettings(4, 3))
    )
    for small, large in zip(small_path_factors, large_path_factors):
        assert small.keys() == large.keys()
        assert all(small[key] == pytest.approx(large[key], abs=1e-4) for key in small)
    assert len(set(scratch_dir.iterdir()) - paths_before) == 2


def test_als_iteration_shuffles_only_factors(spark, sample_dir, capsys):
    rating_counts_df = materialize(
        collapse_duplicate_ratings(TableReader(spark, sample_dir).usable_ratings)
    )
    movies_df = materialize(
        als.init_random_factors(
            rating_counts_df.select("movie_id").distinct(), [SERVING_SETTINGS]
        )
    )
    by_user, by_movie = (
        LeastSquares(rating_counts_df, *keys, 100_000)
        for keys in (USER_MOVIE_KEY, USER_MOVIE_KEY[::-1])
    )
    ridge_specs = [RidgeSpec(SERVING_SETTINGS.rank, [0.1])]
    with by_user.facing(by_movie):
        by_movie.solve(
            materialize(by_user.solve(movies_df, ridge_specs)), ridge_specs
        ).explain()
    plan = capsys.readouterr().out
    plan_above_scan, cache_scan, _ = plan.partition("InMemoryTableScan")
    assert cache_scan and "Exchange" not in plan_above_scan and "Join" not in plan


def test_rating_count_stats_cover_users_and_movies(spark):
    ratings_df = literal_table(
        spark, [(1, 1), (1, 2), (1, 3), (2, 1)], "user_id long, movie_id long"
    )
    assert RatingCountStats.of(ratings_df, *USER_MOVIE_KEY) == RatingCountStats(
        4, {"user_id": 3, "movie_id": 2}
    )
    assert RatingCountStats.of(ratings_df.limit(0), "user_id") == RatingCountStats(
        0, {"user_id": 0}
    )


def test_grid_fit_is_exact_for_each_setting_with_hot_keys(spark, odd_dir, tiny_limits):
    grid = [AlsSettings(3, 1, 0.1), AlsSettings(8, 1, 0.02)]
    rating_counts_df = materialize(
        collapse_duplicate_ratings(TableReader(spark, odd_dir).usable_ratings)
    )
    users, movies = collect_factors(
        FactorModel(*als.fit_als_grid(rating_counts_df, grid))
    )
    ratings = query_ratings(odd_dir, VALID_RATINGS, "usable")
    for settings, factor_slice in zip(grid, (slice(0, 3), slice(3, 11))):
        fixed_factors = {
            movie: vector[factor_slice] for movie, vector in movies.items()
        }
        for user, expected in plain_als.fit_users(
            ratings, fixed_factors, settings.reg_param
        ).items():
            assert users[user][factor_slice] == pytest.approx(expected, abs=1e-5)


def test_implicit_fit_with_hot_keys_minimizes_loss_over_all_pairs(
    spark, odd_dir, tiny_limits
):
    rating_counts_df = materialize(
        collapse_duplicate_ratings(TableReader(spark, odd_dir).usable_ratings)
    )
    users, movies = collect_factors(
        als.fit_als(rating_counts_df, AlsSettings(4, 1, 0.1, implicit=True))
    )
    means_sql = f"WITH {VALID_RATINGS} SELECT user_id, movie_id, avg(rating) FROM usable GROUP BY ALL"
    means = {
        (user, movie): rating
        for user, movie, rating in to_rows(run_sql(means_sql, odd_dir))
    }
    for user, x in users.items():
        gradient = sum(
            (
                (1 + means[user, m]) * (x @ y - 1) * y + 0.1 * x
                if (user, m) in means
                else (x @ y) * y
            )
            for m, y in movies.items()
        )
        assert np.minimum(gradient, x) == pytest.approx(0, abs=1e-4)


def test_param_grid_has_sixteen_settings():
    assert {(s.rank, s.iterations, s.reg_param) for s in PARAM_GRID} == {
        (rank, 10, reg) for rank in (5, 10, 20, 30) for reg in (0.1, 0.05, 0.01, 0.001)
    }


def test_tuning_breaks_ties_in_favor_of_simpler_model():
    trials = [tuning.Trial(settings, [0.7, None]) for settings in reversed(PARAM_GRID)]
    assert tuning.select_best_trial(trials).settings == AlsSettings(
        rank=5, reg_param=0.1
    )


def test_assign_folds_distributes_all_duplicate_ratings_evenly(spark):
    rating_counts_df = spark.sql(
        "SELECT 1L user_id, id movie_id, 4D rating, id + 1 copies FROM range(200)"
    )
    fold_sizes = dict(
        to_rows(tuning.assign_folds(rating_counts_df, 5).groupBy("fold").sum("copies"))
    )
    assert sum(fold_sizes.values()) == 20_100
    assert fold_sizes == pytest.approx(dict.fromkeys(range(5), 4020), rel=0.02)
