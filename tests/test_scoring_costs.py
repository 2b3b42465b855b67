"""Test that block scoring matches join-based scoring without shuffling a vector per pair."""

from pathlib import Path

import pytest

from reelwise.models.als import init_random_factors
from reelwise.models.experiment import Experiment
from reelwise.models.factors import FactorModel
from reelwise.models.settings import SERVING_SETTINGS
from reelwise.operators import dot_search, least_squares
from reelwise.operators.split import TEST, Split
from reelwise.sources.workspace import materialize


@pytest.fixture(scope="module")
def model(spark):
    """Build a model with random factors for 500 users and 400 movies."""
    id_dfs = spark.range(500).toDF("user_id"), spark.range(400).selectExpr(
        f"id * {2**33} movie_id"
    )
    return FactorModel(
        *(materialize(init_random_factors(df, [SERVING_SETTINGS])) for df in id_dfs),
        SERVING_SETTINGS,
    )


@pytest.fixture(scope="module")
def pairs(spark):
    """Build synthetic pairs with duplicates, null and unknown IDs, and 10% of rows on one user."""
    user_expr = "if(id % 10 = 0, 0, nullif(pmod(xxhash64(id, 1), 520), 7)) AS user_id"
    movie_expr = f"nullif(pmod(xxhash64(id), 420), 7) * {2**33} AS movie_id"
    rating_expr = "nullif(id % 5, 0) AS rating"
    return materialize(
        spark.range(40_000).selectExpr("id", user_expr, movie_expr, rating_expr)
    )


@pytest.mark.parametrize(("cores", "hot_rows"), [(1, 50_000), (4, 500), (8, 500)])
def test_block_scoring_matches_join_scoring(model, pairs, monkeypatch, cores, hot_rows):
    monkeypatch.setattr(least_squares, "core_count", lambda _: cores)
    monkeypatch.setattr(least_squares, "BLOCK_ROWS", 5000)
    monkeypatch.setattr(least_squares, "HOT_ID_ROWS", hot_rows)
    actual_df = model.score_stored(pairs)
    expected_df = model.score(pairs)
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_block_scoring_returns_no_rows_when_all_movies_are_unknown(
    model, pairs, monkeypatch
):
    monkeypatch.setattr(least_squares, "BLOCK_ROWS", 1)
    unmatched_df = pairs.where("id IN (0, 10, 20)").selectExpr(
        "user_id", "-1L AS movie_id"
    )
    assert model.score_stored(materialize(unmatched_df)).collect() == []


def test_block_scoring_does_not_shuffle_a_vector_per_pair(
    spark, model, pairs, monkeypatch
):
    monkeypatch.setattr(least_squares, "core_count", lambda _: 4)
    monkeypatch.setattr(least_squares, "BLOCK_ROWS", 5000)
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            path
            for root in disk_manager.localDirsString()
            for path in Path(root).glob("*/*.data")
        }

    files_before = list_shuffle_files()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored_df = model.score_stored(pairs)
        n_scored = len(scored_df.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffle_bytes = sum(
        path.stat().st_size for path in list_shuffle_files() - files_before
    )
    assert 0 < shuffle_bytes / n_scored < 30 * 4 / 2


def test_experiment_uses_block_scoring_for_large_test_set(model, pairs, monkeypatch):
    monkeypatch.setattr(least_squares, "BLOCK_ROWS", 20_000)
    monkeypatch.setattr(Experiment, "model", lambda *_: model)
    expected = model.score(pairs).drop("score").collect()
    monkeypatch.setattr(
        FactorModel, "score", lambda *_: pytest.fail("Pairs carried vectors.")
    )
    experiment = Experiment(
        "", None, Split(pairs.selectExpr("*", f"'{TEST}' AS half")), None
    )
    assert sorted(experiment.predictions(SERVING_SETTINGS).collect()) == sorted(
        expected
    )


def test_seen_movies_in_pruned_tiles_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(dot_search, "TILE_ITEMS", 100)
    users_df = spark.range(100).selectExpr("id AS user_id", "array(1F) AS features")
    movies_df = spark.range(2000).selectExpr(
        "id AS movie_id", "array(float(id)) AS features"
    )
    seen_df = spark.range(100_000).selectExpr(
        "id % 100 AS user_id", "id div 100 * 2 + 1 AS movie_id"
    )
    model = FactorModel(materialize(users_df), materialize(movies_df))
    seen_df = materialize(seen_df)
    tiles_df = materialize(model.movie_tiles())
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            path
            for root in disk_manager.localDirsString()
            for path in Path(root).glob("*/*.data")
        }

    files_before = list_shuffle_files()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recommendations = model.recommend(seen_df, 1, tiles=tiles_df).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(recommendations) == [(user, 1, 1998, 1998.0) for user in range(100)]
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < 100_000
    )
