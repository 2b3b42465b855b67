"""Incremental updates to a factor model without full retraining."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from reelwise.kernels.regression import RidgeSpec
from reelwise.models.als import init_random_factors
from reelwise.models.factors import FactorModel
from reelwise.models.settings import SERVING_SETTINGS, AlsSettings
from reelwise.operators.least_squares import LeastSquares
from reelwise.operators.tallies import collapse_duplicate_ratings
from reelwise.sources.workspace import materialize


def fold_in_users(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Fit factors for the users in ``ratings``, holding the model's movie factors fixed.

    Ratings of movies not in the model are ignored.
    Returns ``user_id, n_ratings, objective, features``.
    """
    solutions = _fit(
        collapse_duplicate_ratings(ratings),
        "user_id",
        model.movies,
        get_model_settings(model),
    )
    return solutions.selectExpr(
        "user_id", "n_ratings", "squared_error + own_penalty AS objective", "features"
    )


def refit_affected_factors(
    model: FactorModel, user_rating_counts: DataFrame, movie_rating_counts: DataFrame
) -> FactorModel:
    """Refit a subset of users and movies, each from the stored counts of all its ratings.

    Runs one ALS iteration restricted to those ids: users first, then movies. ``model`` only needs
    the factors that the rating counts reference. New movies are initialized with random factors.
    """
    settings = get_model_settings(model)

    def refit(
        rating_counts: DataFrame, key: str, fixed_factors: DataFrame
    ) -> DataFrame:
        solutions = _fit(rating_counts, key, fixed_factors, settings)
        return materialize(solutions.selectExpr(key, "CAST(features AS array<float>)"))

    new_movies = movie_rating_counts.select("movie_id").subtract(
        model.movies.select("movie_id")
    )
    updated_users = refit(
        user_rating_counts,
        "user_id",
        model.movies.union(init_random_factors(new_movies, [settings])),
    )
    all_users = model.users.join(updated_users, "user_id", "left_anti").union(
        updated_users
    )
    return FactorModel(
        updated_users, refit(movie_rating_counts, "movie_id", all_users), settings
    )


def get_model_settings(model: FactorModel) -> AlsSettings:
    """Return the model's settings, defaulting to the serving settings with the model's rank."""
    return model.settings or replace(
        SERVING_SETTINGS, rank=model.rank or SERVING_SETTINGS.rank
    )


def _fit(
    rating_counts: DataFrame, key: str, fixed_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    fixed_key = fixed_factors.columns[0]
    matched_ratings = materialize(
        rating_counts.join(fixed_factors, fixed_key, "left_semi")
    )
    ridge_specs = [RidgeSpec(settings.rank, [settings.reg_param])]
    return LeastSquares(matched_ratings, key, fixed_key, settings.rank).solve(
        fixed_factors, ridge_specs
    )
