"""NumPy reference implementation of non-negative ALS (coordinate descent) for testing the jobs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from reelwise.models.factors import FactorModel
from tests.comparing import to_rows

Ratings = Sequence[tuple[int, int, float]]
Vectors = dict[int, np.ndarray]


def collect_factors(model: FactorModel) -> tuple[Vectors, Vectors]:
    """Collect a model's user and movie factors into dicts keyed by ID."""
    return tuple(
        {key: np.array(features) for key, features in to_rows(factors_df)}
        for factors_df in (model.users, model.movies)
    )


def top_unseen_movies(
    model: FactorModel, ratings: Ratings, n: int = 5
) -> Iterator[tuple]:
    """Yield ``(user, rank, movie, score)`` for the top ``n`` movies each user has not rated."""
    users, movies = collect_factors(model)
    seen = {(user, movie) for user, movie, _ in ratings}
    for user, x in users.items():
        scores = [
            (-sum(x * y), movie)
            for movie, y in movies.items()
            if (user, movie) not in seen
        ]
        for rank, (neg_score, movie) in enumerate(sorted(scores)[:n], start=1):
            yield user, rank, movie, -neg_score


def fit_users(ratings: Ratings, movies: Vectors, reg_param: float) -> Vectors:
    """Solve for the user factors with the movie factors held fixed."""
    user_index = {
        user: index for index, user in enumerate({user for user, _, _ in ratings})
    }
    rank = len(next(iter(movies.values())))
    grams = np.zeros((len(user_index), rank, rank))
    rhs = np.zeros((len(user_index), rank))
    for user, movie, rating in ratings:
        grams[user_index[user]] += np.outer(
            movies[movie], movies[movie]
        ) + reg_param * np.eye(rank)
        rhs[user_index[user]] += rating * movies[movie]

    solutions = np.zeros_like(rhs)
    previous = np.ones_like(rhs)
    while np.abs(solutions - previous).max() > 1e-10:
        previous = solutions.copy()
        for dim in range(rank):
            gradient = (grams[:, dim] * solutions).sum(axis=1) - rhs[:, dim]
            solutions[:, dim] = np.maximum(
                solutions[:, dim] - gradient / grams[:, dim, dim], 0
            )
    return dict(zip(user_index, solutions))


def fit_movies(ratings: Ratings, users: Vectors, reg_param: float) -> Vectors:
    """Solve for the movie factors with the user factors held fixed."""
    return fit_users(
        [(movie, user, rating) for user, movie, rating in ratings], users, reg_param
    )


def fit(ratings: Ratings, rank: int, reg_param: float) -> tuple[Vectors, Vectors]:
    """Run ten ALS iterations from a random initialization."""
    rng = np.random.default_rng(0)
    users = {
        user: rng.random(rank) / math.sqrt(rank / 3) for user, _, _ in sorted(ratings)
    }
    for _ in range(10):
        movies = fit_movies(ratings, users, reg_param)
        users = fit_users(ratings, movies, reg_param)
    return users, movies


def objective(
    ratings: Ratings, users: Vectors, movies: Vectors, reg_param: float
) -> float:
    """Return the sum of squared errors plus a per-rating L2 penalty on both factor vectors."""
    pairs = [(users[user], movies[movie], rating) for user, movie, rating in ratings]
    return sum(
        (x @ y - rating) ** 2 + reg_param * (x @ x + y @ y) for x, y, rating in pairs
    )


def model_rmse(
    ratings: Ratings, users: Vectors, movies: Vectors, cap: float = math.inf
) -> float:
    """Return the RMSE over the ratings whose user and movie both have factors."""
    scorable = [row for row in ratings if row[0] in users and row[1] in movies]
    return rmse(
        min(users[user] @ movies[movie], cap) - rating
        for user, movie, rating in scorable
    )


def rmse(errors: Iterable[float]) -> float:
    """Return the root mean square of ``errors``."""
    return math.sqrt(np.mean(np.square(list(errors))))
