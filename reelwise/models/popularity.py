"""Fallback recommender that ranks movies by the number of users who rated them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.operators.unseen import top_unseen_items


def compute_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each ``movie_id`` in ``movies`` with ``score``, its number of distinct raters."""
    user_counts = ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    movies_with_counts = movies.join(user_counts, "movie_id", "left")
    return movies_with_counts.selectExpr(
        "movie_id", "double(coalesce(n_users, 0)) AS score"
    )


def recommend_popular(
    scores: DataFrame, seen: DataFrame, users: DataFrame
) -> DataFrame:
    """Recommend the most popular unseen movies to ``users``, a table of ``user_id, wanted``.

    Returns ``user_id, place, movie_id, score``.
    """
    recommendations = top_unseen_items(
        users,
        scores.selectExpr("-score AS rank", "movie_id"),
        seen.select(*USER_MOVIE_KEY),
    )
    return recommendations.selectExpr(
        "user_id", "place", "movie_id", "abs(rank) AS score"
    )
