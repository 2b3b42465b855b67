"""Top-N movie recommendations scored by the weighted ratings of each user's neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numeric import round_for_ranking
from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.operators.joins import distinct_keys
from reelwise.operators.ranking import add_row_numbers, repeat_rows, top_n
from reelwise.operators.unseen import top_unseen_items
from reelwise.sources.workspace import materialize

# Skew threshold: above this many rated movies, avoid joining a neighbour's full history to every
# user who has that neighbour.
LONG_HISTORY = 4096


def recommend_from_neighbors(
    neighbors: DataFrame, matrix: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` unseen movies as ``user_id, place, movie_id, score``.

    ``neighbors`` has columns ``user_id, neighbor_id, weight``. A movie's score is the weighted sum
    of the neighbours' ratings in ``matrix``. Lists shorter than ``n`` are padded with unscored
    movies from ``matrix``, which get a score of 0.
    """
    users = neighbors.select("user_id").distinct()
    scores = _scores(neighbors.where("weight > 0"), users, matrix, n).where(
        round_for_ranking("score") > 0
    )
    top_movies = top_n(
        scores, ["user_id"], [round_for_ranking("score").desc(), "movie_id"], n
    )
    top_movies = materialize(top_movies.select("user_id", "place", "movie_id", "score"))

    list_sizes = users.join(top_movies.groupBy("user_id").count(), "user_id", "left")
    users_to_pad = list_sizes.selectExpr(
        "user_id", f"{n} - coalesce(count, 0) AS wanted"
    ).where("wanted > 0")
    excluded_pairs = matrix.select(*USER_MOVIE_KEY).union(
        top_movies.select(*USER_MOVIE_KEY)
    )
    padding = top_unseen_items(
        users_to_pad, matrix.select("movie_id").distinct(), excluded_pairs
    )
    return top_movies.union(
        padding.selectExpr("user_id", f"place + {n} - wanted", "movie_id", "0D")
    )


def _scores(
    neighbors: DataFrame, users: DataFrame, matrix: DataFrame, n: int
) -> DataFrame:
    """Compute exact scores for all movies that can rank in a user's top ``n``.

    Each user is added as their own neighbour with a weight of negative infinity, which excludes
    the movies they have already rated.
    """
    self_exclusions = users.selectExpr(
        "user_id", "user_id AS neighbor_id", "double('-inf') AS weight"
    )
    history_sizes = matrix.groupBy("user_id").count()
    long_histories = history_sizes.where(f"count > {LONG_HISTORY}").toDF(
        "neighbor_id", "length"
    )
    if long_histories.isEmpty():
        return _sum_scores(
            _weighted_neighbor_ratings(neighbors.union(self_exclusions), matrix)
        )

    large_neighbors = neighbors.join(materialize(long_histories), "neighbor_id")
    largest_neighbors = top_n(
        large_neighbors, ["user_id"], [F.desc("length"), "neighbor_id"], 1
    )
    largest_neighbors = materialize(largest_neighbors.select(*neighbors.columns))
    other_neighbors = neighbors.join(
        largest_neighbors, ["user_id", "neighbor_id"], "left_anti"
    ).union(self_exclusions)
    unskewed, skewed = (
        other_neighbors.join(largest_neighbors, "user_id", how)
        for how in ("anti", "semi")
    )

    candidates = _largest_neighbor_candidates(
        largest_neighbors.join(history_sizes, "user_id"), matrix, n
    )
    skewed_scores = (
        _sum_scores(
            _weighted_neighbor_ratings(skewed, matrix).union(
                candidates.selectExpr(*USER_MOVIE_KEY, "0D")
            )
        )
        .join(largest_neighbors, "user_id")
        .join(_key_by_neighbor(matrix), ["neighbor_id", "movie_id"], "left")
        .selectExpr(*USER_MOVIE_KEY, "score + coalesce(weight * rating, 0) AS score")
    )
    return _sum_scores(_weighted_neighbor_ratings(unskewed, matrix)).union(
        skewed_scores
    )


def _largest_neighbor_candidates(
    largest_neighbors: DataFrame, matrix: DataFrame, n: int
) -> DataFrame:
    """Return the pruned candidate movies from each user's neighbour with the longest history.

    A movie rated only by this neighbour cannot outrank the unseen movies they rated higher. Their
    top ``n + count`` movies are therefore enough, where ``count`` is how many the user has seen.
    """
    histories = _key_by_neighbor(matrix).join(
        distinct_keys(largest_neighbors, "neighbor_id"), "neighbor_id", "semi"
    )
    rating_order = [round_for_ranking("rating").desc(), "movie_id"]
    ranked = add_row_numbers(
        materialize(histories), ["neighbor_id"], place=rating_order
    )
    candidate_ranks = repeat_rows(
        largest_neighbors.withColumn("depth", F.col("count") + n), "depth", "place"
    )
    return candidate_ranks.join(ranked, ["neighbor_id", "place"])


def _key_by_neighbor(matrix: DataFrame) -> DataFrame:
    return matrix.withColumnRenamed("user_id", "neighbor_id")


def _weighted_neighbor_ratings(neighbors: DataFrame, matrix: DataFrame) -> DataFrame:
    neighbor_ratings = neighbors.join(_key_by_neighbor(matrix), "neighbor_id")
    return neighbor_ratings.selectExpr(*USER_MOVIE_KEY, "weight * rating AS score")


def _sum_scores(weighted_ratings: DataFrame) -> DataFrame:
    return weighted_ratings.groupBy(*USER_MOVIE_KEY).agg(F.sum("score").alias("score"))
