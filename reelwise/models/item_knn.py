"""Item-based collaborative filtering: predict and recommend from the neighbours of rated movies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numeric import round_for_ranking, weighted_mean
from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.models.settings import NUM_RECOMMENDATIONS, NUM_NEIGHBORS
from reelwise.models.user_knn import build_rating_matrix
from reelwise.operators.cosine_search import CosineSearch
from reelwise.operators.inverted_index import (
    top_dot_products,
    find_oversized_vector_ids,
)
from reelwise.operators.ranking import top_n
from reelwise.sources.workspace import materialize


@dataclass(frozen=True)
class ItemKnn:
    """An item-based k-nearest-neighbours model.

    ``matrix`` is the output of ``build_rating_matrix``, and ``neighbors`` has the columns
    ``movie_id, place, neighbor_id, similarity, shared_users``.
    """

    matrix: DataFrame
    neighbors: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, n: int = NUM_NEIGHBORS) -> ItemKnn:
        """Find up to ``n`` nearest neighbours with positive cosine similarity for each movie."""
        matrix = build_rating_matrix(ratings)
        movie_vectors = matrix.selectExpr(
            "movie_id AS id", "user_id AS feature", "rating AS value"
        )
        nearest = CosineSearch(movie_vectors).overlapping(n)
        neighbors = nearest.selectExpr(
            "id AS movie_id",
            "place",
            "neighbor_id",
            "similarity",
            "shared AS shared_users",
        )
        return cls(matrix, materialize(neighbors))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_rated``, the number of the movie's neighbours the user rated, and ``prediction``.

        The prediction is the similarity-weighted mean of those ratings, or 0 if there are none.
        """
        user_ratings = self.matrix.toDF("user_id", "neighbor_id", "own_rating")
        neighbor_ratings = (
            pairs.select(*USER_MOVIE_KEY)
            .distinct()
            .join(self.neighbors, "movie_id")
            .join(user_ratings, ["user_id", "neighbor_id"])
        )
        predictions = neighbor_ratings.groupBy(*USER_MOVIE_KEY).agg(
            F.count("*").alias("n_rated"),
            weighted_mean("own_rating", "similarity").alias("prediction"),
        )
        output_cols = ["n_rated", "prediction"]
        joined = pairs.join(materialize(predictions), USER_MOVIE_KEY, "left")
        return joined.select(*pairs.columns, *output_cols).fillna(0, output_cols)

    def recommend(self, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return the top ``n`` movies for each user as ``user_id, place, movie_id, score``.

        Each rated movie adds rating x similarity to the scores of its neighbours. It also adds
        negative infinity to its own score, which excludes it from the user's recommendations.
        """
        item_weights = self.neighbors.selectExpr(
            "neighbor_id id", "movie_id feature", "similarity weight"
        )
        movies = self.neighbors.where("place = 1")
        item_weights = item_weights.union(
            movies.selectExpr("movie_id", "movie_id", "double('-inf')")
        )
        user_ratings = self.matrix.toDF("id", "feature", "weight")
        n_rows = max(user_ratings.count(), item_weights.count())
        oversized_users = find_oversized_vector_ids(user_ratings, n_rows)
        oversized_items = find_oversized_vector_ids(item_weights, n_rows)
        candidates = top_dot_products(
            user_ratings,
            item_weights,
            n,
            n_rows,
            long_askers=oversized_users,
            long_holders=oversized_items,
        )
        recommendations = top_n(
            candidates, ["id"], [round_for_ranking("score").desc(), "match_id"], n
        )
        return recommendations.selectExpr(
            "id AS user_id", "place", "match_id AS movie_id", "score"
        )
