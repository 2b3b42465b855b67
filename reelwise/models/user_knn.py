"""User-based collaborative filtering: k-nearest-neighbor predictions and recommendations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.numeric import round_for_ranking
from reelwise.functions.ratings import USER_MOVIE_KEY, matches_user
from reelwise.models.settings import NUM_RECOMMENDATIONS, NUM_NEIGHBORS
from reelwise.operators.cosine_search import CosineSearch, rank_neighbors
from reelwise.operators.joins import prepare_skew_join_lookup
from reelwise.operators.tallies import mean_ratings
from reelwise.operators.voting import recommend_from_neighbors
from reelwise.session import freeing_shuffles
from reelwise.sources.workspace import materialize

# Weight column for each weighting scheme. "aligned" uses the neighbor's own similarity.
# "shifted" uses the previous neighbor's similarity, and 1 for the nearest neighbor.
WEIGHTINGS = {"aligned": "similarity", "shifted": "shifted_weight"}

NEIGHBOR_LISTS_DDL = (
    "user_id long, place long, neighbor_id long, similarity double, shared_movies long, "
    "shifted_weight double"
)


def build_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Store each pair's mean rating as ``user_id, movie_id, rating``."""
    return materialize(mean_ratings(ratings).drop("n_ratings"))


def nearest_users(
    matrix: DataFrame, n: int = NUM_NEIGHBORS, query_users: DataFrame | None = None
) -> DataFrame:
    """Find the nearest neighbors of all users in a rating matrix, or only of ``query_users``.

    The result has the schema ``NEIGHBOR_LISTS_DDL``.
    """
    query_ids = None if query_users is None else query_users.selectExpr("user_id AS id")
    return _to_user_neighbor_lists(
        CosineSearch(matrix.toDF("id", "feature", "value")).nearest(n, query_ids)
    )


def weighted_neighbor_rating(
    weighting: str, max_neighbors: int | None = None
) -> Column:
    """Build the weighted mean of the neighbors' ratings, as an aggregate for ``UserKnn.poll``.

    Only neighbors who rated the movie count, optionally limited to the nearest ``max_neighbors``.
    """
    condition = "their_rating IS NOT NULL" + (
        f" AND place <= {max_neighbors}" if max_neighbors else ""
    )
    weight = f"if({condition}, {WEIGHTINGS[weighting]}, NULL)"
    return F.expr(
        f"coalesce(try_divide(sum({weight} * their_rating), sum({weight})), 0)"
    )


@dataclass(frozen=True)
class UserKnn:
    """A rating matrix and its users' materialized neighbor lists (``NEIGHBOR_LISTS_DDL``)."""

    matrix: DataFrame
    neighbors: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, n: int = NUM_NEIGHBORS, users: DataFrame | None = None
    ) -> UserKnn:
        """Find the ``n`` nearest neighbors by cosine for all users, or a table of ``user_id``."""
        with freeing_shuffles(ratings.sparkSession):
            matrix = build_rating_matrix(ratings)
            return cls(matrix, materialize(nearest_users(matrix, n, users)))

    def for_user(self, user_id: int | None) -> UserKnn:
        """Return the model restricted to one user, or covering all users if given None."""
        return UserKnn(self.matrix, self.neighbors.where(matches_user(user_id)))

    def predict(self, pairs: DataFrame, weighting: str = "shifted") -> DataFrame:
        """Add ``n_raters``, the number of neighbors who rated the movie, and ``prediction``.

        The prediction is their weighted mean rating, or 0 if their weights sum to 0. The rows of
        ``pairs`` must be distinct.
        """
        return self.poll(
            pairs, [weighted_neighbor_rating(weighting).alias("prediction")]
        )

    def poll(self, pairs: DataFrame, agg_cols: Sequence[Column]) -> DataFrame:
        """Like ``predict``, but compute multiple ``weighted_neighbor_rating`` columns in one pass.

        Few neighbors have rated any given movie, so each gets a small Bloom filter of their rated
        movies. Only rows that pass the filter are shuffled to look up the rating.
        """
        bit_masks = {
            f"filter_{seed}": f"shiftleft(1L, hash({seed}, movie_id))"
            for seed in (1, 2)
        }
        bloom_filters = self.matrix.groupBy(F.col("user_id").alias("neighbor_id")).agg(
            *(
                F.expr(f"bit_or({mask}) AS {col_name}")
                for col_name, mask in bit_masks.items()
            )
        )
        neighbor_filters = self.neighbors.join(
            prepare_skew_join_lookup(bloom_filters), "neighbor_id"
        )
        neighbor_filters = neighbor_filters.withColumnRenamed("user_id", "asker")
        may_have_rated = " AND ".join(
            f"{col_name} & {mask} != 0" for col_name, mask in bit_masks.items()
        )
        candidates = pairs.join(
            neighbor_filters, F.expr(f"user_id = asker AND {may_have_rated}"), "left"
        )
        neighbor_ratings = self.matrix.toDF("neighbor_id", "movie_id", "their_rating")
        joined = candidates.join(neighbor_ratings, ["neighbor_id", "movie_id"], "left")
        n_raters = F.count("their_rating").alias("n_raters")
        return joined.groupBy(*pairs.columns).agg(n_raters, *agg_cols)

    def rate(self, pairs: DataFrame, weighting: str = "shifted") -> DataFrame:
        """Add ``seen``, ``n_raters`` and two weighted means; suited to few users and many movies.

        ``prediction`` is the same as in ``predict``. ``estimated_rating`` averages over all
        neighbors, treating missing ratings as 0. The cost scales with the neighbors' rating
        histories rather than with the number of pairs.
        """
        weight = F.col(WEIGHTINGS[weighting])
        total_weight = F.sum(weight).over(Window.partitionBy("user_id"))
        neighbor_ratings = self.matrix.toDF("neighbor_id", "movie_id", "their_rating")
        joined = self.neighbors.withColumn("total", total_weight).join(
            neighbor_ratings, "neighbor_id"
        )
        agg_cols = {
            "n_raters": F.count("*"),
            "prediction": weighted_neighbor_rating(weighting),
            "estimated_rating": F.sum(
                F.try_divide(weight * F.col("their_rating"), "total")
            ),
        }
        aggregated = joined.groupBy(*USER_MOVIE_KEY).agg(
            *(value.alias(name) for name, value in agg_cols.items())
        )
        own_ratings = self.matrix.toDF(*USER_MOVIE_KEY, "own_rating")
        scored_pairs = pairs.join(own_ratings, USER_MOVIE_KEY, "left").join(
            aggregated, USER_MOVIE_KEY, "left"
        )
        seen = F.isnotnull("own_rating").alias("seen")
        return scored_pairs.select(*pairs.columns, seen, *agg_cols).fillna(
            0, list(agg_cols)
        )

    def recommend_by_sum(self, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Rank unseen movies by summed neighbor ratings, excluding neighbors with similarity 1."""
        return self._recommend((round_for_ranking("similarity") < 1).cast("double"), n)

    def recommend_by_estimate(
        self, n: int = NUM_RECOMMENDATIONS, weighting: str = "shifted"
    ) -> DataFrame:
        """Rank unseen movies by the weighted mean over all neighbors, with missing ratings as 0."""
        weight = F.col(WEIGHTINGS[weighting])
        total_weight = F.sum(weight).over(Window.partitionBy("user_id"))
        return self._recommend(F.try_divide(weight, total_weight), n)

    def _recommend(self, weight: Column, n: int) -> DataFrame:
        weighted_neighbors = self.neighbors.select(
            "user_id", "neighbor_id", weight.alias("weight")
        )
        return recommend_from_neighbors(weighted_neighbors, self.matrix, n)


def refresh_neighbors(
    old_lists: DataFrame,
    matrix: DataFrame,
    changed_users: DataFrame,
    n: int = NUM_NEIGHBORS,
) -> DataFrame:
    """Incrementally update neighbor lists after ``changed_users`` have changed in ``matrix``.

    Lists are recomputed for users who changed or have a neighbor who did. Every other list still
    holds the nearest unchanged users, so it only needs merging with the nearest changed users.
    """
    search = CosineSearch(matrix.toDF("id", "feature", "value"))
    changed_users = materialize(changed_users.selectExpr("user_id AS id").distinct())
    old_matches = old_lists.where("shared_movies > 0").selectExpr(
        "user_id AS id", "neighbor_id", "similarity", "shared_movies AS shared"
    )
    stale_matches = old_matches.join(
        changed_users.toDF("neighbor_id"), "neighbor_id", "left_semi"
    )
    stale_ids = materialize(stale_matches.select("id").union(changed_users).distinct())
    if 2 * stale_ids.count() > old_lists.where("place = 1").count():
        # Most lists are stale, so one full search is cheaper than two partial ones.
        return _to_user_neighbor_lists(search.nearest(n))

    unaffected_ids = materialize(matrix.selectExpr("user_id AS id").subtract(stale_ids))
    retained_matches = old_matches.join(unaffected_ids, "id", "left_semi")
    new_candidates = search.overlapping(n, of=unaffected_ids, among=changed_users).drop(
        "place"
    )
    recomputed_matches = search.overlapping(n, of=stale_ids).drop("place")
    merged = rank_neighbors(
        retained_matches.unionByName(new_candidates).unionByName(recomputed_matches), n
    )
    return _to_user_neighbor_lists(search.filled(merged, n))


def _to_user_neighbor_lists(neighbors: DataFrame) -> DataFrame:
    return neighbors.selectExpr(
        "id AS user_id",
        "place",
        "neighbor_id",
        "similarity",
        "shared AS shared_movies",
        "lag(similarity, 1, 1D) OVER (PARTITION BY id ORDER BY place) AS shifted_weight",
    )
