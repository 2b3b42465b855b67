"""User-based and item-based k-nearest-neighbour (KNN) collaborative filtering jobs.

Jobs that use the training set share the train/test split and neighbour table when given the same
``out_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.errors import (
    ERROR_REPORT_METRICS,
    OUTCOME_COUNT_METRICS,
    error_metric,
    error_metrics,
)
from reelwise.functions.numeric import round_for_ranking
from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.models.experiment import Experiment
from reelwise.models.item_knn import ItemKnn
from reelwise.models.settings import NUM_RECOMMENDATIONS, NUM_NEIGHBORS
from reelwise.models.user_knn import WEIGHTINGS, UserKnn, weighted_neighbor_rating
from reelwise.operators.catalog import with_titles
from reelwise.operators.tallies import expand_rating_counts
from reelwise.sources.literals import literal_table
from reelwise.sources.tables import TableReader


def knn_user_neighbors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = NUM_NEIGHBORS,
) -> DataFrame:
    """Find each user's ``n`` nearest neighbours by cosine similarity of their training ratings.

    Writes the table as a stage in ``out_dir`` for the recommendation and prediction jobs to reuse.
    """
    return (
        Experiment.open(spark, data_dir, out_dir)
        .user_knn(n)
        .neighbors.drop("shifted_weight")
    )


def knn_recommend_by_sum(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = NUM_RECOMMENDATIONS,
    user_id: int | None = None,
) -> DataFrame:
    """Recommend ``n`` unseen movies to all users, or one user, by the sum of neighbour ratings."""
    experiment = Experiment.open(spark, data_dir, out_dir)
    recommendations = experiment.user_knn(user_id=user_id).recommend_by_sum(n)
    return with_titles(recommendations, experiment.movies)


def knn_recommend_by_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = NUM_RECOMMENDATIONS,
    user_id: int | None = None,
    weighting: str = "shifted",
) -> DataFrame:
    """Recommend ``n`` unseen movies to all users, or one user, by weighted mean rating."""
    experiment = Experiment.open(spark, data_dir, out_dir)
    recommendations = experiment.user_knn(user_id=user_id).recommend_by_estimate(
        n, weighting
    )
    return with_titles(
        recommendations.withColumnRenamed("score", "estimated_rating"),
        experiment.movies,
    )


def knn_one_user(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    user_id: int = 1,
    movie_ids: Sequence[int] | None = None,
    weighting: str = "shifted",
) -> DataFrame:
    """Return one user's predicted and estimated ratings for ``movie_ids`` (default: all movies).

    The neighbour search runs for this user only. ``seen`` flags movies in their training ratings.
    A user with no training ratings has no neighbours and gets 0 for every movie.
    """
    experiment = Experiment.open(spark, data_dir, out_dir)
    requested_movies = experiment.movies
    if movie_ids is not None:
        requested_movies = with_titles(
            literal_table(spark, zip(set(movie_ids)), "movie_id long"), requested_movies
        )
    pairs = requested_movies.select(
        F.lit(user_id).cast("long").alias("user_id"), "movie_id", "title"
    )
    return experiment.user_knn(user_id=user_id).rate(pairs, weighting)


def knn_predict_test_half(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weighting: str = "shifted",
) -> DataFrame:
    """Predict every test rating from the training ratings of the user's neighbours."""
    experiment = Experiment.open(spark, data_dir, out_dir)
    return expand_rating_counts(
        experiment.user_knn().predict(experiment.split.test, weighting)
    )


def knn_user_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weighting: str = "shifted",
) -> DataFrame:
    """Compute per-user error metrics for the user KNN model on the test set."""
    predictions = _rounded_predictions(
        Experiment.open(spark, data_dir, out_dir), weighting
    )
    metrics = error_metrics(
        "n_predictions", "mae", "rmse", *OUTCOME_COUNT_METRICS, weight="copies"
    )
    return predictions.groupBy("user_id").agg(*metrics)


def knn_global_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weighting: str = "shifted",
) -> DataFrame:
    """Compute user KNN test error metrics, overall and for movies that a neighbour rated.

    Movies that no neighbour rated get a prediction of 0, which dominates the overall metrics.
    """
    covered_prediction = "if(n_raters > 0, prediction, NULL)"
    return _rounded_predictions(
        Experiment.open(spark, data_dir, out_dir), weighting
    ).agg(
        *error_metrics(*ERROR_REPORT_METRICS, weight="copies"),
        error_metric("n_predictions", covered_prediction, weight="copies").alias(
            "n_voted"
        ),
        error_metric("rmse", covered_prediction, weight="copies").alias("voted_rmse"),
    )


def knn_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for score requests from full neighbour histories, under both weightings."""
    tables = TableReader(spark, data_dir)
    requests = tables.read("score_requests").select("request_id", *USER_MOVIE_KEY)
    model = UserKnn.fit(
        tables.usable_ratings, users=requests.select("user_id").distinct()
    )
    prediction_cols = [
        weighted_neighbor_rating("shifted").alias("prediction"),
        weighted_neighbor_rating("aligned").alias("aligned_prediction"),
    ]
    return model.poll(requests, prediction_cols)


def knn_settings_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sequence[int] = (5, 10, 19, 30),
) -> DataFrame:
    """Compute the test error for each combination of neighbourhood size and weighting.

    A shorter neighbour list is a prefix of a longer one, so one search covers the whole grid.
    """
    experiment = Experiment.open(spark, data_dir, out_dir)
    param_grid = {f"{w}_{size}": (size, w) for size, w in product(sizes, WEIGHTINGS)}
    prediction_cols = [
        weighted_neighbor_rating(weighting, size).alias(name)
        for name, (size, weighting) in param_grid.items()
    ]
    predictions = experiment.user_knn(max(sizes)).poll(
        experiment.split.test, prediction_cols
    )
    metric_structs = [
        F.struct(
            F.lit(size).cast("long").alias("n_neighbors"),
            F.lit(weighting).alias("weighting"),
            error_metric("n_rows", weight="copies").alias("n_test"),
            error_metric("n_dropped", f"nullif({name}, 0)", weight="copies").alias(
                "n_zero"
            ),
            error_metric("mae", name, weight="copies").alias("mae"),
            error_metric("rmse", name, weight="copies").alias("rmse"),
        )
        for name, (size, weighting) in param_grid.items()
    ]
    return predictions.agg(F.array(*metric_structs).alias("results")).select(
        F.inline("results")
    )


def item_neighbors(
    spark: SparkSession, data_dir: str, n: int = NUM_NEIGHBORS
) -> DataFrame:
    """Find up to ``n`` nearest neighbours of each movie by cosine similarity of their ratings."""
    return ItemKnn.fit(TableReader(spark, data_dir).listed_ratings, n).neighbors


def item_knn_recommend(
    spark: SparkSession, data_dir: str, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend to each user ``n`` unseen movies similar to those they rated."""
    tables = TableReader(spark, data_dir)
    return with_titles(ItemKnn.fit(tables.listed_ratings).recommend(n), tables.movies)


def item_knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for score requests from the user's own ratings of similar movies."""
    tables = TableReader(spark, data_dir)
    requests = tables.read("score_requests").select("request_id", *USER_MOVIE_KEY)
    return ItemKnn.fit(tables.listed_ratings).predict(requests)


def _rounded_predictions(experiment: Experiment, weighting: str) -> DataFrame:
    """Return test set predictions rounded to nine decimal places.

    Rounding keeps floating-point noise from pushing an error across the threshold.
    """
    predictions = experiment.user_knn().predict(experiment.split.test, weighting)
    return predictions.withColumn("prediction", round_for_ranking("prediction"))
