"""Approximate jobs that trade a little accuracy for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.errors import abs_error, error_metric
from reelwise.functions.numeric import hash_fraction
from reelwise.functions.ratings import USER_MOVIE_KEY, sparsity, utc_date
from reelwise.models.experiment import split_ratings
from reelwise.models.factors import FactorModel
from reelwise.models.settings import NUM_RECOMMENDATIONS, NUM_NEIGHBORS
from reelwise.models.shortlist import recommend_from_shortlist
from reelwise.models.user_knn import UserKnn, build_rating_matrix
from reelwise.operators.approximate_search import find_approximate_neighbors
from reelwise.operators.split import SEED
from reelwise.session import freeing_shuffles
from reelwise.sources.tables import TableReader
from reelwise.sources.workspace import materialize

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15

_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


def approx_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, movies, user-movie pairs and sparsity, per year and overall.

    Uses a single scan and shuffles only HyperLogLog sketches. The overall estimates come from
    merging the yearly sketches.
    """
    year = F.lpad(F.year(utc_date(F.col("rated_at"))).cast("string"), 4, "0")
    sketch_cols = {
        "n_users": "user_id",
        "n_movies": "movie_id",
        "n_pairs": F.xxhash64(*USER_MOVIE_KEY),
    }
    ratings_by_year = TableReader(spark, data_dir).usable_ratings.groupBy(
        F.coalesce(year, F.lit("unknown")).alias("rating_year")
    )
    sketches = ratings_by_year.agg(
        F.count("*").alias("n_ratings"),
        *(
            F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in sketch_cols.items()
        ),
    )
    estimates = sketches.rollup("rating_year").agg(
        F.sum("n_ratings").alias("n_ratings"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_cols
        ),
    )
    return estimates.fillna("all").withColumn("sparsity", sparsity())


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the saved model's absolute error quantiles on the full history, per star level.

    The relative rank error of each quantile is at most 1 / ``accuracy``.
    """
    scored = FactorModel.load(spark, data_dir).score(
        TableReader(spark, data_dir).usable_ratings
    )
    errors = scored.select(F.ceil("rating").alias("stars"), abs_error().alias("error"))
    error_stats = errors.groupBy("stars").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("error", list(_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
        F.max("error").alias("max_error"),
    )
    quantiles = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return error_stats.select("stars", "n_rows", *quantiles, "max_error")


def approx_user_neighbors(
    spark: SparkSession, data_dir: str, n: int = NUM_NEIGHBORS, depth: int = 256
) -> DataFrame:
    """Find each user's ``n`` approximate nearest neighbours, at a cost linear in the rating count.

    For each movie, candidates are limited to the ``depth`` raters whose rating vectors give it the
    most weight. The depth is increased if an exact search on a sample shows that recall is too low.
    """
    with freeing_shuffles(spark):
        matrix = build_rating_matrix(TableReader(spark, data_dir).usable_ratings)
        neighbors = find_approximate_neighbors(
            matrix.toDF("id", "feature", "value"), n, depth
        )
    return neighbors.selectExpr("id AS user_id", "place", "neighbor_id", "similarity")


def approx_recommend_all(
    spark: SparkSession, data_dir: str, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend ``n`` unseen movies to every user from a shortlist of top-ranking candidates."""
    tables = TableReader(spark, data_dir)
    model = FactorModel.load(spark, data_dir).within(tables.movies)
    return recommend_from_shortlist(model, tables.usable_ratings, n)


def approx_knn_rmse(
    spark: SparkSession, data_dir: str, sample_size: int = 4000
) -> DataFrame:
    """Estimate the user KNN model's test RMSE from a sample of about ``sample_size`` users.

    Users are sampled with probability proportional to their test rating count and weighted by the
    inverse of that probability. Every rating therefore has the same expected weight, and very
    active users are always sampled.
    """
    split = split_ratings(TableReader(spark, data_dir)).stored()
    n_test = split.test.agg(F.sum("copies")).first()[0] or 0
    inclusion_prob = F.least(
        F.sum("copies") * (sample_size / max(n_test, 1)), F.lit(1.0)
    )
    users = split.test.groupBy("user_id").agg(inclusion_prob.alias("chance"))
    sampled_users = materialize(
        users.where(hash_fraction(F.lit(SEED), "user_id") < F.col("chance"))
    )
    predictions = UserKnn.fit(split.train, users=sampled_users).predict(
        split.test.join(sampled_users, "user_id")
    )
    return predictions.agg(
        F.lit(n_test).cast("long").alias("n_test"),
        error_metric("rmse", weight="copies / chance").alias("estimated_rmse"),
    )
