"""Jobs that profile the ratings data before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.models.experiment import split_ratings
from reelwise.operators.catalog import with_titles
from reelwise.operators.joins import distinct_keys
from reelwise.operators.ranking import first_n_rows, running_total
from reelwise.operators.statistics import describe, sparsity_report
from reelwise.operators.tallies import mean_ratings
from reelwise.sources.tables import TableReader
from reelwise.sources.workspace import materialize


def data_overview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview the first ``n`` rated movies and first ``n`` ratings, with total counts for each."""
    tables = TableReader(spark, data_dir)
    rated_movie_ids = tables.usable_ratings.select("movie_id").distinct()

    def build_section(name: str, df: DataFrame) -> DataFrame:
        row_count = df.groupBy().count().scalar()
        return first_n_rows(df, n).withColumns(
            {"section": F.lit(name), "section_total": row_count}
        )

    movies = build_section(
        "movies",
        tables.movies.select("movie_id", "title").join(rated_movie_ids, "movie_id"),
    )
    ratings = build_section(
        "ratings", tables.listed_ratings.select(*USER_MOVIE_KEY, "rating")
    )
    overview = movies.unionByName(ratings, allowMissingColumns=True)
    return overview.select(
        "section", "place", *USER_MOVIE_KEY, "title", "rating", "section_total"
    )


def split_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sparsity of the user-movie matrix for the train, test and combined sets."""
    return sparsity_report(split_ratings(TableReader(spark, data_dir)))


def train_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the train set's numeric columns."""
    train = split_ratings(TableReader(spark, data_dir)).train
    return describe(train, [*USER_MOVIE_KEY, "rating"])


def cold_start_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List movies that appear only in the test set and therefore cannot be scored by any model."""
    tables = TableReader(spark, data_dir)
    split = split_ratings(tables).stored()
    cold_start_ratings = split.test.join(
        distinct_keys(split.train, "movie_id"), "movie_id", "left_anti"
    )
    dropped_counts = cold_start_ratings.groupBy("movie_id").agg(
        F.sum("copies").alias("n_dropped"), F.count_distinct("user_id").alias("n_users")
    )
    test_share = F.col("n_dropped") / split.test.agg(F.sum("copies")).scalar()
    return with_titles(
        dropped_counts.withColumn("share_of_test", test_share), tables.movies
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating count, user count, mean rating and popularity rank per catalog movie."""
    tables = TableReader(spark, data_dir)
    user_movie_means = mean_ratings(tables.usable_ratings)
    movie_aggregates = user_movie_means.groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.count("*").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    catalog = tables.movies.select("movie_id", "title").join(
        movie_aggregates, "movie_id", "left"
    )
    stats = materialize(catalog.fillna(0, ["n_ratings", "n_users"]))

    # Rank the distinct user counts to avoid sorting the whole catalog.
    cumulative_counts = running_total(
        stats.groupBy("n_users").count(), [], [F.desc("n_users")], F.col("count")
    )
    ranks = cumulative_counts.selectExpr(
        "n_users", "running_total - count + 1 AS popularity_rank"
    )
    return stats.join(ranks, "n_users").select(*stats.columns, "popularity_rank")
