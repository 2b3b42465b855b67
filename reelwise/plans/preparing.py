"""Data preparation jobs, from raw ratings to the train/test split used by the models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ratings import REJECTION_REASONS, USER_MOVIE_KEY, matches_user
from reelwise.models.experiment import Experiment, split_ratings
from reelwise.models.settings import NUM_RECOMMENDATIONS
from reelwise.operators.catalog import with_rejection_reason, with_titles
from reelwise.operators.ranking import add_row_numbers, repeat_rows, running_total
from reelwise.operators.split import (
    TEST,
    TRAIN,
    balanced_split,
    require_balanced,
    compute_split_balance,
)
from reelwise.operators.tallies import top_n_per_user, mean_ratings
from reelwise.sources.literals import literal_table, add_missing_labels
from reelwise.sources.sinks import write_partitioned_by_user, write_table
from reelwise.sources.tables import TableReader
from reelwise.sources.workspace import materialize, resolve_output_dir

_log = logging.getLogger(__name__)


def ratings_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count invalid ratings by rejection reason, and valid ones as first or repeated ratings.

    Writes invalid rows, with their rejection reason, to ``rejected_ratings``. CSV records that
    cannot be parsed as ratings are written to ``unreadable_ratings``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "ratings_quality_report")
    tables = TableReader(spark, data_dir)
    ratings = tables.read("ratings", output_dir)
    validated = (
        with_rejection_reason(ratings, tables.movies)
        .drop("title")
        .withColumnRenamed("fault", "finding")
    )
    write_table(
        validated.where("finding IS NOT NULL"), f"{output_dir}/rejected_ratings"
    )

    pair_counts = validated.groupBy("finding", *USER_MOVIE_KEY).count()
    findings = pair_counts.selectExpr(
        "user_id",
        """stack(2,
            coalesce(finding, 'first_rating'), if(finding IS NULL, 1, count),
            'repeated_pair', if(finding IS NULL, count - 1, 0)
        ) AS (finding, n_rows)""",
    ).where("n_rows > 0")
    counts = findings.groupBy("finding").agg(
        F.sum("n_rows").alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )
    report = add_missing_labels(
        counts, "finding", [*REJECTION_REASONS, "first_rating", "repeated_pair"]
    )
    row_share = F.try_divide("n_rows", ratings.groupBy().count().scalar())
    return report.fillna(0).withColumn("row_share", row_share)


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid ratings to the movie catalog to add title and genres."""
    tables = TableReader(spark, data_dir)
    joined = tables.usable_ratings.join(tables.movies, "movie_id")
    return joined.select(*USER_MOVIE_KEY, "rating", "rated_at", "title", "genres")


def prepare_train_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each user's ratings evenly into train and test sets, with titles.

    Writes the ``train`` and ``test`` tables only after the split passes the balance check.
    Training and nearest-neighbor jobs run with the same ``out_dir`` reuse this split.
    """
    experiment = Experiment.open(spark, data_dir, out_dir)
    require_balanced(compute_split_balance(experiment.split))

    def write_split(split_name: str) -> DataFrame:
        df = experiment.titled_rows(experiment.split.half(split_name))
        return write_table(df, f"{experiment.out}/{split_name}").withColumn(
            "half", F.lit(split_name)
        )

    return write_split(TRAIN).union(write_split(TEST))


def split_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train and test ratings per user; raise an error naming unbalanced users, if any."""
    balance = materialize(
        compute_split_balance(split_ratings(TableReader(spark, data_dir)))
    )
    require_balanced(balance)
    return balance


def user_movie_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse train matrix entries, with contiguous zero-based row and column indices."""
    entries = materialize(
        mean_ratings(split_ratings(TableReader(spark, data_dir)).train)
    )
    ids = materialize(entries.unpivot([], USER_MOVIE_KEY, "side", "id").distinct())
    numbered_ids = materialize(add_row_numbers(ids, ["side"], place=["id"]))
    for id_col, index_col in zip(USER_MOVIE_KEY, ("row_index", "column_index")):
        index_lookup = numbered_ids.where(f"side = '{id_col}'")
        entries = entries.join(
            index_lookup.selectExpr(f"id AS {id_col}", f"place - 1 AS {index_col}"),
            id_col,
        )
    return entries.selectExpr(
        *USER_MOVIE_KEY, "row_index", "column_index", "rating mean_rating", "n_ratings"
    )


def user_movie_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Pivot each user's train ratings of the ``n`` most rated movies to columns; 0 means unrated.

    Writes the mapping from columns ``top_1``, ``top_2``, ... to movie IDs to ``pivot_columns``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "user_movie_pivot")
    entries = materialize(
        mean_ratings(split_ratings(TableReader(spark, data_dir)).train)
    )
    most_rated = (
        entries.groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id").head(n)
    )
    column_names = [f"top_{rank}" for rank in range(1, n + 1)]
    movie_id_by_column = {
        name: row.movie_id for name, row in zip(column_names, most_rated)
    }
    _log.info("Pivot columns: %s", movie_id_by_column)
    column_mapping = literal_table(
        spark, movie_id_by_column.items(), "column_name string, movie_id long"
    )
    write_table(column_mapping, f"{output_dir}/pivot_columns")

    movie_filters = {
        name: F.col("movie_id") == movie_id_by_column.get(name) for name in column_names
    }
    agg_exprs = (
        F.max(F.when(movie_filters[name], F.col("rating"))).alias(name)
        for name in column_names
    )
    return entries.groupBy("user_id").agg(*agg_exprs).fillna(0.0)


def user_top_rated(
    spark: SparkSession,
    data_dir: str,
    n: int = NUM_RECOMMENDATIONS,
    user_id: int | None = None,
) -> DataFrame:
    """Return the top ``n`` train ratings per user, with titles, optionally for a single user."""
    tables = TableReader(spark, data_dir)
    train = balanced_split(tables.listed_ratings.where(matches_user(user_id))).train
    top_rated = top_n_per_user(train, "rating", n)
    return with_titles(
        top_rated.select("user_id", "place", "movie_id", "rating"), tables.movies
    )


def user_rating_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all of each user's train ratings in descending order.

    Writes the result to ``histories``; use ``sinks.read_user_rows`` to read a single user's rows.
    """
    output_dir = resolve_output_dir(spark, out_dir, "user_rating_history")
    tables = TableReader(spark, data_dir)
    train = materialize(split_ratings(tables).train)
    cumulative = running_total(
        train, ["user_id"], [F.desc("rating"), "movie_id"], F.col("copies")
    )
    cumulative = cumulative.withColumn(
        "before", F.col("running_total") - F.col("copies")
    )
    history = repeat_rows(cumulative, "copies", number="copy").selectExpr(
        "user_id",
        "before + copy AS place",
        "movie_id",
        "rating",
        "group_total AS history_size",
    )
    return write_partitioned_by_user(
        with_titles(history, tables.movies), f"{output_dir}/histories", "place"
    )
