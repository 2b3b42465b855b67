"""Streaming jobs that maintain current ratings, top-N lists and metrics from the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.errors import OUTCOME_COUNT_METRICS, error_metrics
from reelwise.functions.ratings import (
    USER_MOVIE_KEY,
    is_valid_rating,
    rating_day,
    sparsity,
)
from reelwise.models.factors import FactorModel
from reelwise.models.settings import NUM_RECOMMENDATIONS
from reelwise.operators.catalog import filter_to_catalog, with_titles
from reelwise.operators.joins import distinct_keys
from reelwise.operators.latest import latest_ratings
from reelwise.operators.ranking import top_n, windowed_total
from reelwise.sources.tables import TableReader
from reelwise.sources.versioned import KeyedTable
from reelwise.sources.workspace import resolve_output_dir
from reelwise.streaming.batches import (
    read_deduplicated_events,
    process_available_batches,
)

CURRENT_RATINGS = (
    "user_id long, movie_id long, event_id long, rating double, rated_at timestamp"
)
TOP_RATED = "user_id long, place long, movie_id long, title string, rating double"
FIRST_SEEN = "kind string, id long, rating_day date, amount long"
DAILY_ERRORS = (
    "rating_day date, n_predictions long, n_dropped long, sum_error double, "
    "sum_squared_error double, false_positives long, false_negatives long, true_positives long"
)


def stream_upsert_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user-movie pair into ``current_ratings``, handling deletes."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_upsert_ratings")
    ratings_table = KeyedTable(
        spark,
        f"{output_dir}/current_ratings",
        f"{CURRENT_RATINGS}, n_events long",
        USER_MOVIE_KEY,
    )
    events_df = read_deduplicated_events(TableReader(spark, data_dir))
    process_available_batches(
        latest_ratings(events_df, F.count("*").alias("n_events")),
        output_dir,
        ratings_table.upsert,
        "update",
    )
    return ratings_table.read().where("rating > 0")


def stream_user_top_rated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each user's top five movies in ``top_rated`` across inserts, updates and deletes.

    All ``current_ratings`` are also stored so the next best movie can replace one that drops out.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_user_top_rated")
    tables = TableReader(spark, data_dir)
    ratings_table = KeyedTable(
        spark, f"{output_dir}/current_ratings", CURRENT_RATINGS, USER_MOVIE_KEY
    )
    top_rated_table = KeyedTable(
        spark, f"{output_dir}/top_rated", TOP_RATED, ["user_id"]
    )

    def update_top_rated(changes_df: DataFrame, batch_id: int) -> None:
        ratings_table.upsert(filter_to_catalog(changes_df, tables.movies), batch_id)
        user_ids_df = distinct_keys(changes_df, "user_id")
        active_ratings_df = ratings_table.read(batch_id, only=user_ids_df).where(
            "rating > 0"
        )
        top_rated_df = top_n(
            active_ratings_df,
            ["user_id"],
            [F.desc("rating"), "movie_id"],
            NUM_RECOMMENDATIONS,
        )
        top_rated_table.upsert(
            with_titles(top_rated_df, tables.movies), batch_id, cleared=user_ids_df
        )

    process_available_batches(
        latest_ratings(tables.stream("rating_feed")),
        output_dir,
        update_top_rated,
        "update",
    )
    return top_rated_table.read()


def stream_sparsity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the cumulative sparsity of the user-movie matrix by day.

    ``first_seen`` stores daily rating counts and the first-seen date of each user and movie. A
    late event can only move a first-seen date earlier, so past totals need no backfill.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_sparsity")
    first_seen_table = KeyedTable(
        spark, f"{output_dir}/first_seen", FIRST_SEEN, ["kind", "id"]
    )
    events_df = read_deduplicated_events(TableReader(spark, data_dir)).where(
        is_valid_rating()
    )
    metric_keys_df = events_df.withColumn("rating_day", rating_day()).selectExpr(
        "rating_day",
        "bigint(unix_date(rating_day)) AS n_ratings",
        "user_id AS n_users",
        "movie_id AS n_movies",
    )
    metrics = metric_keys_df.columns[1:]
    amount_expr = F.expr("if(kind = 'n_ratings', count(*), 1)")
    first_seen_df = (
        metric_keys_df.unpivot("rating_day", metrics, "kind", "id")
        .groupBy("kind", "id")
        .agg(F.min("rating_day").alias("rating_day"), amount_expr.alias("amount"))
    )
    process_available_batches(
        first_seen_df, output_dir, first_seen_table.upsert, "update"
    )

    daily_df = (
        first_seen_table.read()
        .groupBy("rating_day")
        .pivot("kind", metrics)
        .sum("amount")
        .fillna(0)
    )
    # From here on, the grain is one row per metric and calendar day.
    unpivoted_df = daily_df.unpivot("rating_day", metrics, "kind", "amount")
    running_totals_df = windowed_total(
        unpivoted_df, ["kind"], ["rating_day"], F.col("amount")
    )
    report_df = running_totals_df.groupBy("rating_day").agg(
        F.expr("sum(amount) FILTER (WHERE kind = 'n_ratings') AS n_new"),
        *(
            F.expr(f"sum(running_total) FILTER (WHERE kind = '{metric}') AS {metric}")
            for metric in metrics
        ),
    )
    return report_df.withColumn("sparsity", sparsity())


def stream_daily_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the saved model's daily error metrics and unscored event counts on the rating feed.

    ``daily_errors`` stores additive aggregates, so late events simply increment them.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_daily_errors")
    model = FactorModel.load(spark, data_dir)
    daily_errors_table = KeyedTable(
        spark, f"{output_dir}/daily_errors", DAILY_ERRORS, ["rating_day"]
    )
    additive_metrics = (
        "n_predictions",
        "n_dropped",
        "sum_error",
        "sum_squared_error",
        *OUTCOME_COUNT_METRICS,
    )

    def accumulate_errors(events_df: DataFrame, batch_id: int) -> None:
        scored_df = model.score(events_df, keep_cold=True)
        daily_errors_table.add(
            scored_df.groupBy(rating_day().alias("rating_day")).agg(
                *error_metrics(*additive_metrics)
            ),
            batch_id,
        )

    process_available_batches(
        read_deduplicated_events(TableReader(spark, data_dir)).where(is_valid_rating()),
        output_dir,
        accumulate_errors,
    )
    return daily_errors_table.read().selectExpr(
        "rating_day",
        "n_predictions",
        "n_dropped",
        "try_divide(sum_error, n_predictions) AS mae",
        "sqrt(try_divide(sum_squared_error, n_predictions)) AS rmse",
        *OUTCOME_COUNT_METRICS,
        "coalesce(try_divide(true_positives, n_predictions), 0) AS accuracy",
    )
