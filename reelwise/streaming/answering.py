"""Streaming jobs that serve recommendation and scoring requests from the saved model."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.errors import abs_error
from reelwise.functions.ratings import USER_MOVIE_KEY, is_valid_rating
from reelwise.models.factors import FactorModel
from reelwise.models.settings import NUM_RECOMMENDATIONS
from reelwise.operators.asof import with_next_rating
from reelwise.operators.catalog import with_titles
from reelwise.operators.joins import distinct_keys
from reelwise.operators.requests import (
    answer,
    max_list_size_per_user,
    get_valid_requests,
)
from reelwise.sources import schemas
from reelwise.sources.stages import StageStore
from reelwise.sources.tables import TableReader
from reelwise.sources.versioned import AppendTable, KeyedTable
from reelwise.sources.workspace import materialize, resolve_output_dir
from reelwise.streaming.batches import process_available_batches

ANSWERS = "request_id long, place long, user_id long, movie_id long, title string, score double"
OUTCOMES = (
    "request_id long, user_id long, movie_id long, requested_at timestamp, prediction double, "
    "event_id long, rating double"
)

# Attribution window: a rating is a request's outcome only if it follows within this interval.
OUTCOME_WINDOW = timedelta(days=7)


def stream_recommend_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the user's top unseen movies to ``answers`` for each recommendation request.

    Rating history, user factors and titles are bucketed once and reused until the input files
    change, so each micro-batch reads only the buckets for its users and their recommended movies.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_recommend_requests")
    tables = TableReader(spark, data_dir)
    model = FactorModel.load(spark, data_dir).within(tables.movies)
    answers_table = AppendTable(spark, f"{output_dir}/answers", ANSWERS)

    input_paths = [
        tables.path(name)
        for name in ("ratings", "movies", "user_factors", "movie_factors")
    ]
    stages = StageStore.for_inputs(spark, output_dir, input_paths)
    seen_table = stages.bucketed(
        "seen", tables.usable_ratings.select(*USER_MOVIE_KEY).distinct(), "user_id"
    )
    user_factors_table = stages.bucketed("users", model.users, "user_id")
    titles_table = stages.bucketed(
        "titles", tables.movies.select("movie_id", "title"), "movie_id"
    )
    tiles_df = stages.table("tiles", model.movie_tiles)

    def serve_requests(requests_df: DataFrame, batch_id: int) -> None:
        user_ids_df = distinct_keys(requests_df, "user_id")
        batch_model = replace(model, users=user_factors_table.read(user_ids_df))
        recs_df = batch_model.recommend(
            seen_table.read(user_ids_df),
            users=max_list_size_per_user(requests_df),
            tiles=tiles_df,
        )
        recs_df = materialize(recs_df)
        titled_recs_df = with_titles(
            recs_df, titles_table.read(distinct_keys(recs_df, "movie_id"))
        )
        answers_table.append(answer(requests_df, titled_recs_df), batch_id)

    process_available_batches(
        get_valid_requests(tables.stream("list_requests"), NUM_RECOMMENDATIONS),
        output_dir,
        serve_requests,
    )
    return answers_table.read()


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each request and join it to the user's next rating of that movie within a week.

    A stream-stream join would drop data that arrives behind its watermark. Instead, ``ratings``
    and ``outcomes`` are persisted, and each micro-batch rejoins the affected user-movie pairs.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_request_outcomes")
    tables = TableReader(spark, data_dir)
    model = FactorModel.load(spark, data_dir)
    stages = StageStore.for_inputs(
        spark,
        output_dir,
        [tables.path(f"{entity}_factors") for entity in ("user", "movie")],
    )
    user_factors_table = stages.bucketed("users", model.users, "user_id")
    movie_factors_table = stages.bucketed("movies", model.movies, "movie_id")
    events_table = KeyedTable(
        spark,
        f"{output_dir}/ratings",
        schemas.RATING_FEED.toDDL(),
        [*USER_MOVIE_KEY, "event_id"],
    )
    outcomes_table = KeyedTable(
        spark, f"{output_dir}/outcomes", OUTCOMES, [*USER_MOVIE_KEY, "request_id"]
    )

    def upsert_outcomes(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = batch_df.where("event_id IS NOT NULL")
        events_table.upsert(new_events_df.distinct(), batch_id)
        new_requests_df = batch_df.where("request_id IS NOT NULL").select(
            schemas.SCORE_REQUESTS.names
        )
        user_ids_df, movie_ids_df = (
            distinct_keys(new_requests_df, key) for key in USER_MOVIE_KEY
        )
        batch_model = FactorModel(
            user_factors_table.read(user_ids_df), movie_factors_table.read(movie_ids_df)
        )
        scored_df = batch_model.score(new_requests_df).drop("score")
        prior_outcomes_df = outcomes_table.read(
            batch_id - 1, only=distinct_keys(new_events_df, *USER_MOVIE_KEY)
        )
        requests_df = scored_df.union(prior_outcomes_df.select(*scored_df.columns))
        ratings_df = events_table.read(
            batch_id, only=distinct_keys(batch_df, *USER_MOVIE_KEY)
        )
        outcomes_table.upsert(
            with_next_rating(requests_df, ratings_df, OUTCOME_WINDOW), batch_id
        )

    feed_df = tables.stream("rating_feed").where(is_valid_rating())
    process_available_batches(
        tables.stream("score_requests").unionByName(feed_df, allowMissingColumns=True),
        output_dir,
        upsert_outcomes,
    )
    return outcomes_table.read().select(
        "request_id", "prediction", "event_id", "rating", abs_error().alias("abs_error")
    )
