"""Incremental retraining of the factor model from the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.errors import error_metric
from reelwise.functions.ratings import USER_MOVIE_KEY, is_valid_rating
from reelwise.models.factors import FactorModel
from reelwise.models.refitting import refit_affected_factors, get_model_settings
from reelwise.operators.joins import distinct_keys
from reelwise.operators.tallies import collapse_duplicate_ratings
from reelwise.sources import schemas
from reelwise.sources.stages import StageStore
from reelwise.sources.tables import TableReader
from reelwise.sources.versioned import AppendTable, KeyedTable
from reelwise.sources.workspace import materialize, resolve_output_dir
from reelwise.streaming.batches import (
    read_deduplicated_events,
    process_available_batches,
)

RECEIVED = "user_id long, movie_id long, event_id long, rating double"
VERSIONS = (
    "version long, n_events long, n_users long, n_movies long, n_cold_before long, "
    "rmse_before double, rmse_after double"
)


class VersionedModelStore:
    """Stores model versions in one directory, upserting only the factors that change.

    A version is published by appending its row to ``versions``, which happens after both the user
    and movie factors are written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.users = KeyedTable(
            spark, f"{folder}/users", schemas.USER_FACTORS.toDDL(), ["user_id"]
        )
        self.movies = KeyedTable(
            spark, f"{folder}/movies", schemas.MOVIE_FACTORS.toDDL(), ["movie_id"]
        )
        self.versions = AppendTable(spark, f"{folder}/versions", VERSIONS)

    def read(self, version: int | None = None) -> FactorModel:
        """Read a model version, defaulting to the latest published one."""
        if version is None:
            version = max(self.versions.batches(), default=0)
        return FactorModel(self.users.read(version), self.movies.read(version))

    def write(self, updated_factors: FactorModel, version: int) -> None:
        """Upsert the factors that changed in ``version`` without publishing it."""
        self.users.upsert(updated_factors.users, version)
        self.movies.upsert(updated_factors.movies, version)


def stream_retrain_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit each micro-batch's users and movies and publish them to a ``VersionedModelStore``.

    Version 0 is the saved model. Returns one row per later version with its event, user and movie
    counts, and the RMSE of capped predictions on those events before and after refitting.
    Ratings are stored both by user and by movie, so a batch reads only those of the affected ids.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_retrain_model")
    tables = TableReader(spark, data_dir)
    model_store = VersionedModelStore(spark, output_dir)
    base_model = FactorModel.load(spark, data_dir)
    model_store.write(base_model, version=0)
    settings = get_model_settings(base_model)
    stages = StageStore.for_inputs(spark, output_dir, [tables.path("ratings")])

    def upsert_and_load_ratings(
        events_df: DataFrame, batch_id: int, key: str
    ) -> DataFrame:
        """Upsert the events by ``key`` and return all aggregated ratings for the affected ids."""
        history_table = stages.bucketed(
            f"history-by-{key}", collapse_duplicate_ratings(tables.usable_ratings), key
        )
        events_table = KeyedTable(
            spark, f"{output_dir}/received_by_{key}", RECEIVED, [key, "event_id"]
        )
        events_table.upsert(events_df, batch_id)
        affected_ids_df = distinct_keys(events_df, key)
        return materialize(
            history_table.read(affected_ids_df).union(
                collapse_duplicate_ratings(events_table.read(batch_id, affected_ids_df))
            )
        )

    def retrain_on_batch(events_df: DataFrame, batch_id: int) -> None:
        user_ratings_df, movie_ratings_df = (
            upsert_and_load_ratings(events_df, batch_id, key) for key in USER_MOVIE_KEY
        )
        user_factors_df = materialize(
            model_store.users.read(
                batch_id, only=distinct_keys(movie_ratings_df, "user_id")
            )
        )
        movie_factors_df = materialize(
            model_store.movies.read(
                batch_id, only=distinct_keys(user_ratings_df, "movie_id")
            )
        )
        prior_model = FactorModel(user_factors_df, movie_factors_df, settings)
        version = batch_id + 1
        updated_factors = refit_affected_factors(
            prior_model, user_ratings_df, movie_ratings_df
        )
        model_store.write(updated_factors, version)

        for prediction_col, model in (
            ("before", prior_model),
            ("after", updated_factors),
        ):
            events_df = model.score(events_df, keep_cold=True).drop("score")
            events_df = events_df.withColumnRenamed("prediction", prediction_col)
        metrics_df = events_df.agg(
            F.lit(version).alias("version"),
            F.count("*").alias("n_events"),
            updated_factors.users.groupBy().count().scalar().alias("n_users"),
            updated_factors.movies.groupBy().count().scalar().alias("n_movies"),
            error_metric("n_dropped", "before").alias("n_cold_before"),
            error_metric("rmse", "before").alias("rmse_before"),
            error_metric("rmse", "after").alias("rmse_after"),
        )
        model_store.versions.append(metrics_df, version)

    process_available_batches(
        read_deduplicated_events(tables).where(is_valid_rating()),
        output_dir,
        retrain_on_batch,
    )
    return model_store.versions.read()
