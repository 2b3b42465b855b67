"""Model training, tuning and evaluation on a single train/test split."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.errors import abs_error, error_metric
from reelwise.functions.numeric import round_for_ranking, weighted_mean
from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.models.als import fit_als
from reelwise.models.factors import FactorModel
from reelwise.models.settings import NUM_NEIGHBORS, AlsSettings
from reelwise.models.tuning import Trial, select_best_trial, cross_validate
from reelwise.models.user_knn import UserKnn, nearest_users
from reelwise.operators.catalog import with_titles
from reelwise.operators.split import Split, balanced_split
from reelwise.operators.tallies import mean_ratings, expand_rating_counts
from reelwise.sources.literals import single_user_table
from reelwise.sources.sinks import export_csv
from reelwise.sources.stages import StageStore
from reelwise.sources.tables import TableReader
from reelwise.sources.workspace import materialize, resolve_output_dir

_log = logging.getLogger(__name__)


def split_ratings(tables: TableReader) -> Split:
    """Return a balanced train/test split of the valid ratings of movies in the catalogue."""
    return balanced_split(tables.usable_ratings, catalog=tables.movies)


@dataclass(frozen=True)
class Experiment:
    """An experiment whose split, models and tuning scores are cached as stages under ``out``.

    Jobs that share an output directory reuse the trained models until the input files change.
    """

    out: str
    stages: StageStore
    split: Split
    movies: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> Experiment:
        """Create or resume an experiment on the valid ratings of movies in the catalogue."""
        tables = TableReader(spark, data_dir)
        output_dir = resolve_output_dir(spark, out_dir, "experiment")
        stages = StageStore.for_inputs(
            spark, output_dir, [tables.path("ratings"), tables.path("movies")]
        )
        rating_counts = stages.table("split", lambda: split_ratings(tables).tallies)
        return cls(output_dir, stages, Split(rating_counts), tables.movies)

    def model(self, settings: AlsSettings) -> FactorModel:
        """Return the ALS model for the training set, fitting it unless it is already cached."""
        model_dir = self.stages.folder(
            f"model-{settings.label}",
            lambda path: fit_als(self.split.train, settings).write(path),
        )
        return FactorModel.load(self.stages.spark, model_dir)

    def user_knn(self, n: int = NUM_NEIGHBORS, user_id: int | None = None) -> UserKnn:
        """Return the user-based KNN model for the training set, for all users or a single user.

        Given a ``user_id``, only that user's neighbours are computed, unless all are already cached.
        """
        avg_ratings = mean_ratings(self.split.train).drop("n_ratings")
        stage = f"neighbors-{n}"
        matrix = self.stages.table("matrix", lambda: avg_ratings)
        if user_id is None or self.stages.is_finished(stage):
            neighbors = self.stages.table(stage, lambda: nearest_users(matrix, n))
        else:
            neighbors = materialize(
                nearest_users(matrix, n, single_user_table(self.stages.spark, user_id))
            )
        return UserKnn(matrix, neighbors).for_user(user_id)

    def predictions(self, settings: AlsSettings) -> DataFrame:
        """Return the test rating counts that the model can score, with a capped ``prediction``."""
        return self.model(settings).score_stored(self.split.test).drop("score")

    def titled_rows(self, rating_counts: DataFrame) -> DataFrame:
        """Expand rating counts to one row per rating and add the movie title."""
        return with_titles(expand_rating_counts(rating_counts), self.movies)

    def evaluation(self, settings: AlsSettings) -> DataFrame:
        """Return one row with the uncapped test RMSE and that of a training-mean baseline."""
        train_stats = self.split.train.agg(
            F.sum("copies"), weighted_mean("rating", "copies")
        )
        n_train, train_mean = train_stats.fillna(0).first()
        scored = self.model(settings).score(self.split.test, keep_cold=True)
        baseline = F.when(F.col("score").isNotNull(), train_mean)
        return scored.withColumn("constant", baseline).agg(
            F.lit(n_train).cast("long").alias("n_train"),
            error_metric("n_rows", weight="copies").alias("n_test"),
            error_metric("n_predictions", weight="copies").alias("n_scored"),
            error_metric("rmse", "score", weight="copies").alias("rmse"),
            error_metric("rmse", "constant", weight="copies").alias("constant_rmse"),
        )

    def tune(
        self, grid: Sequence[AlsSettings], folds: int
    ) -> tuple[Trial, list[Trial]]:
        """Cross-validate on the training set; return the best trial and the list of all trials."""
        trials = cross_validate(self.split.train, self.stages, grid, folds)
        best = select_best_trial(trials)
        _log.info(
            "Best setting: %s, with a mean RMSE of %s", best.settings, best.mean_rmse
        )
        return best, trials

    def export(self, settings: AlsSettings) -> DataFrame:
        """Write ``model``, ``train.csv`` and ``predictions.csv``; return the predictions."""
        self.model(settings).save(f"{self.out}/model")
        export_csv(self.titled_rows(self.split.train), f"{self.out}/train.csv")
        predictions = materialize(self.titled_rows(self.predictions(settings)))
        export_csv(predictions, f"{self.out}/predictions.csv")
        return predictions

    def residuals(self, settings: AlsSettings) -> DataFrame:
        """Return ALS and KNN predictions and residuals for the test rows that ALS can score."""
        knn_predictions = self.user_knn().predict(self.split.test)
        test_with_knn = knn_predictions.select(
            *self.split.test.columns, round_for_ranking("prediction").alias("knn")
        )
        scored = self.model(settings).score(test_with_knn)
        return scored.select(
            *USER_MOVIE_KEY,
            "rating",
            "copies",
            F.col("prediction").alias("als_prediction"),
            F.col("knn").alias("knn_prediction"),
            abs_error("prediction").alias("als_residual"),
            abs_error("knn").alias("knn_residual"),
        )
