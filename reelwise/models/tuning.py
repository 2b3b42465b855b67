"""ALS hyperparameter tuning with k-fold cross-validation."""

from __future__ import annotations

import math
import statistics
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.errors import error_metric
from reelwise.functions.numeric import dot, hash_bucket
from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.models.als import fit_als_grid
from reelwise.models.settings import NUM_FOLDS, PARAM_GRID, AlsSettings
from reelwise.operators.least_squares import min_block_count
from reelwise.operators.split import SEED
from reelwise.session import core_count, freeing_shuffles
from reelwise.sources.stages import StageStore
from reelwise.sources.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class Trial:
    """One configuration and its unclipped RMSE per fold; None for a fold with no rows to score."""

    settings: AlsSettings
    fold_rmse: list[float | None]

    @property
    def mean_rmse(self) -> float | None:
        """The mean RMSE over the folds that have a score."""
        scores = [rmse for rmse in self.fold_rmse if rmse is not None]
        return statistics.fmean(scores) if scores else None


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest mean RMSE.

    Ties are broken by stronger regularization, then by smaller rank.
    """

    def sort_key(trial: Trial) -> tuple[float, float, int]:
        rmse = math.inf if trial.mean_rmse is None else trial.mean_rmse
        return rmse, -trial.settings.reg_param, trial.settings.rank

    return min(trials, key=sort_key)


def assign_folds(
    rating_counts: DataFrame, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, distributing each row's ``copies`` round-robin from a random starting fold."""
    start_fold = hash_bucket(num_folds, F.lit(seed), *USER_MOVIE_KEY, "rating")
    exploded = rating_counts.withColumn(
        "turn", F.expr(f"explode(sequence(0, least(copies, {num_folds}) - 1))")
    )
    return exploded.select(
        *USER_MOVIE_KEY,
        "rating",
        F.expr(f"(copies - turn + {num_folds - 1}) div {num_folds} AS copies"),
        ((start_fold + F.col("turn")) % num_folds).alias("fold"),
    )


def cross_validate(
    rating_counts: DataFrame,
    stages: StageStore,
    grid: Sequence[AlsSettings] = PARAM_GRID,
    num_folds: int = NUM_FOLDS,
) -> list[Trial]:
    """Evaluate every configuration in ``grid`` on the same folds.

    Spark's ``CrossValidator`` reshuffles the ratings for each configuration and does not persist
    its scores. Here a fold's configurations are fitted together and each score is checkpointed in
    ``stages``, so a restart or an extended grid fits only what is missing. Folds run sequentially
    unless a single fold would leave cores idle.
    """
    if num_folds < 2 or any(settings.implicit for settings in grid):
        raise ValueError(
            "Cross-validation needs two folds or more and models of explicit ratings."
        )
    spark = rating_counts.sparkSession
    folds_df = materialize(assign_folds(rating_counts, num_folds))
    num_blocks = min_block_count(
        folds_df.count(), sum(settings.rank for settings in grid)
    )
    parallelism = num_folds if num_blocks < core_count(spark) else 1

    def score_fold(fold: int) -> list[float | None]:
        stage_names = {
            settings: f"fold-{fold}-of-{num_folds}-{settings.label}"
            for settings in grid
        }
        pending = [
            settings
            for settings in stage_names
            if not stages.is_finished(stage_names[settings])
        ]
        for iterations in {settings.iterations for settings in pending}:
            group = [
                settings for settings in pending if settings.iterations == iterations
            ]
            with scratch_scope(spark):
                user_factors, movie_factors = fit_als_grid(
                    folds_df.where(f"fold != {fold}"), group, 1 / parallelism
                )
                scores = _rmse_per_setting(
                    folds_df.where(f"fold = {fold}"), user_factors, movie_factors, group
                )
            for settings, rmse in zip(group, scores):
                stages.save_value(stage_names[settings], rmse)
        return [stages.load_value(stage_names[settings]) for settings in grid]

    with freeing_shuffles(spark), ThreadPoolExecutor(parallelism) as pool:
        scores_by_fold = list(
            pool.map(inheritable_thread_target(spark)(score_fold), range(num_folds))
        )
    return [
        Trial(settings, list(scores))
        for settings, scores in zip(grid, zip(*scores_by_fold))
    ]


def _rmse_per_setting(
    held_out: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    grid: Sequence[AlsSettings],
) -> list[float | None]:
    pairs = held_out.join(user_factors.toDF("user_id", "user_vector"), "user_id")
    pairs = pairs.join(movie_factors.toDF("movie_id", "movie_vector"), "movie_id")
    score_cols = {}
    for settings, start in zip(grid, accumulate((s.rank for s in grid), initial=1)):
        factor_slices = (
            f"slice({side}_vector, {start}, {settings.rank})"
            for side in ("user", "movie")
        )
        score_cols[f"score_{start}"] = dot(*factor_slices)
    rmse_cols = (
        error_metric("rmse", col_name, weight="copies") for col_name in score_cols
    )
    return list(pairs.withColumns(score_cols).agg(*rmse_cols).first())
