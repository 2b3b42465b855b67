"""Model training with non-negative alternating least squares (ALS).

``LeastSquares`` is the solver at every data size. Spark ML's ALS minimises the same objective, but
it cannot weight duplicate ratings, split a hot key across tasks, warm-start from given factors, or
fit several settings in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numeric import hash_fraction
from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.kernels.regression import RidgeSpec
from reelwise.models.factors import FactorModel
from reelwise.models.settings import AlsSettings
from reelwise.operators.least_squares import RatingCountStats, LeastSquares, gram_matrix
from reelwise.operators.tallies import mean_ratings
from reelwise.session import freeing_shuffles
from reelwise.sources.stages import StageStore
from reelwise.sources.workspace import IterationCheckpoint, materialize, scratch_scope

# Checkpoint the factors at this interval to truncate the lineage and free their shuffle files.
_ITERATIONS_PER_CHECKPOINT = 2


def fit_als(tallies: DataFrame, settings: AlsSettings) -> FactorModel:
    """Fit an ALS model to materialised rating counts."""
    if settings.implicit:
        tallies = materialize(
            mean_ratings(tallies).selectExpr(*USER_MOVIE_KEY, "rating", "1L AS copies")
        )
    return FactorModel(*fit_als_grid(tallies, [settings]), settings)


def fit_als_grid(
    tallies: DataFrame, grid: Sequence[AlsSettings], share: float = 1.0
) -> tuple[DataFrame, DataFrame]:
    """Return user and movie factors for several settings, concatenated in one ``features`` column.

    The settings share every shuffle of the materialised ``tallies``, so they must have the same
    number of iterations. An implicit model must be fitted alone, on one row per user-movie pair.
    ``share`` is the fraction of the cluster available to this fit.
    """
    iterations = grid[0].iterations
    implicit = grid[0].implicit
    if len(grid) > 1 and any(s.implicit or s.iterations != iterations for s in grid):
        raise ValueError(f"These settings cannot be fitted side by side: {grid}")
    census = RatingCountStats.of(tallies, *USER_MOVIE_KEY)
    if not census.total:
        return tuple(
            init_random_factors(tallies.select(key), grid) for key in USER_MOVIE_KEY
        )
    if implicit:
        # Excluding the unit weight that all pairs have, (1 + r)(1 - s)^2 equals
        # r((1 + r) / r - s)^2 up to a constant.
        tallies = tallies.selectExpr(
            *USER_MOVIE_KEY, "copies", "rating weight", "1 + 1 / rating rating"
        )

    def update_factors(
        solve: Callable[..., DataFrame], fixed_factors: DataFrame
    ) -> DataFrame:
        prior = gram_matrix(fixed_factors) if implicit else None
        rank_groups = groupby(grid, lambda settings: settings.rank)
        ridge_specs = [
            RidgeSpec(rank, [s.reg_param for s in group], prior)
            for rank, group in rank_groups
        ]
        return solve(fixed_factors, ridge_specs, "float")

    spark = tallies.sparkSession
    length = sum(settings.rank for settings in grid)
    solvers = _open_solvers(tallies, census, length, share, number_bytes=4)
    with scratch_scope(spark) as persist, solvers as (user_solver, movie_solver):
        # The Gram matrix of an implicit model must count a hot user only once.
        user_ids = (
            tallies.select("user_id").distinct()
            if implicit
            else user_solver.routed_ids()
        )
        user_factors = user_solver.shareable(init_random_factors(user_ids, grid))
        user_checkpoint = IterationCheckpoint(spark)
        movie_checkpoint = IterationCheckpoint(spark)
        for remaining in range(iterations - 1, 0, -1):
            should_checkpoint = remaining % _ITERATIONS_PER_CHECKPOINT == 0
            if implicit or (should_checkpoint and not movie_solver.stores_vectors):
                movie_factors = movie_checkpoint.replace(
                    update_factors(movie_solver.vectors, user_factors)
                )
            else:
                movie_factors = update_factors(movie_solver.relay, user_factors)
            if implicit:
                user_factors = user_checkpoint.replace(
                    update_factors(user_solver.vectors, movie_factors)
                )
            else:
                user_factors = update_factors(user_solver.relay, movie_factors)
        movie_factors = persist(update_factors(movie_solver.vectors, user_factors))
        return persist(
            update_factors(user_solver.vectors, movie_factors).drop("blocks")
        ), movie_factors.drop("blocks")


def continue_training(
    tallies: DataFrame,
    movie_factors: DataFrame,
    settings: AlsSettings,
    stages: StageStore,
) -> tuple[FactorModel, DataFrame]:
    """Warm-start ALS from the given movie factors, checkpointing each iteration as a stage.

    ``movie_factors`` must cover every movie in the materialised ``tallies``. Returns the model, and
    the ``objective`` and ``rmse`` after each ``iteration``.
    """
    ridge_specs = [RidgeSpec(settings.rank, [settings.reg_param])]
    metric_exprs = (
        "coalesce(sum(squared_error + own_penalty + held_penalty), 0) AS objective",
        "sqrt(sum(squared_error) / sum(n_ratings)) AS rmse",
    )
    losses = []
    with _open_solvers(
        tallies, RatingCountStats.of(tallies, *USER_MOVIE_KEY), settings.rank
    ) as (user_solver, movie_solver):
        for iteration in range(1, settings.iterations + 1):
            stage = f"iteration-{iteration}"
            # An earlier run may have used a different block count, so its routing cannot be reused.
            routing_cols = [] if stages.is_finished(stage) else ["blocks"]
            solve_users = (
                user_solver.relay
                if iteration < settings.iterations
                else user_solver.vectors
            )
            user_factors = solve_users(movie_factors, ridge_specs, "double")
            solutions = stages.table(
                stage, partial(movie_solver.solve, user_factors, ridge_specs)
            )
            movie_factors = solutions.select("movie_id", "features", *routing_cols)
            losses.append(
                solutions.selectExpr(f"{iteration}L AS iteration", *metric_exprs)
            )
    model = FactorModel(
        user_factors.drop("blocks"), movie_factors.drop("blocks"), settings
    )
    return model, reduce(DataFrame.union, losses)


def init_random_factors(ids: DataFrame, grid: Sequence[AlsSettings]) -> DataFrame:
    """Add ``features``: one positive random vector of roughly unit norm per setting, concatenated.

    Values are determined by the seed and the id, which must be the first column.
    """

    def random_vector(settings: AlsSettings) -> Column:
        max_value = math.sqrt(3 / settings.rank)
        dims = F.expr(f"sequence(1, {settings.rank})")
        seed = F.lit(settings.seed)
        return F.transform(
            dims, lambda dim: hash_fraction(seed, ids.columns[0], dim) * max_value
        )

    return ids.withColumn(
        "features", F.concat(*map(random_vector, grid)).cast("array<float>")
    )


@contextmanager
def _open_solvers(
    tallies: DataFrame,
    census: RatingCountStats,
    length: int,
    share: float = 1.0,
    number_bytes: int = 8,
) -> Iterator[tuple[LeastSquares, LeastSquares]]:
    user_solver = LeastSquares(
        tallies, "user_id", "movie_id", length, share, census, number_bytes
    )
    movie_solver = LeastSquares(
        tallies, "movie_id", "user_id", length, share, census, number_bytes
    )
    with user_solver.facing(movie_solver), freeing_shuffles(tallies.sparkSession):
        yield user_solver, movie_solver
