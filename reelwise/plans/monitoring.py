"""Jobs that evaluate the saved model on rating events received after training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.errors import (
    ERROR_REPORT_METRICS,
    OUTCOME_COUNT_METRICS,
    error_metric,
    error_metrics,
)
from reelwise.functions.numeric import is_zero, round_for_ranking
from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.models.factors import FactorModel
from reelwise.models.popularity import compute_popularity, recommend_popular
from reelwise.models.settings import NUM_RECOMMENDATIONS
from reelwise.operators.catalog import filter_to_catalog, with_titles
from reelwise.operators.evaluation import hit_rates, ranked_errors
from reelwise.operators.ranking import top_n
from reelwise.sources.tables import TableReader
from reelwise.sources.workspace import materialize


def model_top_predictions(
    spark: SparkSession, data_dir: str, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top ``n`` post-training rating events by predicted rating."""
    tables = TableReader(spark, data_dir)
    order = [F.desc("prediction"), "movie_id", "event_id"]
    top_events = top_n(_score_events(tables), ["user_id"], order, n)
    predictions = top_events.select(
        "user_id", "place", "event_id", "movie_id", "rating", "prediction"
    )
    return with_titles(predictions, tables.movies)


def model_ranked_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's error and outcome, ranked per user by error and by prediction."""
    scored = materialize(_score_events(TableReader(spark, data_dir)).drop("score"))
    return ranked_errors(scored, ties=["movie_id", "event_id"])


def model_user_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user error metrics on the post-training rating events."""
    scored = _score_events(TableReader(spark, data_dir), keep_cold=True)
    return scored.groupBy("user_id").agg(*error_metrics(*ERROR_REPORT_METRICS))


def model_global_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall error metrics, including uncapped RMSE and the count of unscored events."""
    return _score_events(TableReader(spark, data_dir), keep_cold=True).agg(
        *error_metrics("n_predictions", "n_dropped", "sum_error", "mae", "rmse"),
        error_metric("rmse", "score").alias("uncapped_rmse"),
        *error_metrics("significant_errors", *OUTCOME_COUNT_METRICS, "accuracy"),
    )


def errors_by_history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and error metrics by power-of-ten bucket of user and movie rating counts."""
    tables = TableReader(spark, data_dir)
    events = _score_events(tables, keep_cold=True)
    bucket_cols = {"user_id": "user_band", "movie_id": "movie_band"}
    for key, bucket_col in bucket_cols.items():
        power_of_ten = F.expr("bigint(rpad('1', length(string(count(*))), '0'))")
        buckets = tables.usable_ratings.groupBy(key).agg(power_of_ten.alias(bucket_col))
        events = events.join(materialize(buckets), key, "left").fillna(0, [bucket_col])
    return events.groupBy(*bucket_cols.values()).agg(
        F.count("*").alias("n_events"),
        *error_metrics("n_predictions", "mae", "rmse", "accuracy"),
    )


def model_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model against the global, per-user and per-movie mean rating baselines."""
    tables = TableReader(spark, data_dir)
    history = tables.usable_ratings
    global_mean = F.lit(history.agg(F.avg("rating")).first()[0] or 0.0)
    events = _score_events(tables).withColumnRenamed("prediction", "model")
    events = events.withColumn("global_mean", global_mean)
    for key, mean_col in (("user_id", "user_mean"), ("movie_id", "movie_mean")):
        means = materialize(history.groupBy(key).agg(F.avg("rating").alias(mean_col)))
        events = events.join(means, key, "left").withColumn(
            mean_col, F.coalesce(mean_col, global_mean)
        )

    metric_structs = [
        F.struct(
            F.lit(predictor).alias("predictor"),
            F.count("*").alias("n_rows"),
            error_metric("mae", predictor).alias("mae"),
            error_metric("rmse", predictor).alias("rmse"),
        )
        for predictor in ("model", "global_mean", "user_mean", "movie_mean")
    ]
    metrics = events.agg(F.array(*metric_structs).alias("entries")).select(
        F.inline("entries")
    )
    metrics = materialize(metrics)
    best_predictor = (
        metrics.orderBy(round_for_ranking("rmse"), "predictor")
        .select("predictor")
        .limit(1)
    )
    return metrics.withColumn("is_best", F.col("predictor") == best_predictor.scalar())


def model_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cold-start users and movies, and the factor vectors that are unused or all zero."""
    ratings = TableReader(spark, data_dir).usable_ratings
    model = FactorModel.load(spark, data_dir)

    def compute_coverage(side: str, factors: DataFrame) -> DataFrame:
        key = f"{side}_id"
        zero_flags = factors.select(key, is_zero("features").alias("is_zero"))
        rating_counts = ratings.groupBy(key).agg(F.count("*").alias("n_ratings"))
        return rating_counts.join(zero_flags, key, "full").selectExpr(
            f"'{side}' AS side",
            "count(n_ratings) AS n_active",
            "count(is_zero) AS n_vectors",
            "count_if(is_zero IS NULL) AS n_cold",
            "count_if(n_ratings IS NULL) AS n_unused",
            "count_if(is_zero) AS n_zero",
            "coalesce(sum(n_ratings) FILTER (WHERE is_zero IS NULL), 0) AS n_cold_ratings",
        )

    return compute_coverage("user", model.users).union(
        compute_coverage("movie", model.movies)
    )


def recommendation_hit_rate(
    spark: SparkSession, data_dir: str, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Compute how often users later rated the movies recommended by the model or by popularity."""
    tables = TableReader(spark, data_dir)
    seen = tables.usable_ratings
    model = FactorModel.load(spark, data_dir).within(tables.movies)
    event_pairs = filter_to_catalog(
        tables.usable_events.select(*USER_MOVIE_KEY).distinct(), model.movies
    )
    targets = materialize(
        event_pairs.join(model.users, "user_id", "left_semi").join(
            seen.select(*USER_MOVIE_KEY).distinct(), USER_MOVIE_KEY, "left_anti"
        )
    )
    users = materialize(targets.select("user_id").distinct()).withColumn(
        "wanted", F.lit(n)
    )
    model_metrics = hit_rates(model.recommend(seen, users=users), targets, n)
    baseline_metrics = hit_rates(
        recommend_popular(compute_popularity(seen, model.movies), seen, users),
        targets,
        n,
    )
    return model_metrics.selectExpr("'model' AS ranker", "*").union(
        baseline_metrics.selectExpr("'popular'", "*")
    )


def _score_events(tables: TableReader, keep_cold: bool = False) -> DataFrame:
    events = tables.usable_events.select("event_id", *USER_MOVIE_KEY, "rating")
    return FactorModel.load(tables.spark, tables.folder).score(events, keep_cold)
