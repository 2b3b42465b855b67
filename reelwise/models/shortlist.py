"""Approximate factor model recommendations that score only a shortlist of candidate movies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numeric import hash_fraction
from reelwise.models.factors import FactorModel
from reelwise.models.settings import NUM_RECOMMENDATIONS
from reelwise.sources.workspace import materialize

FIRST_SCOUTS = 1000

# Candidates generated per sampled user, as a multiple of the recommendation list length.
_NOMINATIONS = 4


def recommend_from_shortlist(
    model: FactorModel,
    seen: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
    max_miss_rate: float = 0.02,
) -> DataFrame:
    """Approximate ``FactorModel.recommend``, missing at most about ``max_miss_rate`` of its rows.

    Few movies rank highly for any user, so an exact search runs on a random sample of users and
    their top movies become the candidates for all users. The sample grows until the estimated miss
    rate for unsampled users is low enough. The estimate is the fraction of the sample's top-n rows
    whose movie is not a candidate of any other sampled user. Users with fewer than ``n`` results
    fall back to exact search.
    """
    sample_fraction = FIRST_SCOUTS / max(model.users.count(), 1)
    while True:
        sampled_users = model.users.select("user_id").where(
            hash_fraction("user_id") < sample_fraction
        )
        candidates = model.recommend(seen, n * _NOMINATIONS, sampled_users)
        shortlist = materialize(
            candidates.groupBy("movie_id").agg(
                F.count("*").alias("nominations"),
                F.count_if(F.col("place") <= n).alias("wins"),
            )
        )
        miss_rate_df = shortlist.selectExpr(
            "try_divide(sum(if(nominations = 1, wins, 0)), sum(wins))"
        )
        if sample_fraction >= 1 or (miss_rate_df.first()[0] or 0) <= max_miss_rate:
            break
        sample_fraction *= 4

    shortlist_model = replace(
        model, movies=model.movies.join(shortlist, "movie_id", "left_semi")
    )
    recommendations = materialize(shortlist_model.recommend(seen, n))
    fallback_users = model.users.select("user_id").join(
        recommendations.where(f"place = {n}"), "user_id", "left_anti"
    )
    if fallback_users.isEmpty():
        return recommendations
    return recommendations.join(fallback_users, "user_id", "left_anti").union(
        model.recommend(seen, n, fallback_users)
    )
