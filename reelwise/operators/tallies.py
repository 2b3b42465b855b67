"""Rating counts: one row per user, movie and rating, with its number of occurrences in ``copies``.

A user who rates the same movies repeatedly then costs no more to process than one who rates them
once, while every rating keeps its full weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numeric import weighted_mean
from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.operators.ranking import repeat_rows, top_n


def collapse_duplicate_ratings(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Group by user, movie, rating and ``extra_keys``, counting occurrences in ``copies``."""
    return ratings.groupBy(*USER_MOVIE_KEY, "rating", *extra_keys).agg(
        F.count("*").alias("copies")
    )


def expand_rating_counts(
    rating_counts: DataFrame, index_col: str | None = None
) -> DataFrame:
    """Expand counts to one row per rating, optionally with a 1-based index in ``index_col``."""
    return repeat_rows(rating_counts, "copies", index_col)


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """Return the user-movie matrix in long format, with mean ``rating`` and ``n_ratings`` per pair.

    Accepts either rating counts or individual ratings.
    """
    if "copies" not in ratings.columns:
        ratings = ratings.withColumn("copies", F.lit(1))
    return ratings.groupBy(*USER_MOVIE_KEY).agg(
        weighted_mean("rating", "copies").alias("rating"),
        F.sum("copies").alias("n_ratings"),
    )


def top_n_per_user(rating_counts: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return each user's top ``n`` rows by ``value_col``; each duplicate gets its own ``place``."""
    copy_index = F.expr(f"explode(sequence(1, least(copies, {n})))")
    exploded = rating_counts.withColumn("copies", copy_index).drop("copies")
    return top_n(exploded, ["user_id"], [F.desc(value_col), "movie_id"], n)
