"""Validation rules and column expressions for ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The maximum star rating. A rating of 0 means "not rated" or "withdrawn".
MAX_RATING = 5.0

USER_MOVIE_KEY = ["user_id", "movie_id"]

REJECTION_REASONS = (
    "missing_id",
    "missing_rating",
    "unrated",
    "out_of_range",
    "unlisted_movie",
)


def has_ids() -> Column:
    """Check that ``user_id`` and ``movie_id`` are both non-null."""
    return F.expr("user_id IS NOT NULL AND movie_id IS NOT NULL")


def matches_user(user_id: int | None) -> Column:
    """Check whether the row belongs to ``user_id``. None matches all users."""
    return F.lit(True) if user_id is None else F.col("user_id") == user_id


def is_rating_in_range() -> Column:
    """Check that ``rating`` is in (0, 5]. NaN fails because Spark orders it above every number."""
    return (F.col("rating") > 0) & (F.col("rating") <= MAX_RATING)


def is_valid_rating() -> Column:
    """Check that the row is valid for training: it has both ids and an in-range rating."""
    return has_ids() & is_rating_in_range()


def is_rating_or_withdrawal() -> Column:
    """Check whether the row sets or withdraws a user's rating of a movie."""
    return has_ids() & F.col("rating").between(0, MAX_RATING)


def fault(is_listed: Column) -> Column:
    """Return the first of ``REJECTION_REASONS`` that applies, or null if the row is valid."""
    rating = F.col("rating")
    return (
        F.when(~has_ids(), "missing_id")
        .when(rating.isNull() | F.isnan(rating), "missing_rating")
        .when(rating == 0, "unrated")
        .when(~is_rating_in_range(), "out_of_range")
        .when(~is_listed, "unlisted_movie")
    )


def cap_at_max_rating(score_col: str) -> Column:
    """Cap ``score_col`` at ``MAX_RATING``. Unlike ``least``, this preserves null and NaN."""
    score = F.col(score_col)
    return F.when((score > MAX_RATING) & ~F.isnan(score), MAX_RATING).otherwise(score)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros_per_day = 86_400_000_000
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(micros_per_day))
    return F.date_from_unix_date((midnight_micros / micros_per_day).cast("int"))


def rating_day() -> Column:
    """Return a feed event's UTC date from ``rated_at``, falling back to ``received_at``."""
    return utc_date(F.coalesce("rated_at", "received_at"))


def sparsity() -> Column:
    """Return 1 - ratings / (users * movies), using doubles so the product cannot overflow."""
    return F.expr("1 - try_divide(n_ratings, double(n_users) * n_movies)")
