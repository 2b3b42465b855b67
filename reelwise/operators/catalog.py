"""Joins with the movie catalog.

None of them uses a broadcast hint, because the catalog grows over time. Spark broadcasts it while
it is small and otherwise shuffles, splitting the skewed partitions of popular movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import fault


def filter_to_catalog(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rows whose movie is in the catalog."""
    return df.join(movies, "movie_id", "left_semi").select(*df.columns)


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` after ``movie_id``; it is null for movies not in the catalog."""
    columns = list(df.columns)
    columns.insert(columns.index("movie_id") + 1, "title")
    return df.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        *columns
    )


def with_rejection_reason(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and the rejection reason ``fault``, which is null for valid ratings."""
    catalog = movies.select("movie_id", "title", F.lit(True).alias("is_listed"))
    joined = ratings.join(catalog, "movie_id", "left")
    return joined.select(
        *ratings.columns, "title", fault(F.col("is_listed").isNotNull()).alias("fault")
    )


def upsert_catalog(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the catalog and add ``outcome``: inserted, updated or unchanged."""
    existing, incoming = (
        df.select("movie_id", F.struct("title", "genres").alias(name))
        for name, df in (("old", movies), ("new", updates))
    )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new") != F.col("old"), "updated")
        .otherwise("unchanged")
    )
    merged = existing.join(incoming, "movie_id", "full").withColumn(
        "final", F.coalesce("new", "old")
    )
    return merged.select("movie_id", "final.*", outcome.alias("outcome"))
