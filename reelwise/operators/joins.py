"""Helpers for joins on skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame


def prepare_skew_join_lookup(df: DataFrame) -> DataFrame:
    """Prepare an aggregate with one row per key for a join against a table with skewed keys.

    Spark splits skewed join partitions only if both sides read directly from a shuffle, which an
    aggregate on the join key does not. The rebalance hint inserts that shuffle. It also exposes
    the aggregate's actual size, so Spark can broadcast it if it is small.
    """
    return df.hint("rebalance")


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns``, prepared as the lookup side of a skew join."""
    return prepare_skew_join_lookup(df.select(*columns).distinct())
