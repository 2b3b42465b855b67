"""Serve a batch of recommendation requests with a single search per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_valid_requests(requests: DataFrame, default_size: int) -> DataFrame:
    """Return ``request_id, user_id, wanted`` for requests that ask for at least one movie."""
    list_size = F.coalesce("list_size", F.lit(default_size)).alias("wanted")
    return requests.select("request_id", "user_id", list_size).where("wanted > 0")


def max_list_size_per_user(requests: DataFrame) -> DataFrame:
    """Return each user's largest requested list size as ``wanted``."""
    return requests.groupBy("user_id").agg(F.max("wanted").alias("wanted"))


def answer(requests: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Join each ``request_id`` to the top ``wanted`` recommendations of its user.

    Anonymous requests share the null user's list. The join key includes a power-of-two rank bucket,
    so a high-volume user's small requests are not compared against that user's entire list.
    """
    rank_buckets = F.expr("explode(sequence(1, length(bin(wanted)))) AS band")
    bucketed = requests.select(
        "request_id", F.col("user_id").alias("asker"), "wanted", rank_buckets
    )
    join_condition = F.expr(
        "asker <=> user_id AND band = length(bin(place)) AND place <= wanted"
    )
    return bucketed.join(recommendations, join_condition).select(
        "request_id", *recommendations.columns
    )
