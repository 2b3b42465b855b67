"""Forward as-of join that matches each request to the next rating event."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.operators.ranking import running_total
from reelwise.sources.workspace import materialize


def with_next_rating(
    requests: DataFrame, events: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add ``event_id`` and ``rating`` from the pair's first event at or after ``requested_at``.

    Both are null if no event occurs within ``tolerance``. A range join would match every request
    with every event for a hot user-movie key. Instead, both inputs are unioned into one timeline,
    where a request preceded by k events matches event k + 1. This gives an equi-join with at most
    one match per request.
    """
    request_rows = requests.withColumn("at", F.col("requested_at"))
    event_rows = events.selectExpr(
        *USER_MOVIE_KEY, "rated_at AS at", "event_id", "rating"
    ).where("at IS NOT NULL")
    timeline = materialize(
        request_rows.unionByName(event_rows.distinct(), allowMissingColumns=True)
    )
    is_event = F.col("event_id").isNotNull()
    order_by = ["at", F.asc_nulls_first("event_id"), "request_id"]
    with_event_counts = materialize(
        running_total(timeline, USER_MOVIE_KEY, order_by, is_event.cast("int"))
    )

    next_events = with_event_counts.where(is_event).selectExpr(
        *USER_MOVIE_KEY,
        "running_total - 1 AS running_total",
        "at",
        "event_id",
        "rating",
    )
    matched = (
        with_event_counts.where(~is_event)
        .select(*requests.columns, "running_total")
        .join(next_events, [*USER_MOVIE_KEY, "running_total"], "left")
    )
    delay_micros = F.unix_micros("at") - F.unix_micros("requested_at")
    is_within_tolerance = delay_micros <= tolerance // timedelta(microseconds=1)
    event_cols = (
        F.when(is_within_tolerance, F.col(name)).alias(name)
        for name in ("event_id", "rating")
    )
    return matched.select(*requests.columns, *event_cols)
