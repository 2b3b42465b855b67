"""DuckDB reference queries for the final output of the ``tracking`` streaming jobs."""

from reelwise.plans.common_sql import (
    ACCURACY,
    VALID_EVENTS,
    MEAN_ERRORS,
    RATING_DAY,
    SCORED_EVENTS,
    OUTCOME_COUNTS,
)

STREAM_UPSERT_RATINGS = """
SELECT user_id, movie_id, event_id, rating, rated_at,
       count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM (SELECT DISTINCT * FROM rating_feed)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0 AND 5
QUALIFY rating > 0 AND 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC)"""

STREAM_USER_TOP_RATED = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS place,
       movie_id, title, rating
FROM ({STREAM_UPSERT_RATINGS}) JOIN movies USING (movie_id)
QUALIFY place <= 5"""

STREAM_SPARSITY = f"""
WITH {VALID_EVENTS}, dated AS (SELECT *, {RATING_DAY} AS event_day FROM usable_events)
SELECT rating_day, count(*) FILTER (event_day = rating_day) AS n_new, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       1 - n_ratings / (n_users * n_movies) AS sparsity
FROM (SELECT DISTINCT event_day AS rating_day FROM dated) JOIN dated ON event_day <= rating_day
GROUP BY rating_day"""

STREAM_DAILY_ERRORS = f"""
WITH {SCORED_EVENTS}
SELECT {RATING_DAY} AS rating_day, count(score) AS n_predictions,
       count(*) - count(score) AS n_dropped, {MEAN_ERRORS}, {OUTCOME_COUNTS}, {ACCURACY}
FROM scored GROUP BY ALL"""
