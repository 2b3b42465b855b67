"""DuckDB reference queries for the final output of the ``ingesting`` streaming jobs."""

from reelwise.plans.common_sql import VALID_EVENTS, RATING_DAY
from reelwise.plans.loading_sql import PARSED_RATINGS

STREAM_LOAD_RATINGS_CSV = f"""
WITH {PARSED_RATINGS}
SELECT file_name, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'out_of_range') AS n_out_of_range,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       avg(rating) FILTER (status = 'ok') AS mean_rating
FROM rating_lines LEFT JOIN parsed_ratings USING (line_id, file_name)
GROUP BY file_name"""

STREAM_INGEST_RATINGS = f"""
WITH {VALID_EVENTS}
SELECT event_id, user_id, movie_id, title, rating, rated_at, {RATING_DAY} AS rating_day
FROM usable_events JOIN movies USING (movie_id)"""
