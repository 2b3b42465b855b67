"""DuckDB reference queries for the final output of the ``answering`` streaming jobs."""

from reelwise.plans.common_sql import VALID_EVENTS, SCORE, UNSEEN_SCORES

STREAM_RECOMMEND_REQUESTS = f"""
WITH {UNSEEN_SCORES}
SELECT request_id, place, user_id, movie_id, title, score
FROM list_requests JOIN ranked USING (user_id) JOIN movies USING (movie_id)
WHERE place <= coalesce(list_size, 5)"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {VALID_EVENTS},
scored AS (
    SELECT r.*, least({SCORE}, 5) AS prediction
    FROM score_requests r JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
)
SELECT request_id, prediction, event_id, rating, abs(rating - prediction) AS abs_error
FROM scored r
LEFT JOIN usable_events e
    ON e.user_id = r.user_id AND e.movie_id = r.movie_id
    AND rated_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOUR
QUALIFY 1 = row_number() OVER (PARTITION BY request_id ORDER BY rated_at, event_id)"""
