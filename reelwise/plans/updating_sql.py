"""DuckDB reference queries for the ``updating`` jobs."""

from reelwise.plans.common_sql import (
    VALID_EVENTS,
    CATALOG_RATINGS,
    UNSEEN_SCORES,
    VALID_RATINGS,
    USER_NEIGHBORS,
)
from reelwise.plans.loading_sql import PARSED_MOVIES

MERGE_RATING_FEED = """
WITH offered AS (
    SELECT *, 'ratings' AS origin FROM ratings
    UNION ALL BY NAME
    SELECT *, 'feed' AS origin FROM rating_feed
)
SELECT user_id, movie_id, rating, rated_at, origin
FROM offered
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0 AND 5
QUALIFY rating > 0 AND 1 = row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, origin = 'feed' DESC, event_id DESC, rating DESC)"""

MERGE_MOVIE_CATALOG = f"""
WITH {PARSED_MOVIES}
SELECT coalesce(m.movie_id, d.movie_id) AS movie_id,
       if(d.movie_id IS NULL, m.title, d.title) AS title,
       if(d.movie_id IS NULL, m.genres, d.genres) AS genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN d.movie_id IS NULL THEN 'unchanged'
            WHEN m.title IS DISTINCT FROM d.title OR m.genres IS DISTINCT FROM d.genres
                THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM movies m
FULL JOIN (SELECT * FROM parsed_movies WHERE status = 'ok') d ON d.movie_id = m.movie_id"""

EXTEND_SPLIT = f"""
WITH {CATALOG_RATINGS}, {VALID_EVENTS},
counted AS (
    SELECT event_id, user_id, movie_id, rating,
           coalesce(n, 0) + row_number() OVER (PARTITION BY user_id ORDER BY received_at, event_id)
               AS total
    FROM usable_events
    JOIN movies USING (movie_id)
    LEFT JOIN (SELECT user_id, count(*) AS n FROM listed GROUP BY user_id) USING (user_id)
)
SELECT event_id, user_id, movie_id, rating, if(total % 2 = 1, 'train', 'test') AS half,
       total - total // 2 AS n_train, total // 2 AS n_test
FROM counted"""

REFRESH_RECOMMENDATIONS = f"""
WITH {UNSEEN_SCORES}, {VALID_EVENTS},
renewed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY place) AS new_place
    FROM ranked ANTI JOIN usable_events USING (user_id, movie_id)
)
SELECT user_id, new_place AS place, movie_id, score,
       if(renewed.place <= 5, renewed.place, NULL) AS old_place
FROM renewed WHERE new_place <= 5"""

REFRESH_USER_NEIGHBORS = f"""
WITH {VALID_RATINGS}, {VALID_EVENTS},
old_lists AS (
    WITH rated AS (SELECT * FROM usable), {USER_NEIGHBORS}
    SELECT user_id, neighbor_id, true AS was_listed FROM neighbors WHERE place <= 19
),
new_lists AS (
    WITH rated AS (FROM usable UNION ALL BY NAME FROM usable_events), {USER_NEIGHBORS}
    SELECT * FROM neighbors WHERE place <= 19
)
SELECT user_id, place, neighbor_id, similarity, was_listed IS NULL AS is_new
FROM new_lists LEFT JOIN old_lists USING (user_id, neighbor_id)"""
