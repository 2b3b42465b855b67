"""DuckDB reference queries for the ``serving`` jobs."""

from reelwise.plans.common_sql import CATALOG_RATINGS, SCORE, UNSEEN_SCORES

MODEL_SCORE_REQUESTS = f"""
SELECT request_id, user_id, movie_id, title, {SCORE} AS score, least(score, 5) AS prediction
FROM score_requests
JOIN user_factors u USING (user_id)
JOIN movie_factors m USING (movie_id)
LEFT JOIN movies USING (movie_id)"""

MODEL_RECOMMEND_ALL = f"""
WITH {UNSEEN_SCORES}
SELECT user_id, place, movie_id, title, score
FROM ranked JOIN movies USING (movie_id) WHERE place <= 5"""

MODEL_MOVIE_AUDIENCE = f"""
WITH {UNSEEN_SCORES}
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id) AS place,
       user_id, score
FROM unseen QUALIFY place <= 5"""

MODEL_SIMILAR_MOVIES = """
WITH vectors AS (
    SELECT movie_id, features::DOUBLE[] AS vector
    FROM movie_factors SEMI JOIN movies USING (movie_id)
    WHERE list_max(features) > 0
),
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id,
           list_cosine_similarity(a.vector, b.vector) AS similarity
    FROM vectors a JOIN vectors b ON a.movie_id <> b.movie_id
),
ranked AS (
    SELECT *, row_number() OVER nearest AS place
    FROM cosines
    WINDOW nearest AS (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)
)
SELECT r.movie_id, place, similar_movie_id, title AS similar_title, similarity
FROM ranked r JOIN movies m ON m.movie_id = similar_movie_id WHERE place <= 5"""

RECOMMEND_WITH_FALLBACK = f"""
WITH {UNSEEN_SCORES},
popular AS (
    SELECT movie_id, count(DISTINCT user_id)::DOUBLE AS score
    FROM usable SEMI JOIN movies USING (movie_id) GROUP BY movie_id
),
strangers AS (SELECT * FROM list_requests ANTI JOIN user_factors USING (user_id)),
candidates AS (
    SELECT request_id, list_size, user_id, movie_id, score, 'model' AS ranker
    FROM list_requests JOIN unseen USING (user_id)
    UNION ALL
    SELECT request_id, list_size, user_id, movie_id, score, 'popular'
    FROM (SELECT * FROM strangers, popular) ANTI JOIN usable USING (user_id, movie_id)
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movie_id) AS place,
       user_id, movie_id, score, ranker
FROM candidates QUALIFY place <= coalesce(list_size, 5)"""

UNSEEN_CANDIDATES = f"""
WITH {CATALOG_RATINGS}, pairs AS (SELECT DISTINCT user_id, movie_id FROM listed)
SELECT request_id, user_id, movie_id,
       CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'invalid'
            WHEN movie_id NOT IN (SELECT movie_id FROM pairs) THEN 'unknown_movie'
            WHEN EXISTS (FROM pairs p WHERE p.user_id = r.user_id AND p.movie_id = r.movie_id)
                THEN 'already_rated'
            ELSE 'candidate' END AS verdict,
       CASE WHEN user_id IS NOT NULL
            THEN (SELECT count(DISTINCT movie_id) FROM pairs)
                 - (SELECT count(*) FROM pairs p WHERE p.user_id = r.user_id) END AS n_candidates
FROM score_requests r"""
