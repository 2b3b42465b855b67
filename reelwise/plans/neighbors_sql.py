"""DuckDB reference queries for the jobs in ``neighbors``."""

from reelwise.plans.common_sql import (
    ERROR_REPORT,
    CATALOG_RATINGS,
    MEAN_ERRORS,
    SPLIT,
    VALID_RATINGS,
    USER_NEIGHBORS,
    OUTCOME_COUNTS,
)

_NEIGHBOR_RATINGS = """
votes AS (
    SELECT n.*, c.movie_id, c.entry
    FROM neighbors n JOIN cells c ON c.user_id = n.neighbor_id
    WHERE place <= 30
),
polls AS (
    SELECT user_id, movie_id, count(*) AS n_raters,
           sum(shifted * entry) / nullif(sum(shifted), 0) AS by_shifted,
           sum(similarity * entry) / nullif(sum(similarity), 0) AS by_aligned
    FROM votes WHERE place <= 19 GROUP BY ALL
)"""

_TRAIN_NEIGHBORS = (
    f"{SPLIT}, rated AS (SELECT * FROM train), {USER_NEIGHBORS}, {_NEIGHBOR_RATINGS}"
)

_CANDIDATES = """
candidates AS (
    SELECT user_id, movie_id FROM norms, (SELECT DISTINCT movie_id FROM cells)
    EXCEPT SELECT user_id, movie_id FROM cells
)"""

_SELECT_TOP_FIVE = """
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS place,
       movie_id, title, score
FROM scores JOIN movies USING (movie_id)
QUALIFY place <= 5"""

KNN_USER_NEIGHBORS = f"WITH {_TRAIN_NEIGHBORS} SELECT * EXCLUDE (shifted) FROM neighbors WHERE place <= 19"

KNN_RECOMMEND_BY_SUM = f"""
WITH {_TRAIN_NEIGHBORS}, {_CANDIDATES},
sums AS (
    SELECT user_id, movie_id, sum(entry) AS total
    FROM votes WHERE place <= 19 AND round(similarity, 9) <> 1 GROUP BY ALL
),
scores AS (
    SELECT user_id, movie_id, coalesce(total, 0) AS score
    FROM candidates LEFT JOIN sums USING (user_id, movie_id)
)
{_SELECT_TOP_FIVE}"""

KNN_RECOMMEND_BY_ESTIMATE = f"""
WITH {_TRAIN_NEIGHBORS}, {_CANDIDATES},
sums AS (
    SELECT user_id, movie_id, sum(shifted * entry) AS total
    FROM votes WHERE place <= 19 GROUP BY ALL
),
weights AS (SELECT user_id, sum(shifted) AS weight FROM neighbors WHERE place <= 19 GROUP BY ALL),
scores AS (
    SELECT user_id, movie_id, coalesce(total / weight, 0) AS score
    FROM candidates LEFT JOIN sums USING (user_id, movie_id) LEFT JOIN weights USING (user_id)
)
SELECT * RENAME (score AS estimated_rating) FROM ({_SELECT_TOP_FIVE})"""

KNN_ONE_USER = f"""
WITH {_TRAIN_NEIGHBORS},
asked AS (SELECT 1::BIGINT AS user_id, movie_id, title FROM movies),
sums AS (
    SELECT user_id, movie_id, sum(shifted * entry) AS total
    FROM votes WHERE place <= 19 GROUP BY ALL
),
weights AS (SELECT user_id, sum(shifted) AS weight FROM neighbors WHERE place <= 19 GROUP BY ALL)
SELECT user_id, movie_id, title, entry IS NOT NULL AS seen, coalesce(n_raters, 0) AS n_raters,
       coalesce(by_shifted, 0) AS prediction, coalesce(total / weight, 0) AS estimated_rating
FROM asked
LEFT JOIN cells USING (user_id, movie_id)
LEFT JOIN polls USING (user_id, movie_id)
LEFT JOIN sums USING (user_id, movie_id)
LEFT JOIN weights USING (user_id)"""

KNN_PREDICT_TEST_HALF = f"""
WITH {_TRAIN_NEIGHBORS}
SELECT user_id, movie_id, rating,
       coalesce(n_raters, 0) AS n_raters, coalesce(by_shifted, 0) AS prediction
FROM test LEFT JOIN polls USING (user_id, movie_id)"""

_ROUNDED_PREDICTIONS = f"SELECT * REPLACE (round(prediction, 9) AS prediction) FROM ({KNN_PREDICT_TEST_HALF})"

KNN_USER_ERRORS = f"""
SELECT user_id, count(*) AS n_predictions, {MEAN_ERRORS}, {OUTCOME_COUNTS}
FROM ({_ROUNDED_PREDICTIONS}) GROUP BY user_id"""

KNN_GLOBAL_ERRORS = f"""
SELECT {ERROR_REPORT}, count(*) FILTER (n_raters > 0) AS n_voted,
       sqrt(avg((prediction - rating) ** 2) FILTER (n_raters > 0)) AS voted_rmse
FROM ({_ROUNDED_PREDICTIONS})"""

KNN_PREDICT_REQUESTS = f"""
WITH {VALID_RATINGS}, rated AS (SELECT * FROM usable), {USER_NEIGHBORS}, {_NEIGHBOR_RATINGS}
SELECT request_id, user_id, movie_id, coalesce(n_raters, 0) AS n_raters,
       coalesce(by_shifted, 0) AS prediction, coalesce(by_aligned, 0) AS aligned_prediction
FROM score_requests LEFT JOIN polls USING (user_id, movie_id)"""

KNN_SETTINGS_SWEEP = f"""
WITH {_TRAIN_NEIGHBORS},
settings AS (
    SELECT size::BIGINT AS n_neighbors, weighting
    FROM (VALUES (5), (10), (19), (30)) s(size), (VALUES ('aligned'), ('shifted')) w(weighting)
),
weighted AS (
    SELECT *, if(weighting = 'aligned', similarity, shifted) AS weight
    FROM settings JOIN votes ON place <= n_neighbors
),
means AS (
    SELECT n_neighbors, weighting, user_id, movie_id,
           sum(weight * entry) / nullif(sum(weight), 0) AS mean
    FROM weighted GROUP BY ALL
),
predicted AS (
    SELECT n_neighbors, weighting, rating, coalesce(mean, 0) AS prediction
    FROM (SELECT * FROM settings, test)
    LEFT JOIN means USING (n_neighbors, weighting, user_id, movie_id)
)
SELECT n_neighbors, weighting, count(rating) AS n_test,
       count(*) FILTER (prediction = 0) AS n_zero, {MEAN_ERRORS}
FROM settings LEFT JOIN predicted USING (n_neighbors, weighting)
GROUP BY ALL"""

_MOVIE_NEIGHBORS = f"""{CATALOG_RATINGS},
cells AS (SELECT user_id, movie_id, avg(rating) AS entry FROM listed GROUP BY ALL),
units AS (
    SELECT *, entry / sqrt(sum(entry * entry) OVER (PARTITION BY movie_id)) AS unit FROM cells
),
cosines AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, sum(a.unit * b.unit) AS similarity,
           count(*) AS shared_users
    FROM units a JOIN units b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
),
neighbors AS (
    SELECT movie_id, row_number() OVER nearest AS place, neighbor_id, similarity, shared_users
    FROM cosines
    WINDOW nearest AS (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbor_id)
    QUALIFY place <= 19
)"""

ITEM_NEIGHBORS = f"WITH {_MOVIE_NEIGHBORS} SELECT * FROM neighbors"

ITEM_KNN_RECOMMEND = f"""
WITH {_MOVIE_NEIGHBORS},
received AS (
    SELECT user_id, neighbor_id AS movie_id, sum(entry * similarity) AS score
    FROM cells JOIN neighbors USING (movie_id) GROUP BY user_id, neighbor_id
),
scores AS (SELECT * FROM received ANTI JOIN cells USING (user_id, movie_id))
{_SELECT_TOP_FIVE}"""

ITEM_KNN_PREDICT = f"""
WITH {_MOVIE_NEIGHBORS}
SELECT request_id, r.user_id, r.movie_id, count(entry) AS n_rated,
       coalesce(sum(entry * similarity) / sum(similarity) FILTER (entry IS NOT NULL), 0)
           AS prediction
FROM score_requests r
LEFT JOIN neighbors n ON n.movie_id = r.movie_id
LEFT JOIN cells c ON c.user_id = r.user_id AND c.movie_id = n.neighbor_id
GROUP BY ALL"""
