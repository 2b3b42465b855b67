"""Building blocks of the ``*_sql`` modules.

Those modules state in plain DuckDB SQL, by brute force and with no thought for scale, what the jobs
beside them return. The tests compare the two. Each block is a list of common table expressions.
"""

IS_VALID_RATING = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating > 0 AND rating <= 5"
)

VALID_RATINGS = f"usable AS (SELECT * FROM ratings WHERE {IS_VALID_RATING})"

CATALOG_RATINGS = (
    f"{VALID_RATINGS}, listed AS (SELECT * FROM usable JOIN movies USING (movie_id))"
)

VALID_EVENTS = (
    f"usable_events AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID_RATING})"
)

RATING_DAY = "make_timestamp(epoch_us(coalesce(rated_at, received_at)))::DATE"

SPLIT = f"""{CATALOG_RATINGS},
halves AS (
    SELECT user_id, movie_id, title, rating,
           if(row_number() OVER shuffled <= ceil(count(*) OVER (PARTITION BY user_id) / 2),
              'train', 'test') AS half
    FROM listed
    WINDOW shuffled AS (
        PARTITION BY user_id ORDER BY md5('42|' || user_id || '|' || movie_id), rating)
),
train AS (SELECT * FROM halves WHERE half = 'train'),
test AS (SELECT * FROM halves WHERE half = 'test')"""

SCORE = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"

SCORED_EVENTS = f"""{VALID_EVENTS},
scored AS (
    SELECT e.*, {SCORE} AS score, if(score > 5, 5, score) AS prediction
    FROM usable_events e
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN movie_factors m USING (movie_id)
)"""

UNSEEN_SCORES = f"""{VALID_RATINGS},
all_scores AS (
    SELECT user_id, movie_id, {SCORE} AS score
    FROM user_factors u, movie_factors m
    WHERE movie_id IN (SELECT movie_id FROM movies)
),
unseen AS (SELECT * FROM all_scores ANTI JOIN usable USING (user_id, movie_id)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
    FROM unseen
)"""

MEAN_ERRORS = """
    avg(abs(prediction - rating)) AS mae,
    sqrt(avg((prediction - rating) ** 2)) AS rmse"""

OUTCOME_COUNTS = """
    count(*) FILTER (prediction - rating > 1.5) AS false_positives,
    count(*) FILTER (rating - prediction > 1.5) AS false_negatives,
    count(*) FILTER (abs(prediction - rating) <= 1.5) AS true_positives"""

ACCURACY = "coalesce(avg((abs(prediction - rating) <= 1.5)::INT), 0) AS accuracy"

SUM_ERROR = "coalesce(sum(abs(prediction - rating)), 0) AS sum_error"

SIGNIFICANT_ERRORS = (
    "count(*) FILTER (abs(prediction - rating) > 1.5) AS significant_errors"
)

ERROR_REPORT = f"""
    count(prediction) AS n_predictions, {SUM_ERROR}, {MEAN_ERRORS}, {SIGNIFICANT_ERRORS},
    {OUTCOME_COUNTS}, {ACCURACY}"""

# Needs a table named "rated". Ranks all other users, so the reader cuts the lists by place.
USER_NEIGHBORS = """
cells AS (SELECT user_id, movie_id, avg(rating) AS entry FROM rated GROUP BY ALL),
norms AS (SELECT user_id, sqrt(sum(entry * entry)) AS norm FROM cells GROUP BY ALL),
products AS (
    SELECT a.user_id, b.user_id AS neighbor_id, sum(a.entry * b.entry) AS dot, count(*) AS shared
    FROM cells a JOIN cells b USING (movie_id)
    GROUP BY ALL
),
cosines AS (
    SELECT a.user_id, b.user_id AS neighbor_id,
           coalesce(dot, 0) / (a.norm * b.norm) AS similarity, coalesce(shared, 0) AS shared_movies
    FROM norms a
    JOIN norms b ON a.user_id <> b.user_id
    LEFT JOIN products p ON p.user_id = a.user_id AND p.neighbor_id = b.user_id
),
neighbors AS (
    SELECT user_id, row_number() OVER nearest AS place, neighbor_id, similarity, shared_movies,
           lag(similarity, 1, 1.0) OVER nearest AS shifted
    FROM cosines
    WINDOW nearest AS (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbor_id)
)"""
