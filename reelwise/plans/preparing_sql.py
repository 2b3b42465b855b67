"""DuckDB reference queries for the ``preparing`` jobs."""

from reelwise.plans.common_sql import CATALOG_RATINGS, SPLIT

RATINGS_QUALITY_REPORT = """
WITH judged AS (
    SELECT user_id,
           CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
                WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
                WHEN rating = 0 THEN 'unrated'
                WHEN rating < 0 OR rating > 5 THEN 'out_of_range'
                WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unlisted_movie'
           END AS fault,
           movie_id
    FROM ratings
),
found AS (
    SELECT user_id,
           coalesce(fault, if(row_number() OVER (PARTITION BY fault, user_id, movie_id) = 1,
                              'first_rating', 'repeated_pair')) AS finding
    FROM judged
),
findings(finding) AS (
    VALUES ('missing_id'), ('missing_rating'), ('unrated'), ('out_of_range'), ('unlisted_movie'),
           ('first_rating'), ('repeated_pair')
)
SELECT findings.finding, count(found.finding) AS n_rows, count(DISTINCT user_id) AS n_users,
       n_rows / (SELECT nullif(count(*), 0) FROM ratings) AS row_share
FROM findings LEFT JOIN found ON found.finding = findings.finding
GROUP BY findings.finding"""

RATINGS_WITH_TITLES = f"""
WITH {CATALOG_RATINGS} SELECT user_id, movie_id, rating, rated_at, title, genres FROM listed"""

PREPARE_TRAIN_TEST = f"WITH {SPLIT} SELECT * FROM halves"

SPLIT_BALANCE_CHECK = f"""
WITH {SPLIT}
SELECT user_id,
       count(*) FILTER (half = 'train') AS n_train, count(*) FILTER (half = 'test') AS n_test,
       n_train - n_test AS difference, abs(difference) <= 1 AS balanced
FROM halves GROUP BY user_id"""

USER_MOVIE_MATRIX = f"""
WITH {SPLIT}
SELECT user_id, movie_id,
       dense_rank() OVER (ORDER BY user_id) - 1 AS row_index,
       dense_rank() OVER (ORDER BY movie_id) - 1 AS column_index,
       avg(rating) AS mean_rating, count(*) AS n_ratings
FROM train GROUP BY user_id, movie_id"""

_TOP_COLUMNS = ", ".join(
    f"coalesce(avg(rating) FILTER (place = {rank}), 0) AS top_{rank}"
    for rank in range(1, 11)
)

USER_MOVIE_PIVOT = f"""
WITH {SPLIT},
ranked AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, movie_id) AS place
    FROM train GROUP BY movie_id
)
SELECT user_id, {_TOP_COLUMNS} FROM train JOIN ranked USING (movie_id) GROUP BY user_id"""

USER_RATING_HISTORY = f"""
WITH {SPLIT}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS place,
       movie_id, title, rating, count(*) OVER (PARTITION BY user_id) AS history_size
FROM train"""

USER_TOP_RATED = (
    f"SELECT * EXCLUDE (history_size) FROM ({USER_RATING_HISTORY}) WHERE place <= 5"
)
