"""DuckDB reference queries for the ``profiling`` jobs."""

from reelwise.plans.common_sql import CATALOG_RATINGS, SPLIT

DATA_OVERVIEW = f"""
WITH {CATALOG_RATINGS}
SELECT 'movies' AS section, row_number() OVER (ORDER BY movie_id) AS place, NULL AS user_id,
       movie_id, title, NULL AS rating, count(*) OVER () AS section_total
FROM (SELECT DISTINCT movie_id, title FROM listed)
QUALIFY place <= 5
UNION ALL
SELECT 'ratings', row_number() OVER (ORDER BY user_id, movie_id, rating) AS place, user_id,
       movie_id, NULL, rating, count(*) OVER ()
FROM listed
QUALIFY place <= 5"""

SPLIT_SPARSITY = f"""
WITH {SPLIT}, data_sets(data_set) AS (VALUES ('train'), ('test'), ('all'))
SELECT data_set, count(half) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       1 - n_ratings / nullif(n_users::DOUBLE * n_movies, 0) AS sparsity
FROM data_sets LEFT JOIN halves ON data_set IN (half, 'all')
GROUP BY data_set"""

TRAIN_SUMMARY = f"WITH {SPLIT}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n_values, avg(x) AS mean_value,
           stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
           quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM train)"""
    for name in ("user_id", "movie_id", "rating")
)

COLD_START_MOVIES = f"""
WITH {SPLIT}
SELECT movie_id, title, count(*) AS n_dropped, count(DISTINCT user_id) AS n_users,
       count(*) / (SELECT count(*) FROM test) AS share_of_test
FROM test ANTI JOIN train USING (movie_id)
GROUP BY movie_id, title"""

MOVIE_RATING_STATS = f"""
WITH {CATALOG_RATINGS},
cells AS (SELECT user_id, movie_id, avg(rating) AS entry, count(*) AS n FROM listed GROUP BY ALL)
SELECT movie_id, title, coalesce(sum(n), 0)::BIGINT AS n_ratings, count(user_id) AS n_users,
       avg(entry) AS mean_rating, rank() OVER (ORDER BY count(user_id) DESC) AS popularity_rank
FROM movies LEFT JOIN cells USING (movie_id)
GROUP BY movie_id, title"""
