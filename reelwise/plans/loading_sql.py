"""DuckDB reference queries for the jobs in ``loading``."""

PARSED_RATINGS = r"""
rating_fields AS (
    SELECT *, [trim(field, ' "' || chr(13)) FOR field IN string_split(line_text, ',')] AS f
    FROM rating_lines WHERE line_no <> 1
),
well_formed_ratings AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating, to_timestamp(try_cast(f[4] AS BIGINT)) AS rated_at
    FROM rating_fields
    WHERE len(f) = 4
      AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')
      AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[4], '[0-9]{0,10}')
),
parsed_ratings AS (
    SELECT line_id, file_name,
           CASE WHEN user_id IS NULL THEN 'malformed'
                WHEN rating > 0 AND rating <= 5 THEN 'ok'
                ELSE 'out_of_range' END AS status,
           user_id, movie_id, rating, rated_at
    FROM rating_fields LEFT JOIN well_formed_ratings USING (line_id)
)"""

_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'

PARSED_MOVIES = rf"""
raw_movie_fields AS (
    SELECT line_id,
           unnest(regexp_extract(regexp_replace(line_text, '\r$', ''),
                                 '^{_FIELD},{_FIELD},{_FIELD}$', ['id', 'title', 'genres']))
    FROM movie_lines WHERE line_no <> 1
),
movie_fields AS (
    SELECT line_id,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN [id, title, genres]] AS f
    FROM raw_movie_fields
),
well_formed_movies AS (
    SELECT line_id, try_cast(trim(f[1], ' ') AS BIGINT) AS movie_id,
           nullif(f[2], '') AS title, nullif(f[3], '') AS genres
    FROM movie_fields WHERE regexp_full_match(f[1], ' *[0-9]{{1,18}} *')
),
parsed_movies AS (
    SELECT line_id,
           CASE WHEN movie_id IS NULL THEN 'malformed'
                WHEN line_id = max(line_id) OVER (PARTITION BY movie_id) THEN 'ok'
                ELSE 'superseded' END AS status,
           movie_id, title, genres
    FROM movie_fields LEFT JOIN well_formed_movies USING (line_id)
)"""

LOAD_RATINGS_CSV = f"WITH {PARSED_RATINGS} SELECT * FROM parsed_ratings"

LOAD_MOVIES_CSV = f"WITH {PARSED_MOVIES} SELECT * FROM parsed_movies"
