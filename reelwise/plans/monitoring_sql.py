"""DuckDB reference queries for the jobs in ``monitoring``."""

from reelwise.plans.common_sql import (
    ACCURACY,
    ERROR_REPORT,
    VALID_EVENTS,
    MEAN_ERRORS,
    SCORED_EVENTS,
    SIGNIFICANT_ERRORS,
    SUM_ERROR,
    UNSEEN_SCORES,
    VALID_RATINGS,
    OUTCOME_COUNTS,
)

MODEL_RANKED_ERRORS = f"""
WITH {SCORED_EVENTS}
SELECT event_id, user_id, movie_id, rating, prediction, abs(rating - prediction) AS abs_error,
       CASE WHEN abs_error <= 1.5 THEN 'true_positive'
            WHEN prediction > rating THEN 'false_positive'
            ELSE 'false_negative' END AS verdict,
       row_number() OVER (PARTITION BY user_id ORDER BY abs_error, movie_id, event_id)
           AS error_place,
       row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id, event_id)
           AS prediction_place
FROM scored WHERE score IS NOT NULL"""

MODEL_TOP_PREDICTIONS = f"""
SELECT user_id, prediction_place AS place, event_id, movie_id, title, rating, prediction
FROM ({MODEL_RANKED_ERRORS}) LEFT JOIN movies USING (movie_id)
WHERE prediction_place <= 5"""

MODEL_USER_ERRORS = f"""
WITH {SCORED_EVENTS} SELECT user_id, {ERROR_REPORT} FROM scored GROUP BY user_id"""

MODEL_GLOBAL_ERRORS = f"""
WITH {SCORED_EVENTS}
SELECT count(score) AS n_predictions, count(*) - count(score) AS n_dropped, {SUM_ERROR},
       {MEAN_ERRORS}, sqrt(avg((score - rating) ** 2)) AS uncapped_rmse, {SIGNIFICANT_ERRORS},
       {OUTCOME_COUNTS}, {ACCURACY}
FROM scored"""

_HISTORY_SIZE_BUCKET = "(10 ** floor(log10(count(*) + 0.5)))::BIGINT AS band"

ERRORS_BY_HISTORY_SIZE = f"""
WITH {SCORED_EVENTS}, {VALID_RATINGS}
SELECT coalesce(u.band, 0) AS user_band, coalesce(m.band, 0) AS movie_band, count(*) AS n_events,
       count(score) AS n_predictions, {MEAN_ERRORS}, {ACCURACY}
FROM scored
LEFT JOIN (SELECT user_id, {_HISTORY_SIZE_BUCKET} FROM usable GROUP BY user_id) u USING (user_id)
LEFT JOIN (SELECT movie_id, {_HISTORY_SIZE_BUCKET} FROM usable GROUP BY movie_id) m USING (movie_id)
GROUP BY ALL"""

MODEL_SCOREBOARD = f"""
WITH {SCORED_EVENTS}, {VALID_RATINGS},
predictors(predictor) AS (VALUES ('model'), ('global_mean'), ('user_mean'), ('movie_mean')),
predicted AS (
    SELECT predictor, rating,
           coalesce(CASE predictor WHEN 'model' THEN scored.prediction
                                   WHEN 'user_mean' THEN u.mean
                                   WHEN 'movie_mean' THEN m.mean END,
                    (SELECT avg(rating) FROM usable), 0) AS prediction
    FROM scored
    LEFT JOIN (SELECT user_id, avg(rating) AS mean FROM usable GROUP BY ALL) u USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS mean FROM usable GROUP BY ALL) m USING (movie_id)
    CROSS JOIN predictors
    WHERE score IS NOT NULL
),
board AS (
    SELECT predictor, count(rating) AS n_rows, {MEAN_ERRORS}
    FROM predictors LEFT JOIN predicted USING (predictor) GROUP BY predictor
)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), predictor) = 1 AS is_best FROM board"""

MODEL_COVERAGE_AUDIT = f"WITH {VALID_RATINGS}" + " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side,
           (SELECT count(DISTINCT {side}_id) FROM usable) AS n_active,
           (SELECT count(*) FROM {side}_factors) AS n_vectors,
           (SELECT count(DISTINCT {side}_id) FROM usable
            ANTI JOIN {side}_factors USING ({side}_id)) AS n_cold,
           (SELECT count(*) FROM {side}_factors ANTI JOIN usable USING ({side}_id)) AS n_unused,
           (SELECT count(*) FROM {side}_factors WHERE list_max(features) = 0) AS n_zero,
           (SELECT count(*) FROM usable
            ANTI JOIN {side}_factors USING ({side}_id)) AS n_cold_ratings"""
    for side in ("user", "movie")
)

RECOMMENDATION_HIT_RATE = f"""
WITH {UNSEEN_SCORES}, {VALID_EVENTS},
targets AS (SELECT user_id, movie_id FROM unseen SEMI JOIN usable_events USING (user_id, movie_id)),
goals AS (SELECT user_id, count(*) AS n_targets FROM targets GROUP BY user_id),
raters AS (SELECT movie_id, count(DISTINCT user_id) AS n_raters FROM usable GROUP BY movie_id),
rankers(ranker) AS (VALUES ('model'), ('popular')),
lists AS (
    SELECT ranker, user_id, movie_id, n_targets
    FROM unseen JOIN goals USING (user_id) LEFT JOIN raters USING (movie_id) CROSS JOIN rankers
    QUALIFY 5 >= row_number() OVER (
        PARTITION BY ranker, user_id
        ORDER BY if(ranker = 'model', score, coalesce(n_raters, 0)) DESC, movie_id)
),
by_user AS (
    SELECT ranker, user_id, n_targets, count(is_hit) AS hits
    FROM lists LEFT JOIN (SELECT *, true AS is_hit FROM targets) USING (user_id, movie_id)
    GROUP BY ALL
)
SELECT r.ranker, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg(hits / 5) AS precision_at_5, avg(hits / n_targets) AS recall_at_5,
       avg((hits > 0)::INT) AS hit_rate,
       (SELECT count(DISTINCT movie_id) FROM lists l WHERE l.ranker = r.ranker) AS n_movies
FROM rankers r LEFT JOIN by_user u ON u.ranker = r.ranker
GROUP BY r.ranker"""
