"""DuckDB reference queries that compute the final results of the streaming jobs in batch."""

from starcast.plans.ingestion_sql import TEXT_SNAPSHOT
from starcast.plans.inputs_sql import (
    DEDUPLICATED_EVENTS_CTE,
    SIMPLE_MODEL_CTES,
    SIMPLE_MODEL_KEYS,
    TRAIN_CTE,
    TUNED_MODEL_CTES,
    rmse_sql,
    keyed,
    key_exists_sql,
    score_rows_sql,
    snap_to_zero_sql,
    week_sql,
)

STREAMED_SNAPSHOT = f"SELECT *, {week_sql('rated_at')} AS week FROM ({TEXT_SNAPSHOT})"

STREAMED_PREDICTIONS = f"""
WITH {TUNED_MODEL_CTES} SELECT request_id, user_id, movie_id, prediction FROM {score_rows_sql("requests", "tuned")}"""

FEED_MOVIE_EFFECTS = f"""
WITH {DEDUPLICATED_EVENTS_CTE}
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
    {snap_to_zero_sql("sum(rating - mu) / (count(*) + 3)")} AS effect, mu
FROM (SELECT *, avg(rating) OVER () AS mu FROM events_once) GROUP BY movie_id, mu"""

WEEKLY_ERRORS = f"""
WITH {SIMPLE_MODEL_CTES}, {DEDUPLICATED_EVENTS_CTE}, dated AS ({keyed("events_once")})
SELECT week, count(*) AS n, avg(rating) AS mean_rating, avg(prediction) AS mean_prediction,
    {rmse_sql("prediction")} AS rmse
FROM {score_rows_sql("dated", "simple", SIMPLE_MODEL_KEYS, unseen="0")} GROUP BY week"""

DAILY_COVERAGE = f"""
WITH {TRAIN_CTE}, {DEDUPLICATED_EVENTS_CTE},
tested AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
        {key_exists_sql("movie_id")} AS old_movie, {key_exists_sql("user_id")} AS old_user,
        {key_exists_sql("week")} AS old_week, {key_exists_sql("genres")} AS old_genres
    FROM ({keyed("events_once")}) r)
SELECT received_day, count(*) AS n, count(*) FILTER (NOT old_movie) AS n_new_movie,
    count(*) FILTER (NOT old_user) AS n_new_user, count(*) FILTER (NOT old_week) AS n_new_week,
    count(*) FILTER (NOT old_genres) AS n_new_genres,
    count(*) FILTER (NOT (old_movie AND old_user AND old_week AND old_genres)) AS n_uncovered
FROM tested GROUP BY received_day"""

LATEST_FEED_RATINGS = f"""
WITH {DEDUPLICATED_EVENTS_CTE}
SELECT user_id, movie_id, rating, rated_at, event_id,
    count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM events_once
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1"""
