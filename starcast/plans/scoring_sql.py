"""Reference DuckDB SQL for the scoring jobs."""

from starcast.plans.inputs_sql import (
    PENALTY_GRIDS,
    SIMPLE_MODEL_CTES,
    SIMPLE_MODEL_KEYS,
    TUNED_MODEL_CTES,
    clamp_sql,
    score_rows_sql,
    snap_to_zero_sql,
)

REQUEST_PREDICTIONS = f"""
WITH {TUNED_MODEL_CTES}
SELECT request_id, raw AS raw_prediction, prediction FROM {score_rows_sql("requests", "tuned")}"""

COLD_START_PREDICTIONS = f"""
WITH {TUNED_MODEL_CTES}
SELECT request_id, prediction, {" + ".join(f"({key}_n IS NULL)::INT" for key in PENALTY_GRIDS)} AS n_unseen
FROM {score_rows_sql("requests", "tuned", unseen="0")}"""

EXPLAINED_PREDICTIONS = f"""
WITH {TUNED_MODEL_CTES}
SELECT row_no, rating, {snap_to_zero_sql("movie_id_effect")} AS movie_effect,
    {snap_to_zero_sql("user_id_effect")} AS user_effect, {snap_to_zero_sql("week_effect")} AS week_effect,
    {snap_to_zero_sql("genres_effect")} AS genre_effect, raw AS raw_prediction
FROM {score_rows_sql("all_validation", "tuned")}"""

CLAMPED_PREDICTIONS = f"""
WITH {SIMPLE_MODEL_CTES}
SELECT request_id, raw AS raw_prediction, prediction
FROM {score_rows_sql("requests", "simple", SIMPLE_MODEL_KEYS)}"""

PREDICTION_PRESENCE = f"""
SELECT request_id, prediction IS NOT NULL AS present FROM ({CLAMPED_PREDICTIONS})"""

TOP_UNRATED_MOVIES = f"""
WITH {TUNED_MODEL_CTES},
appealing AS (
    SELECT m.movie_id, m.effect + g.effect AS appeal
    FROM tuned_movie_id m JOIN movies c USING (movie_id)
    JOIN tuned_genres g ON g.genres IS NOT DISTINCT FROM c.genres),
ranking AS (
    SELECT *, row_number() OVER (ORDER BY round(appeal, 9) DESC, movie_id) AS rank FROM appealing),
offers AS (SELECT user_id, effect, unnest(generate_series(1, n + 10)) AS rank FROM tuned_user_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rank)::INT AS position, movie_id,
    {clamp_sql("(SELECT mu FROM tuned_mean) + appeal + effect")} AS prediction
FROM offers JOIN ranking USING (rank) ANTI JOIN train USING (user_id, movie_id)
QUALIFY position <= 10"""

HIT_RATES = f"""
WITH liked AS (SELECT DISTINCT user_id, movie_id FROM validation_ratings WHERE rating >= 4),
outcomes AS (
    SELECT user_id, position, unnest(range(1, 11)) AS cutoff
    FROM liked LEFT JOIN ({TOP_UNRATED_MOVIES}) USING (user_id, movie_id)),
judged AS (
    SELECT cutoff, user_id, count(*) AS likes, count(*) FILTER (position <= cutoff) AS hits
    FROM outcomes SEMI JOIN (FROM ratings WHERE rating IS NOT NULL) USING (user_id) GROUP BY ALL)
SELECT cutoff::INT AS cutoff, count(user_id) AS n_users,
    (SELECT count(DISTINCT user_id) FROM liked) - count(user_id) AS n_cold_users,
    coalesce(sum(likes), 0)::BIGINT AS n_liked, coalesce(sum(hits), 0)::BIGINT AS n_hits,
    count(*) FILTER (hits > 0) AS n_users_hit, avg((hits > 0)::INT) AS hit_rate,
    avg(hits / likes) AS mean_recall
FROM range(1, 11) cutoffs(cutoff) LEFT JOIN judged USING (cutoff) GROUP BY cutoff"""
