"""Reference DuckDB SQL for the leakage jobs, using plain subqueries and unbounded windows."""

from starcast.plans.inputs_sql import (
    PENALTY_GRIDS,
    TRAIN_CTE,
    chain,
    all_keys_exist_sql,
    rmse_sql,
    keyed,
    score_rows_sql,
    snap_to_zero_sql,
)


def _has_pair(table: str, extra_condition: str = "true") -> str:
    join_condition = "t.user_id = r.user_id AND t.movie_id = r.movie_id"
    return f"EXISTS (FROM {table} t WHERE {join_condition} AND {extra_condition})"


ERRORS_BY_OVERLAP = f"""
WITH {TRAIN_CTE},
delivered AS MATERIALIZED (
    SELECT 'test' AS holdout, * FROM ({keyed("test_ratings")})
    UNION ALL SELECT 'validation', * FROM ({keyed("validation_ratings")})),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN {_has_pair("train")} THEN 'in_train'
        WHEN holdout = 'validation' AND {_has_pair("delivered", "t.holdout = 'test'")}
            THEN 'in_test'
        WHEN {_has_pair("delivered", "t.holdout = r.holdout AND t.row_no < r.row_no")} THEN 'repeat'
        ELSE 'clean' END AS status
    FROM delivered r),
test AS MATERIALIZED (FROM judged r WHERE holdout = 'test' AND status = 'clean' AND {all_keys_exist_sql()}),
{chain("tuned", PENALTY_GRIDS)},
kinds(holdout, status) AS (VALUES
    ('test', 'in_train'), ('test', 'repeat'), ('test', 'clean'), ('validation', 'in_train'),
    ('validation', 'in_test'), ('validation', 'repeat'), ('validation', 'clean'))
SELECT holdout, status, count(row_no) AS n, count(prediction) AS n_covered,
    {rmse_sql("prediction")} AS rmse
FROM kinds LEFT JOIN {score_rows_sql("judged", "tuned")} USING (holdout, status)
GROUP BY holdout, status"""

_PRIOR_ROWS_WINDOW = (
    "ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

POINT_IN_TIME_FEATURES = f"""
WITH means AS (
    SELECT *, avg(rating) OVER ({_PRIOR_ROWS_WINDOW}) AS mu, count(*) OVER movie AS n_movie,
        sum(rating) OVER movie AS stars
    FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
    WINDOW movie AS (PARTITION BY movie_id {_PRIOR_ROWS_WINDOW})),
by_movie AS (
    SELECT *, coalesce((stars - n_movie * mu) / (n_movie + 3), 0) AS movie_effect FROM means),
by_user AS (
    SELECT *, count(*) OVER own AS n_user,
        coalesce(sum(rating - mu - movie_effect) OVER own, 0) / (n_user + 3) AS user_effect
    FROM by_movie WINDOW own AS (PARTITION BY user_id {_PRIOR_ROWS_WINDOW}))
SELECT user_id, movie_id, rating, rated_at, mu, n_movie, {snap_to_zero_sql("movie_effect")} AS movie_effect,
    n_user, {snap_to_zero_sql("user_effect")} AS user_effect
FROM by_user"""
