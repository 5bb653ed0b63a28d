"""Reference DuckDB SQL for the evaluation jobs, excluding sketch-based and resampling jobs."""

from starcast.plans.inputs_sql import (
    INPUT_SPLIT_CTES,
    PENALTY_GRIDS,
    LEADERBOARD,
    NO_PENALTIES,
    SIMPLE_MODEL_CTES,
    SIMPLE_MODEL_KEYS,
    TUNED_MODEL_CTES,
    chain,
    rmse_sql,
    score_rows_sql,
    snap_to_zero_sql,
)


def _backtest_year_sql(year: int) -> str:
    start, end = (f"epoch(DATE '{y}-01-01')" for y in (year, year + 1))
    return f"""(
WITH past AS (FROM ratings WHERE rating IS NOT NULL AND rated_at < {start}),
present AS (FROM ratings WHERE rating IS NOT NULL AND rated_at >= {start} AND rated_at < {end}),
{chain("model", {key: [3] for key in SIMPLE_MODEL_KEYS}, "past", None)}
SELECT {year} AS test_year, (SELECT n FROM model_mean) AS n_train, count(*) AS n_test,
    count(*) FILTER (movie_id_n IS NULL OR user_id_n IS NULL) AS n_cold,
    {rmse_sql("prediction")} AS rmse, {rmse_sql("SELECT mu FROM model_mean")} AS baseline_rmse
FROM {score_rows_sql("present", "model", SIMPLE_MODEL_KEYS, unseen="0")})"""


def _refit_stage_sql(index: int, key: str) -> str:
    return f""",
refit_{key} AS MATERIALIZED (
    SELECT {key}, count(*) AS n,
        sum(rating - raw) / (count(*) + (SELECT penalty FROM tuned_{key}_best)) AS effect
    FROM {score_rows_sql("pooled", "refit", list(PENALTY_GRIDS)[:index])} GROUP BY {key})"""


def _preview_sql(section: str, key: str, value_expr: str, table: str) -> str:
    return f"""
SELECT '{section}' AS section, '{key}' AS stage,
    row_number() OVER (ORDER BY {key} NULLS LAST)::INT AS position, {key}::VARCHAR AS key_value,
    {value_expr} AS figure, count(*) OVER () AS n_rows
FROM {table} QUALIFY position <= 6"""


MEAN_BASELINE = f"""
WITH {INPUT_SPLIT_CTES}
SELECT (SELECT avg(rating) FROM train) AS mu, (SELECT count(*) FROM train) AS n_train,
    count(*) AS n_test, {rmse_sql("SELECT avg(rating) FROM train")} AS rmse
FROM test"""

MODEL_LEADERBOARD = f"WITH {INPUT_SPLIT_CTES}, {LEADERBOARD} FROM board"

MOVIE_MODEL_ENTRY = f"SELECT model, rmse FROM ({MODEL_LEADERBOARD}) WHERE position = 2"

REGULARISED_ENTRIES = f"{MODEL_LEADERBOARD} WHERE position BETWEEN 6 AND 9"

_STAGE_PREDICTIONS = "".join(
    f" UNION ALL SELECT row_no, {offset + n}, rating, raw"
    f" FROM {score_rows_sql('test', model, list(PENALTY_GRIDS)[:n])}"
    for model, offset in (("plain", 1), ("tuned", 5))
    for n in (1, 2, 3, 4)
)

PREDICTIONS_BY_MODEL = f"""
WITH {INPUT_SPLIT_CTES}, {LEADERBOARD},
predictions AS (
    SELECT row_no, 10 AS position, rating, prediction FROM {score_rows_sql("test", "tuned")}
    UNION ALL SELECT row_no, 1, rating, raw FROM {score_rows_sql("test", "plain", [])}{_STAGE_PREDICTIONS})
SELECT row_no, position, model, rating, prediction FROM predictions JOIN board USING (position)"""

PAIRED_DIFFERENCES = f"""
WITH errors AS MATERIALIZED (
    SELECT row_no, position, pow(rating - prediction, 2) AS squared FROM ({PREDICTIONS_BY_MODEL})),
measured AS (
    SELECT position_a::INT AS position_a, position_b::INT AS position_b, count(a.row_no) AS n,
        sqrt(avg(a.squared)) AS rmse_a, sqrt(avg(b.squared)) AS rmse_b,
        {snap_to_zero_sql("avg(a.squared - b.squared)")} AS mean_diff,
        {snap_to_zero_sql("stddev_samp(a.squared - b.squared) / sqrt(count(*))")} AS std_error
    FROM range(1, 11) x(position_a) JOIN range(1, 11) y(position_b) ON position_a < position_b
    LEFT JOIN errors a ON a.position = position_a
    LEFT JOIN errors b ON b.position = position_b AND b.row_no = a.row_no
    GROUP BY position_a, position_b)
SELECT *, CASE WHEN mean_diff > 1.96 * std_error THEN 'b'
    WHEN mean_diff < -1.96 * std_error THEN 'a' ELSE 'neither' END AS winner
FROM measured"""

_EFFECT_PREVIEWS = " UNION ALL ".join(
    _preview_sql(model, key, snap_to_zero_sql("effect"), f"{model}_{key}")
    for model in ("tuned", "plain")
    for key in PENALTY_GRIDS
)

MODEL_PREVIEW = f"""
WITH {TUNED_MODEL_CTES}, {chain("plain", NO_PENALTIES)}
{_EFFECT_PREVIEWS}
UNION ALL {_preview_sql("prediction", "row_no", "prediction", score_rows_sql("validation", "tuned"))}"""

SIMPLE_MODEL_ERROR = f"""
WITH {SIMPLE_MODEL_CTES}
SELECT {rmse_sql("prediction")} AS rmse, count(*) AS n
FROM {score_rows_sql("all_validation", "simple", SIMPLE_MODEL_KEYS, unseen="0")}"""

CLAMPING_SUMMARY = f"""
WITH {TUNED_MODEL_CTES}
SELECT count(*) AS n, min(raw) AS min_prediction, max(raw) AS max_prediction,
    count(*) FILTER (raw < 1) AS n_below, count(*) FILTER (raw > 5) AS n_above,
    {rmse_sql("raw")} AS rmse_unclamped, {rmse_sql("prediction")} AS rmse_clamped
FROM {score_rows_sql("test", "tuned")}"""

PREDICTION_RANGE = f"SELECT min_prediction, max_prediction FROM ({CLAMPING_SUMMARY})"

SCORED_VALIDATION = (
    f"WITH {TUNED_MODEL_CTES} FROM {score_rows_sql('validation', 'tuned')}"
)

FINAL_VALIDATION = f"""
SELECT {rmse_sql("prediction")} AS rmse, count(*) AS n, count(*) - count(prediction) AS n_missing,
    (SELECT count(rating) FROM validation_ratings) - count(*) AS n_uncovered
FROM ({SCORED_VALIDATION})"""

REFIT_COMPARISON = f"""
WITH {TUNED_MODEL_CTES},
pooled AS (FROM train UNION ALL BY NAME FROM all_test),
refit_mean AS (SELECT avg(rating) AS mu, count(*) AS n FROM pooled)
{"".join(_refit_stage_sql(index, key) for index, key in enumerate(PENALTY_GRIDS))}
SELECT 'train' AS fitted_on, (SELECT n FROM tuned_mean) AS n_fit, (SELECT mu FROM tuned_mean) AS mu,
    count(*) AS n_scored, {rmse_sql("prediction")} AS rmse
FROM {score_rows_sql("validation", "tuned")}
UNION ALL
SELECT 'train_and_test', (SELECT n FROM refit_mean), (SELECT mu FROM refit_mean), count(*),
    {rmse_sql("prediction")}
FROM {score_rows_sql("validation", "refit")}"""

YEARLY_BACKTEST = " UNION ALL ".join(map(_backtest_year_sql, range(2017, 2024)))

FIRST_PREDICTIONS = f"""
SELECT row_no, rating, prediction FROM ({SCORED_VALIDATION}) ORDER BY row_no LIMIT 5000"""

RATING_CROSSTAB = f"""
SELECT rating, round(prediction * 2) / 2 AS predicted_stars, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY rating) AS share
FROM ({SCORED_VALIDATION}) GROUP BY rating, predicted_stars"""

ERROR_BY_GENRE = f"""
SELECT genres, count(*) AS n, avg(rating) AS mean_rating, avg(prediction) AS mean_prediction,
    {rmse_sql("prediction")} AS rmse
FROM ({SCORED_VALIDATION}) GROUP BY genres"""

ERROR_BY_SUPPORT = f"""
WITH {TUNED_MODEL_CTES}, {chain("plain", NO_PENALTIES)},
compared AS (
    SELECT t.rating, t.prediction AS tuned, p.prediction AS plain,
        unnest(['movie_id', 'user_id']) AS stage, unnest([t.movie_id_n, t.user_id_n]) AS support
    FROM {score_rows_sql("validation", "tuned")} t JOIN {score_rows_sql("validation", "plain")} p USING (row_no))
SELECT stage, pow(2, floor(log2(support + 0.5)))::BIGINT AS min_support, count(*) AS n,
    {rmse_sql("tuned")} AS rmse_tuned, {rmse_sql("plain")} AS rmse_plain
FROM compared GROUP BY stage, min_support"""
