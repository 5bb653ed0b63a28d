"""Shared CTEs and SQL builders for the reference DuckDB queries.

These implement the definitions directly, without optimisation: a split ranks every row in a
stratum, and every candidate penalty is fitted and evaluated on row-level data.
"""

from collections.abc import Mapping, Sequence

# Candidate penalties per stage. Deliberately duplicated so that tests verify the jobs' grids.
PENALTY_GRIDS = {
    "movie_id": [0, 0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5],
    "user_id": [0, 1, 2, 3, 4, 5, 6, 7],
    "week": [0, 3, 6, 7, 8, 9, 10, 15, 20],
    "genres": [0, 1, 2, 3, 4, 5],
}
NO_PENALTIES = {key: [0] for key in PENALTY_GRIDS}


def week_sql(epoch_seconds: str) -> str:
    """Build SQL that rounds to the nearest Sunday by adding half a week and truncating."""
    day = f"(DATE '1970-01-01' + floor(({epoch_seconds} + 302400) / 86400)::INT)"
    return f"(({day} - dayofweek({day})::INT) - DATE '1970-01-01') * 86400"


def clamp_sql(expr: str) -> str:
    """Build SQL that clamps `expr` to [1, 5]."""
    return f"CASE WHEN {expr} < 1 THEN 1 WHEN {expr} > 5 THEN 5 ELSE {expr} END"


def snap_to_zero_sql(expr: str, tolerance: str = "1e-9") -> str:
    """Build SQL that replaces `expr` with 0 when its absolute value is below `tolerance`."""
    return f"CASE WHEN abs({expr}) < {tolerance} THEN 0 ELSE {expr} END"


def rmse_sql(prediction: str, target: str = "rating") -> str:
    """Build SQL for the root mean squared error of `prediction` against `target`."""
    return f"sqrt(avg(pow({target} - ({prediction}), 2)))"


def key_exists_sql(key: str, table: str = "train") -> str:
    """Build a null-safe predicate checking that the `key` value of row `r` exists in `table`."""
    return f"EXISTS (FROM {table} t WHERE t.{key} IS NOT DISTINCT FROM r.{key})"


def all_keys_exist_sql(
    table: str = "train", keys: Sequence[str] = tuple(PENALTY_GRIDS)
) -> str:
    """Build a predicate checking that each key value of row `r` exists in `table`."""
    return (
        "("
        + " AND ".join(["true", *(key_exists_sql(key, table) for key in keys)])
        + ")"
    )


def keyed(
    table: str, time_column: str = "rated_at", predicate: str = "rating IS NOT NULL"
) -> str:
    """Build a query that filters `table` by `predicate` and adds `genres` and `week`."""
    return f"""SELECT r.*, m.genres, {week_sql(time_column)} AS week
        FROM {table} r LEFT JOIN movies m USING (movie_id) WHERE {predicate}"""


def score_rows_sql(
    table: str,
    model: str,
    keys: Sequence[str] = tuple(PENALTY_GRIDS),
    unseen: str = "NULL",
) -> str:
    """Build a subquery that adds each key's effect and support, plus `raw` and `prediction`."""
    effect_columns = "".join(
        f", e_{k}.effect AS {k}_effect, e_{k}.n AS {k}_n" for k in keys
    )
    raw_prediction = f"(SELECT mu FROM {model}_mean)" + "".join(
        f" + coalesce(e_{k}.effect, {unseen})" for k in keys
    )
    joins = " ".join(
        f"LEFT JOIN {model}_{k} e_{k} ON e_{k}.{k} IS NOT DISTINCT FROM r.{k}"
        for k in keys
    )
    return f"""(SELECT *, {clamp_sql("raw")} AS prediction
        FROM (SELECT r.*{effect_columns}, {raw_prediction} AS raw FROM {table} r {joins}))"""


def chain(
    model: str,
    grids: Mapping[str, Sequence[float]],
    train: str = "train",
    test: str | None = "test",
    target: str = "rating",
) -> str:
    """Build model-fitting CTEs: `<model>_mean` and each `<model>_<key>` with `_curve` and `_best`."""
    ctes = [f"{model}_mean AS (SELECT avg({target}) AS mu, count(*) AS n FROM {train})"]
    for index, (key, grid) in enumerate(grids.items()):
        prior_keys = list(grids)[:index]
        stage = f"{model}_{key}"
        test_rmse = f"""(SELECT {rmse_sql("raw + effect", target)}
            FROM {score_rows_sql(test, model, prior_keys)} r JOIN {stage}_fits f
            ON f.{key} IS NOT DISTINCT FROM r.{key} WHERE f.penalty = g.penalty)"""
        ctes.append(
            f"""
{stage}_grid AS (
    SELECT unnest({list(grid)})::DOUBLE AS penalty,
        unnest(range(1, {len(grid) + 1}))::INT AS position),
{stage}_fits AS MATERIALIZED (
    SELECT {key}, sum({target} - raw) / (count(*) + penalty) AS effect, count(*) AS n, penalty
    FROM (SELECT *, unnest({list(grid)})::DOUBLE AS penalty FROM {score_rows_sql(train, model, prior_keys)})
    GROUP BY {key}, penalty),
{stage}_curve AS MATERIALIZED (
    SELECT position, penalty, {test_rmse if test else "NULL::DOUBLE"} AS rmse FROM {stage}_grid g),
{stage}_best AS (FROM {stage}_curve ORDER BY round(rmse, 12) NULLS LAST, position LIMIT 1),
{stage} AS MATERIALIZED (FROM {stage}_fits WHERE penalty = (SELECT penalty FROM {stage}_best))"""
        )
    return ",".join(ctes)


def model_effects_sql(
    model: str, keys: Sequence[str] = tuple(PENALTY_GRIDS), tolerance: str = "1e-9"
) -> str:
    """Build a query that unions a model's global mean and per-stage effects into one table."""
    stage_unions = "".join(
        f""" UNION ALL SELECT '{key}', {key}::VARCHAR, {snap_to_zero_sql("effect", tolerance)}, n, penalty
        FROM {model}_{key}"""
        for key in keys
    )
    return f"""SELECT 'mu' AS stage, NULL::VARCHAR AS key_value, mu AS effect, n,
        NULL::DOUBLE AS penalty FROM {model}_mean{stage_unions}"""


def quartile_breaks_sql(table: str) -> str:
    """Build a subquery for the sorted, distinct rating quartiles, including the min and max."""
    quantiles = "quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])"
    return f"(SELECT list_sort(list_distinct({quantiles})) FROM {table})"


def holdout_split_sql(
    source: str, holdout: str, remainder: str, salt: str, divisor: int = 10
) -> str:
    """Build the CTEs for a stratified split of `source` into `holdout` and `remainder`."""
    row_hash = f"md5(concat_ws(':', 1, '{salt}', user_id, movie_id, rated_at, (2 * rating)::BIGINT))"
    return f"""
{holdout}_strata AS (
    SELECT * EXCLUDE (breaks), greatest(1, len([b FOR b IN breaks IF b < rating])) AS stratum
    FROM (SELECT *, {quartile_breaks_sql(source)} AS breaks FROM {source})),
{holdout}_draw AS MATERIALIZED (
    SELECT * EXCLUDE (stratum),
        row_number() OVER (PARTITION BY stratum ORDER BY {row_hash}, genres NULLS FIRST)
            <= ceil(count(*) OVER (PARTITION BY stratum) / {divisor}) AS drawn
    FROM {holdout}_strata),
{holdout}_fates AS MATERIALIZED (
    SELECT *, drawn AND {all_keys_exist_sql(f"(FROM {holdout}_draw WHERE NOT drawn)")} AS held_out
    FROM {holdout}_draw r),
{holdout} AS (SELECT * EXCLUDE (drawn, held_out) FROM {holdout}_fates WHERE held_out),
{remainder} AS (SELECT * EXCLUDE (drawn, held_out) FROM {holdout}_fates WHERE NOT held_out)"""


TRAIN_CTE = f"train AS MATERIALIZED ({keyed('ratings')})"

INPUT_SPLIT_CTES = f"""{TRAIN_CTE},
all_test AS ({keyed("test_ratings")}),
test AS MATERIALIZED (FROM all_test r WHERE {all_keys_exist_sql()}),
all_validation AS ({keyed("validation_ratings")}),
validation AS (FROM all_validation r WHERE {all_keys_exist_sql()}),
requests AS ({keyed("score_requests", "asked_for", "true")})"""

TUNED_MODEL_CTES = f"{INPUT_SPLIT_CTES}, {chain('tuned', PENALTY_GRIDS)}"

SIMPLE_MODEL_KEYS = ("movie_id", "user_id")
SIMPLE_MODEL_CTES = f"{INPUT_SPLIT_CTES}, {chain('simple', {key: [3] for key in SIMPLE_MODEL_KEYS}, test=None)}"

DEDUPLICATED_EVENTS_CTE = (
    "events_once AS (SELECT DISTINCT * FROM rating_feed WHERE rating IS NOT NULL)"
)

_STAGE_ERRORS = " UNION ALL ".join(
    f"SELECT {position}, (SELECT rmse FROM plain_{key}_best), (SELECT rmse FROM tuned_{key}_best)"
    for position, key in enumerate(PENALTY_GRIDS, 2)
)

# Requires the `train` and `test` tables to be defined.
LEADERBOARD = f"""{chain("plain", NO_PENALTIES)}, {chain("tuned", PENALTY_GRIDS)},
labels(position, model) AS (VALUES
    (2, 'lm movie effect'), (3, 'lm movie + user effect'), (4, 'lm movie + user + time effect'),
    (5, 'lm movie + user + time + genre effect')),
stage_errors(position, plain, tuned) AS ({_STAGE_ERRORS}),
board AS (
    SELECT 1 AS position, 'guessing' AS model, {rmse_sql("raw")} AS rmse
    FROM {score_rows_sql("test", "plain", [])}
    UNION ALL SELECT position, model, plain FROM labels JOIN stage_errors USING (position)
    UNION ALL SELECT position + 4, model || ' (with regularization)', tuned
    FROM labels JOIN stage_errors USING (position)
    UNION ALL SELECT 10, 'lm 4 regularized effects + limit cut', {rmse_sql("prediction")}
    FROM {score_rows_sql("test", "tuned")})"""
