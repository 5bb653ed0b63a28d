"""DuckDB reference queries for the tuning jobs."""

from itertools import permutations

from starcast.plans.inputs_sql import (
    INPUT_SPLIT_CTES,
    PENALTY_GRIDS,
    TRAIN_CTE,
    TUNED_MODEL_CTES,
    chain,
    rmse_sql,
    model_effects_sql,
    score_rows_sql,
    snap_to_zero_sql,
)


def _tuned_effects(key: str) -> str:
    return f"""
WITH {TUNED_MODEL_CTES}
SELECT {key}, {snap_to_zero_sql("effect")} AS effect, n, penalty, rmse AS test_rmse
FROM tuned_{key} JOIN tuned_{key}_best USING (penalty)"""


def _ablation_query(omitted: str) -> str:
    grids = {key: grid for key, grid in PENALTY_GRIDS.items() if key != omitted}
    return f"""(
WITH {chain("reduced", grids)}
SELECT '{omitted}' AS omitted, rmse, (SELECT count(*) FROM test) AS n_test
FROM reduced_{list(grids)[-1]}_best)"""


def _effect_order_query(keys: tuple[str, ...]) -> str:
    relation = "centred"
    for key in keys:
        effect = f"avg(r) FILTER (fits) OVER (PARTITION BY {key})"
        relation = f"(SELECT * REPLACE (r - {effect} AS r) FROM {relation})"
    return f"""
SELECT '{",".join(keys)}' AS key_order, sqrt(avg(r * r) FILTER (fits)) AS train_rmse,
    sqrt(avg(r * r) FILTER (NOT fits)) AS test_rmse
FROM {relation}"""


TUNED_MOVIE_EFFECTS = _tuned_effects("movie_id")

TUNED_USER_EFFECTS = _tuned_effects("user_id")

TUNED_WEEK_EFFECTS = _tuned_effects("week")

TUNED_GENRE_EFFECTS = _tuned_effects("genres")

TUNED_MODEL = f"WITH {TUNED_MODEL_CTES} {model_effects_sql('tuned')}"

SHRINKAGE_BY_PENALTY = f"WITH {TRAIN_CTE}" + " UNION ALL".join(f"""
SELECT '{key}' AS stage, list_position({grid}::DOUBLE[], penalty) AS position, penalty,
    avg(n / (n + penalty)) AS kept_per_value, sum(n * n / (n + penalty)) / sum(n) AS kept_per_row
FROM (SELECT count(*) AS n, unnest({grid})::DOUBLE AS penalty FROM train GROUP BY {key})
GROUP BY penalty""" for key, grid in PENALTY_GRIDS.items())

PENALTY_CURVES = f"WITH {TUNED_MODEL_CTES}" + " UNION ALL".join(f"""
SELECT '{key}' AS stage, *, position = (SELECT position FROM tuned_{key}_best) AS chosen
FROM tuned_{key}_curve""" for key in PENALTY_GRIDS)

BEST_PENALTIES = f"WITH {TUNED_MODEL_CTES}" + " UNION ALL".join(
    f"""
SELECT {position} AS position, '{key}' AS stage, penalty, rmse,
    (SELECT rmse FROM tuned_{key}_curve WHERE penalty = 0) AS rmse_at_zero,
    penalty = {grid[-1]} AS at_grid_end
FROM tuned_{key}_best"""
    for position, (key, grid) in enumerate(PENALTY_GRIDS.items(), 6)
)

_PENALTY_PAIRS = " UNION ALL ".join(
    f"""(
WITH {chain("pair", {"movie_id": [penalty], "user_id": PENALTY_GRIDS["user_id"]})}
SELECT {penalty}::DOUBLE AS movie_penalty, penalty AS user_penalty, rmse FROM pair_user_id_curve)"""
    for penalty in PENALTY_GRIDS["movie_id"]
)

JOINT_PENALTY_GRID = f"""
WITH {INPUT_SPLIT_CTES}
SELECT *, row_number() OVER (ORDER BY round(rmse, 12), movie_penalty, user_penalty) = 1 AS best
FROM ({_PENALTY_PAIRS})"""

CROSS_VALIDATED_PENALTIES = f"""
WITH folded AS (
    SELECT movie_id, rating, ((user_id::HUGEINT + movie_id) % 5 + 5) % 5 AS fold,
        unnest({PENALTY_GRIDS["movie_id"]})::DOUBLE AS penalty
    FROM ratings WHERE rating IS NOT NULL),
others AS (
    SELECT movie_id, rating, penalty, held AS fold,
        avg(rating) OVER (PARTITION BY held, penalty) AS mu
    FROM (SELECT *, unnest(range(5)) AS held FROM folded) f WHERE held <> f.fold),
means AS (SELECT fold, any_value(mu) AS mu FROM others GROUP BY fold),
effects AS (
    SELECT fold, penalty, movie_id, sum(rating - mu) / (count(*) + penalty) AS effect
    FROM others GROUP BY fold, penalty, movie_id),
errors AS (
    SELECT penalty, {rmse_sql("mu + coalesce(effect, 0)")} AS rmse
    FROM folded LEFT JOIN means USING (fold) LEFT JOIN effects USING (fold, penalty, movie_id)
    GROUP BY fold, penalty)
SELECT penalty, avg(rmse) AS mean_rmse, min(rmse) AS min_rmse, max(rmse) AS max_rmse,
    row_number() OVER (ORDER BY round(avg(rmse), 12), penalty) = 1 AS chosen
FROM errors GROUP BY penalty"""

EFFECT_ABLATION = f"WITH {INPUT_SPLIT_CTES} " + " UNION ALL ".join(
    map(_ablation_query, ["none", *PENALTY_GRIDS])
)

EFFECT_ORDERS = f"""
WITH {INPUT_SPLIT_CTES},
centred AS MATERIALIZED (
    SELECT *, rating - (SELECT avg(rating) FROM train) AS r
    FROM (SELECT *, true AS fits FROM train UNION ALL BY NAME SELECT *, false AS fits FROM test))
""" + " UNION ALL".join(map(_effect_order_query, permutations(PENALTY_GRIDS)))


def _tuning_run(run_name: str, grids: dict, lower_bound: float) -> str:
    best_penalties_sql = " UNION ALL ".join(
        f"""SELECT '{key}' AS stage, penalty, position = {len(grid)} AS at_grid_end,
        rmse AS test_rmse FROM run_{key}_best""" for key, grid in grids.items()
    )
    return f"""(
WITH {INPUT_SPLIT_CTES}, {chain("run", grids)}
SELECT '{run_name}' AS run_name, * FROM ({best_penalties_sql}), (
    SELECT count(*) AS n, count(*) FILTER (raw NOT BETWEEN {lower_bound} AND 5) AS n_clamped,
        {rmse_sql(f"least(greatest(raw, {lower_bound}), 5)")} AS validation_rmse
    FROM {score_rows_sql("validation", "run")}))"""


_WIDE_GRIDS = {
    key: [step * i for i in range(int(max_penalty / step) + 1)]
    for key, max_penalty, step in zip(
        PENALTY_GRIDS, (5, 15, 60, 20), (0.5, 0.5, 1, 0.5)
    )
}

RUNS_BY_SETTINGS = f"""
{_tuning_run("default", PENALTY_GRIDS, 1)} UNION ALL {_tuning_run("wide", _WIDE_GRIDS, 0.5)}"""
