"""DuckDB reference queries for the incremental update jobs, written as full recomputations."""

from starcast.plans.inputs_sql import (
    DEDUPLICATED_EVENTS_CTE,
    PENALTY_GRIDS,
    TUNED_MODEL_CTES,
    chain,
    all_keys_exist_sql,
    rmse_sql,
    keyed,
    score_rows_sql,
    snap_to_zero_sql,
)

MERGED_RATINGS = """
SELECT user_id, movie_id, rating, rated_at, origin
FROM (SELECT *, 'stored' AS origin FROM ratings
    UNION ALL BY NAME SELECT *, 'feed' AS origin FROM rating_feed)
WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, origin = 'feed' DESC, event_id DESC, rating DESC) = 1"""

REFRESHED_MOVIE_EFFECTS = f"""
WITH {DEDUPLICATED_EVENTS_CTE},
observations AS (
    SELECT *, avg(rating) OVER () AS mu
    FROM (FROM ratings UNION ALL BY NAME FROM events_once) WHERE rating IS NOT NULL)
SELECT movie_id, count(*) AS n, count(event_id) AS n_new,
    {snap_to_zero_sql("sum(rating - mu) / (count(*) + 3)")} AS effect, mu
FROM observations GROUP BY movie_id, mu"""


def _candidate_metrics_query(label: str, model: str, train_table: str) -> str:
    scored_test, scored_validation = (
        score_rows_sql(table, model, unseen="0")
        for table in ("all_test", "all_validation")
    )
    return f"""
    SELECT '{label}' AS model, n AS n_train, mu, (SELECT count(*) FROM all_test) AS n_test,
        (SELECT count(*) FROM all_test r WHERE NOT {all_keys_exist_sql(train_table)}) AS n_uncovered,
        (SELECT {rmse_sql("prediction")} FROM {scored_test}) AS test_rmse,
        (SELECT {rmse_sql("prediction")} FROM {scored_validation}) AS final
    FROM {model}_mean"""


PROMOTION_COMPARISON = f"""
WITH {TUNED_MODEL_CTES},
merged AS MATERIALIZED ({keyed(f"({MERGED_RATINGS})")}),
merged_test AS MATERIALIZED (FROM all_test r WHERE {all_keys_exist_sql("merged")}),
{chain("retrained", PENALTY_GRIDS, "merged", "merged_test")},
contest AS MATERIALIZED ({_candidate_metrics_query("incumbent", "tuned", "train")}
    UNION ALL {_candidate_metrics_query("candidate", "retrained", "merged")})
SELECT * EXCLUDE (final), CASE WHEN live THEN final END AS validation_rmse
FROM (SELECT *, row_number() OVER (ORDER BY round(test_rmse, 12) NULLS LAST, model DESC) = 1 AS live
    FROM contest)"""
