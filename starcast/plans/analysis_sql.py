"""DuckDB reference queries for the end-to-end jobs."""

from starcast.plans.ingestion_sql import TABLE_SNAPSHOT, TEXT_SNAPSHOT
from starcast.plans.inputs_sql import (
    PENALTY_GRIDS,
    LEADERBOARD,
    chain,
    holdout_split_sql,
    rmse_sql,
    score_rows_sql,
    week_sql,
)


def _validation_split_sql(snapshot_sql: str) -> str:
    return f"""
pool AS MATERIALIZED (
    SELECT *, {week_sql("rated_at")} AS week FROM ({snapshot_sql}) WHERE rating IS NOT NULL),
{holdout_split_sql("pool", "validation", "remainder", "validation")}"""


def _analysis_sql(snapshot_sql: str) -> str:
    return f"""{_validation_split_sql(snapshot_sql)}, {holdout_split_sql("remainder", "test", "train", "test")},
{LEADERBOARD},
final AS (
    SELECT {rmse_sql("prediction")} AS rmse, count(*) AS n, count(*) - count(prediction) AS n_missing
    FROM {score_rows_sql("validation", "tuned")})"""


def _test_fraction_sql(divisor: int) -> str:
    return f"""(
WITH {holdout_split_sql("remainder", "test", "train", "test", divisor)}, {chain("tuned", PENALTY_GRIDS)}
SELECT 1 / {divisor} AS test_fraction, (SELECT count(*) FROM train) AS n_train,
    (SELECT count(*) FROM test) AS n_test,
    (SELECT {rmse_sql("prediction")} FROM {score_rows_sql("test", "tuned")}) AS test_rmse,
    count(*) AS n_validation, {rmse_sql("prediction")} AS validation_rmse
FROM {score_rows_sql("validation", "tuned")})"""


TEXT_ANALYSIS = f"""
WITH {_analysis_sql(TEXT_SNAPSHOT)}
SELECT position, model, 'test' AS holdout, rmse, (SELECT count(*) FROM test) AS n,
    0::BIGINT AS n_missing
FROM board
UNION ALL SELECT 11, 'final', 'validation', * FROM final"""

_PENALTIES = " UNION ALL ".join(
    f"SELECT 'penalty', '{key}', penalty FROM tuned_{key}_best" for key in PENALTY_GRIDS
)

REPORT_FIGURES = f"""
WITH {_analysis_sql(TABLE_SNAPSHOT)}
SELECT 'snapshot' AS section, 'rows' AS item, count(*)::DOUBLE AS figure FROM ratings
UNION ALL SELECT 'snapshot', 'columns', 6
UNION ALL SELECT 'split', 'train', count(*) FROM train
UNION ALL SELECT 'split', 'test', count(*) FROM test
UNION ALL SELECT 'split', 'validation', count(*) FROM validation
UNION ALL SELECT 'model', 'mu', mu FROM tuned_mean
UNION ALL {_PENALTIES}
UNION ALL SELECT 'test_rmse', position::VARCHAR, rmse FROM board
UNION ALL SELECT 'test_range', unnest(['min', 'max']), unnest([min(raw), max(raw)])
FROM {score_rows_sql("test", "tuned")}
UNION ALL SELECT 'validation', unnest(['rmse', 'rows', 'missing']), unnest([rmse, n, n_missing])
FROM final"""

TEST_FRACTIONS = f"WITH {_validation_split_sql(TABLE_SNAPSHOT)} {_test_fraction_sql(10)} UNION ALL {_test_fraction_sql(2)}"
