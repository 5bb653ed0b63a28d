"""DuckDB reference queries for the coverage jobs."""

from starcast.plans.inputs_sql import (
    INPUT_SPLIT_CTES,
    PENALTY_GRIDS,
    all_keys_exist_sql,
    key_exists_sql,
)

_KEYS = list(PENALTY_GRIDS)
_RATING_COLUMNS = "user_id, movie_id, rating, rated_at"

COVERED_ROWS = f"WITH {INPUT_SPLIT_CTES} FROM test"

UNCOVERED_ROWS = f"""
WITH {INPUT_SPLIT_CTES}
SELECT row_no, {_RATING_COLUMNS},
    NOT {key_exists_sql("movie_id")} AS new_movie, NOT {key_exists_sql("user_id")} AS new_user,
    NOT {key_exists_sql("week")} AS new_week, NOT {key_exists_sql("genres")} AS new_genres
FROM all_test r WHERE row_no NOT IN (SELECT row_no FROM test)"""

POOLED_RATINGS = f"""
SELECT {_RATING_COLUMNS}, 'train' AS origin FROM ratings
UNION ALL SELECT {_RATING_COLUMNS}, 'test' FROM test_ratings"""

AUGMENTED_TRAINING = f"""
WITH {INPUT_SPLIT_CTES}
SELECT {_RATING_COLUMNS}, 'train' AS origin FROM train
UNION ALL SELECT {_RATING_COLUMNS}, 'test' FROM all_test ANTI JOIN test USING (row_no)
UNION ALL SELECT {_RATING_COLUMNS}, 'validation' FROM all_validation ANTI JOIN validation USING (row_no)"""

COVERAGE_FUNNEL = f"WITH {INPUT_SPLIT_CTES}" + " UNION ALL".join(
    f"""
SELECT '{holdout}' AS holdout, {index + 1} AS position, '{key}' AS stage, count(*) AS n_before,
    count(*) FILTER (NOT passed) AS n_dropped, count(*) FILTER (passed) AS n_after
FROM (SELECT {key_exists_sql(key)} AS passed FROM all_{holdout} r WHERE {all_keys_exist_sql(keys=_KEYS[:index])})"""
    for holdout in ("test", "validation")
    for index, key in enumerate(_KEYS)
)

COMPLETENESS_COUNTS = f"WITH {INPUT_SPLIT_CTES}" + " UNION ALL".join(
    f"""
SELECT {n} AS n_effects, present, count(*) AS n
FROM (SELECT {all_keys_exist_sql(keys=_KEYS[:n])} AS present FROM requests r) GROUP BY present"""
    for n in (1, 2, 3, 4)
)
