"""DuckDB reference queries for the split jobs, except those whose sampled rows are unspecified."""

from starcast.plans.exploration_sql import ANALYSIS_TABLE
from starcast.plans.inputs_sql import quartile_breaks_sql, holdout_split_sql

RATING_STRATA = f"""
WITH cut AS (SELECT {quartile_breaks_sql("ratings")} AS b),
numbered AS (
    SELECT b, unnest(range(1, greatest(len(b), 2)))::INT AS stratum FROM cut WHERE len(b) > 0),
strata AS (
    SELECT stratum, b[stratum] AS lower_break, coalesce(b[stratum + 1], b[1]) AS upper_break
    FROM numbered),
counted AS (
    SELECT *, (SELECT count(*) FROM ratings
        WHERE rating <= upper_break AND (rating > lower_break OR stratum = 1)) AS n
    FROM strata)
SELECT *, ceil(n / 10)::BIGINT AS quota FROM counted"""

THREE_WAY_SPLIT = f"""
WITH pool AS (FROM ({ANALYSIS_TABLE}) WHERE rating IS NOT NULL),
{holdout_split_sql("pool", "validation", "remainder", "validation")},
{holdout_split_sql("remainder", "test", "train", "test")}
SELECT *, 'train' AS set_name FROM train
UNION ALL SELECT *, 'test' FROM test
UNION ALL SELECT *, 'validation' FROM validation"""

SPLIT_BY_INDEX = """
SELECT *, CASE WHEN line_no IN (FROM holdout_index) THEN 'holdout' ELSE 'rest' END AS set_name
FROM rating_lines"""
