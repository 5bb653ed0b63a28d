"""Reference DuckDB SQL for the exploration jobs."""

from starcast.plans.inputs_sql import week_sql

ENRICHED_RATINGS = (
    "SELECT r.*, title, genres FROM ratings r LEFT JOIN movies USING (movie_id)"
)

ANALYSIS_TABLE = f"SELECT *, {week_sql('rated_at')} AS week FROM ({ENRICHED_RATINGS})"

RATING_COLUMN = "SELECT rating FROM ratings"

RATING_TIMES = "SELECT *, to_timestamp(rated_at) AS rated_time FROM ratings"

RATING_WEEKS = f"""
SELECT *, strftime(make_timestamp(rated_at * 1000000), '%Y-%m-%d %H:%M:%S') AS rated_utc,
    {week_sql("rated_at")} AS week
FROM ratings"""

KEY_CODES = """
SELECT *, dense_rank() OVER (ORDER BY user_id) AS user_code,
    dense_rank() OVER (ORDER BY movie_id) AS movie_code
FROM ratings"""

CATALOGUE_GAPS = """
SELECT movie_id, 'unlisted' AS gap, NULL::VARCHAR AS title, count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users
FROM ratings ANTI JOIN movies USING (movie_id) GROUP BY movie_id
UNION ALL
SELECT movie_id, 'unrated', title, 0, 0 FROM movies ANTI JOIN ratings USING (movie_id)"""

TABLE_SHAPES = """
SELECT 'movies' AS table_name, count(*) AS n_rows, 3 AS n_columns FROM movies
UNION ALL SELECT 'ratings', count(*), 4 FROM ratings
UNION ALL SELECT 'test_ratings', count(*), 5 FROM test_ratings
UNION ALL SELECT 'validation_ratings', count(*), 5 FROM validation_ratings"""

_COLUMN_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_at": "bigint",
    "title": "string",
    "genres": "string",
    "week": "bigint",
}

COLUMN_PROFILE = f"WITH profiled AS ({ANALYSIS_TABLE})" + " UNION ALL".join(f"""
SELECT {position} AS position, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
    count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct
FROM profiled""" for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), 1))

FIRST_ROWS = f"""
SELECT row_number() OVER (ORDER BY user_id, movie_id, rated_at NULLS LAST, rating NULLS LAST)::INT
    AS position, *
FROM ({ENRICHED_RATINGS}) QUALIFY position <= 6"""

RATING_DISTRIBUTIONS = """
WITH stars AS (
    FROM (SELECT 'train' AS set_name, rating FROM ratings
        UNION ALL SELECT 'test', rating FROM test_ratings
        UNION ALL SELECT 'validation', rating FROM validation_ratings)
    WHERE rating IS NOT NULL),
cells AS (SELECT DISTINCT unnest(['train', 'test', 'validation']) AS set_name, rating FROM stars),
counted AS (
    SELECT *,
        (SELECT count(*) FROM stars s WHERE s.set_name = c.set_name AND s.rating = c.rating) AS n,
        (SELECT count(*) FROM stars s WHERE s.set_name = c.set_name) AS n_set
    FROM cells c)
SELECT *, n / nullif(n_set, 0) AS share FROM counted"""
