"""Reference DuckDB SQL for the ingestion jobs."""


def _split_field_sql(position: int, n_fields: int) -> str:
    """Build SQL to extract one of a line's `n_fields` fields. The last keeps the remainder."""
    end = "" if position == n_fields else position
    return f"coalesce(array_to_string(string_split(line, '::')[{position}:{end}], '::'), '')"


def _parse_integer_sql(expr: str, pattern: str = "[0-9]{1,18}") -> str:
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}')
        THEN try_cast({expr} AS BIGINT) END"""


# Compare fractional digits as strings, since no numeric type has arbitrary precision.
_PARSE_RATING_EXPR = """CASE WHEN regexp_full_match(trim(rating, ' '), '[0-9]+([.][0-9]+)?')
    AND rtrim(split_part(trim(rating, ' '), '.', 2), '0') IN ('', '5')
    AND try_cast(rating AS DOUBLE) BETWEEN 0.5 AND 5 THEN try_cast(rating AS DOUBLE) END"""

RAW_LINES = "SELECT line FROM rating_lines"

TAB_DELIMITED_LINES = (
    "SELECT line_no, replace(line, '::', chr(9)) AS line FROM rating_lines"
)

MOVIE_FIELDS = f"""
SELECT line_no, {_split_field_sql(1, 3)} AS id_text, {_split_field_sql(2, 3)} AS title, {_split_field_sql(3, 3)} AS genres
FROM movie_lines"""

NAMED_FIELDS = f"""
SELECT line_no, {_split_field_sql(1, 4)} AS user_id, {_split_field_sql(2, 4)} AS movie_id, {_split_field_sql(3, 4)} AS rating,
    {_split_field_sql(4, 4)} AS rated_at
FROM rating_lines"""

TYPED_FIELDS = f"""
SELECT line_no, {_parse_integer_sql("user_id")} AS user_id, {_parse_integer_sql("movie_id")} AS movie_id,
    {_PARSE_RATING_EXPR} AS rating, {_parse_integer_sql("rated_at", "-?[0-9]{1,12}")} AS rated_at
FROM ({NAMED_FIELDS})"""

PARSED_RATINGS = (
    f"SELECT * EXCLUDE (line_no) FROM ({TYPED_FIELDS}) WHERE COLUMNS(*) IS NOT NULL"
)

PARSED_MOVIES = f"SELECT {_parse_integer_sql('id_text')} AS movie_id, title, genres FROM ({MOVIE_FIELDS})"

REJECTED_LINES = f"""
SELECT line_no, line, len(string_split(line, '::'))::INT AS n_fields,
    CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN n_fields <> 4 THEN 'field_count'
        WHEN user_id IS NULL THEN 'user_id' WHEN movie_id IS NULL THEN 'movie_id'
        WHEN rating IS NULL THEN 'rating' WHEN rated_at IS NULL THEN 'rated_at' END AS reason
FROM rating_lines JOIN ({TYPED_FIELDS}) USING (line_no)
WHERE reason IS NOT NULL"""

TEXT_SNAPSHOT = f"""
SELECT r.*, title, genres FROM ({PARSED_RATINGS}) r LEFT JOIN ({PARSED_MOVIES}) USING (movie_id)"""

TABLE_SNAPSHOT = (
    "SELECT r.*, title, genres FROM ratings r LEFT JOIN movies USING (movie_id)"
)

SNAPSHOT_SHAPE = (
    "SELECT 'snapshot' AS table_name, count(*) AS n_rows, 6 AS n_columns FROM ratings"
)
