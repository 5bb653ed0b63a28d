"""Schemas and readers for the rating service's Parquet tables, and helpers for small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "test_ratings": f"row_no BIGINT, {RATING_SCHEMA}",
    "validation_ratings": f"row_no BIGINT, {RATING_SCHEMA}",
    "rating_feed": f"event_id BIGINT, {RATING_SCHEMA}, received_at TIMESTAMP",
    "score_requests": "request_id BIGINT, user_id BIGINT, movie_id BIGINT, asked_for BIGINT",
    "rating_lines": "line_no BIGINT, line STRING",
    "movie_lines": "line_no BIGINT, line STRING",
    "holdout_index": "line_no BIGINT",
}


def quoted(column: str) -> str:
    """Quote a column name with backticks so Spark treats it literally, even if it contains dots."""
    return "`" + column.replace("`", "``") + "`"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the named table's declared schema, or infer one if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from rows on the driver.

    Converting through Arrow embeds the rows in the query plan and avoids starting a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame to the given session so it is planned with that session's config."""
    if df.sparkSession is spark:
        return df
    return create_small_table(spark, [], df.schema).limit(0).union(df)
