"""Parquet snapshot of all ratings, parsed once and joined with their titles and genres."""

from pyspark.sql import DataFrame, SparkSession

from starcast.errors import DataCheckError
from starcast.operators.prepare import with_catalogue
from starcast.sources.files import fingerprint
from starcast.sources.scratch import materialize_all, temporary_scratch
from starcast.sources.text import (
    parse_movies,
    read_lines,
    rejected_ratings,
    parse_ratings_with_rejects,
)
from starcast.sources.versions import path_if_current, publish, read_published

SNAPSHOT_TYPES = [
    ("user_id", "bigint"),
    ("movie_id", "bigint"),
    ("rating", "double"),
    ("rated_at", "bigint"),
    ("title", "string"),
    ("genres", "string"),
]


@temporary_scratch()
def ingest(
    spark: SparkSession, ratings_path: str, movies_path: str, output: str
) -> DataFrame:
    """Ingest the ratings and movies text exports into `output`/snapshot and read it back.

    Any previous snapshot is replaced. Malformed rating lines go to `output`/quarantine. Each export
    is read and parsed once.
    """
    source_fingerprint = fingerprint(spark, [ratings_path, movies_path])
    exports = {
        "ratings": parse_ratings_with_rejects(read_lines(spark, ratings_path)),
        "movies": parse_movies(read_lines(spark, movies_path)),
    }
    ratings, movies = materialize_all(exports).values()
    publish(rejected_ratings(ratings.select("line").dropna()), f"{output}/quarantine")
    joined = with_catalogue(ratings.where("line IS NULL").drop("line"), movies)
    return publish(joined, f"{output}/snapshot", tag=source_fingerprint)


def resume_or_ingest(
    spark: SparkSession, ratings_path: str, movies_path: str, output: str
) -> DataFrame:
    """Reuse a complete snapshot if its source files are unchanged, otherwise run `ingest`."""
    folder = f"{output}/snapshot"
    if path_if_current(spark, folder, fingerprint(spark, [ratings_path, movies_path])):
        return load_snapshot(spark, folder)
    return ingest(spark, ratings_path, movies_path, output)


def save_snapshot(rows: DataFrame, folder: str) -> DataFrame:
    """Publish joined ratings as the snapshot in `folder` and read it back."""
    return publish(_validate_schema(rows), folder)


def load_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot in `folder`, raising `DataCheckError` on a schema mismatch."""
    return _validate_schema(read_published(spark, folder))


def _validate_schema(rows: DataFrame) -> DataFrame:
    if rows.dtypes != SNAPSHOT_TYPES:
        raise DataCheckError(
            f"A snapshot has the columns {SNAPSHOT_TYPES}, not {rows.dtypes}"
        )
    return rows
