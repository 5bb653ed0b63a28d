"""Jobs that ingest the text exports and save and load the snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.functions import text as fields
from starcast.operators.profile import get_table_shapes
from starcast.plans.inputs import RatingData
from starcast.sources import text
from starcast.sources.scratch import output_folder
from starcast.sources.snapshot import ingest, load_snapshot, save_snapshot
from starcast.sources.tables import RATING_COLUMNS, read_table
from starcast.sources.versions import publish


def read_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the ratings text export as raw lines, including malformed and blank ones."""
    return _export_and_read_lines(spark, data_dir, "rating_lines", output)


def read_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the well-formed lines of the ratings text export into four typed columns."""
    return text.parse_ratings(
        _export_and_read_lines(spark, data_dir, "rating_lines", output)
    )


def read_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse every line of the catalogue text export into movie ID, title and genres."""
    return text.parse_movies(
        _export_and_read_lines(spark, data_dir, "movie_lines", output)
    )


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each invalid rating line with its line number and rejection reason."""
    rejected = text.rejected_ratings(read_table(spark, data_dir, "rating_lines"))
    return publish(rejected, f"{output_folder(spark, output)}/quarantine")


def replace_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the rating lines tab-delimited, for tools that need a single-character delimiter."""
    tab_delimited = fields.replace_separator(col("line"), "\t")
    return read_table(spark, data_dir, "rating_lines").withColumn("line", tab_delimited)


def split_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each catalogue line into three string fields, to inspect IDs that fail to parse."""
    raw_fields = fields.split_fixed(col("line"), 3)
    lines = read_table(spark, data_dir, "movie_lines")
    return lines.select("line_no", *raw_fields).toDF(
        "line_no", "id_text", "title", "genres"
    )


def name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each rating line into four named string columns."""
    raw_fields = fields.split_fixed(col("line"), len(RATING_COLUMNS))
    lines = read_table(spark, data_dir, "rating_lines")
    return lines.select("line_no", *raw_fields).toDF("line_no", *RATING_COLUMNS)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each rating field independently, so that only invalid fields become null."""
    typed_fields = [field.parse(col(field.name)) for field in text.RATING_FIELDS]
    return name_columns(spark, data_dir).select("line_no", *typed_fields)


def ingest_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and join both text exports, save the result as a snapshot and read it back."""
    data, output = RatingData(spark, data_dir), output_folder(spark, output)
    ratings_path, movies_path = (
        data.text_export(name, output) for name in ("rating_lines", "movie_lines")
    )
    return ingest(spark, ratings_path, movies_path, output)


def write_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the enriched ratings as a snapshot and return its row and column counts."""
    snapshot_dir = f"{output_folder(spark, output)}/snapshot"
    return get_table_shapes(
        {
            "snapshot": save_snapshot(
                RatingData(spark, data_dir).enriched(), snapshot_dir
            )
        }
    )


def read_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the enriched ratings snapshot, then reload it from storage and validate its schema."""
    snapshot_dir = f"{output_folder(spark, output)}/snapshot"
    save_snapshot(RatingData(spark, data_dir).enriched(), snapshot_dir)
    return load_snapshot(spark, snapshot_dir)


def _export_and_read_lines(
    spark: SparkSession, data_dir: str, name: str, output: str | None
) -> DataFrame:
    path = RatingData(spark, data_dir).text_export(name, output_folder(spark, output))
    return text.read_lines(spark, path)
