"""Stateless streaming jobs that ingest rating files and score requests as they arrive.

Each micro-batch uses the regular lookup joins, so a table too large to broadcast is either filtered
to the batch's join keys or joined with the batch's hot keys salted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.models.effects import EffectModel
from starcast.operators.prepare import with_catalogue, with_week
from starcast.sources.tables import SCHEMAS
from starcast.sources.text import LINE_SCHEMA, parse_ratings, rejected_ratings
from starcast.streaming.files import FileSource
from starcast.streaming.running_table import AppendOnlyTable

_SCHEMAS = {
    "snapshot": f"{SCHEMAS['ratings']}, title STRING, genres STRING, week BIGINT",
    "quarantine": f"{LINE_SCHEMA}, n_fields INT, reason STRING",
    "predictions": "request_id BIGINT, user_id BIGINT, movie_id BIGINT, prediction DOUBLE",
}


def start_ingest(
    source: FileSource, catalogue: DataFrame, output: str
) -> StreamingQuery:
    """Append incoming ratings, enriched with title, genres and week, to `output`/snapshot.

    Malformed lines are written to `output`/quarantine.
    """

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        _table(output, "quarantine").append(rejected_ratings(lines), batch_id)
        ratings = with_week(with_catalogue(parse_ratings(lines), catalogue))
        _table(output, "snapshot").append(ratings, batch_id)

    stream = source.read(catalogue.sparkSession, LINE_SCHEMA, "text")
    return source.for_each_batch(stream, ingest_batch, f"{output}/checkpoints/snapshot")


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read the ratings that `start_ingest` has committed so far."""
    return _table(output, "snapshot").read(spark)


def read_quarantined(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines that `start_ingest` has quarantined so far, with their rejection reasons."""
    return _table(output, "quarantine").read(spark)


def start_scoring(
    source: FileSource, model: EffectModel, genres: DataFrame, output: str
) -> StreamingQuery:
    """Append a prediction for each arriving request to `output`/predictions; null if uncovered."""

    def score_batch(requests: DataFrame, batch_id: int) -> None:
        enriched_df = with_catalogue(
            with_week(requests, "asked_for"), genres, reuse=True
        )
        predictions = model.predict(enriched_df).select(
            "request_id", "user_id", "movie_id", "prediction"
        )
        _table(output, "predictions").append(predictions, batch_id)

    stream = source.read(genres.sparkSession, SCHEMAS["score_requests"])
    return source.for_each_batch(
        stream, score_batch, f"{output}/checkpoints/predictions"
    )


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions that `start_scoring` has committed so far."""
    return _table(output, "predictions").read(spark)


def _table(output: str, name: str) -> AppendOnlyTable:
    return AppendOnlyTable(f"{output}/{name}", _SCHEMAS[name])
