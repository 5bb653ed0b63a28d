"""Materialized views maintained incrementally from the rating event feed.

Each event is counted exactly once, however late it or a duplicate arrives. A watermark cannot
guarantee that, so the stream keeps every event id in its state store. Each deduplicated micro-batch
is then aggregated with the regular batch operators and merged into a stored table.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from starcast.defaults import EFFECT_KEYS
from starcast.functions.calendar import utc_date
from starcast.models.effects import EffectModel
from starcast.models.evaluation import compute_error_by_group, merge_group_errors
from starcast.models.movie_totals import TOTALS_SCHEMA, add_totals, movie_totals
from starcast.operators.coverage import flag_unseen_by_lookup, is_covered, is_new
from starcast.operators.prepare import rated, with_catalogue, with_week
from starcast.operators.upsert import get_latest_ratings
from starcast.sources.tables import RATING_SCHEMA, SCHEMAS
from starcast.streaming.files import FileSource
from starcast.streaming.running_table import IncrementalTable

# The number of duplicates of one event that counts as skew, and the fraction of rows sampled to
# detect it. Both affect only load balancing, never the result.
_DUPLICATE_SKEW_THRESHOLD = 1000
_SAMPLE_FRACTION = 0.02


@dataclass(frozen=True)
class FeedView:
    """An incremental table and the function that aggregates each batch of new events for it."""

    table: IncrementalTable
    summarise: Callable[[DataFrame], DataFrame]

    def start(self, spark: SparkSession, source: FileSource) -> StreamingQuery:
        """Start the streaming query, resuming from this view's checkpoint."""
        events = rated(source.read(spark, SCHEMAS["rating_feed"]))
        if _may_have_duplicate_skew(spark, source):
            events = drop_local_duplicates(events)
        return source.for_each_batch(
            events.dropDuplicates(["event_id"]),
            lambda batch_df, batch_id: self.table.upsert(
                self.summarise(batch_df), batch_id
            ),
            f"{self.table.folder}/checkpoint",
        )


def _may_have_duplicate_skew(spark: SparkSession, source: FileSource) -> bool:
    """Return whether duplicates may cause enough skew to justify deduplicating in Python first.

    Skew can only be ruled out for an `availableNow` run, whose input files are known up front.
    """
    if source.interval:
        return True
    sample_df = (
        spark.read.schema("event_id BIGINT")
        .parquet(source.path)
        .sample(_SAMPLE_FRACTION, 0)
    )
    event_counts = sample_df.groupBy("event_id").count()
    return not event_counts.where(
        col("count") >= _DUPLICATE_SKEW_THRESHOLD * _SAMPLE_FRACTION
    ).isEmpty()


def drop_local_duplicates(events: DataFrame) -> DataFrame:
    """Deduplicate by `event_id` within each task, across the current and previous Arrow batch.

    Streaming `dropDuplicates` shuffles all rows first, so a hot event's duplicates would all land
    in one task. With this step, each input task emits a hot event once, and no event is lost.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_ids = pa.array([], pa.int64())
        for batch in batches:
            ids = batch["event_id"].unique()
            new_ids = ids.filter(pc.invert(pc.is_in(ids, previous_ids)))
            previous_ids = ids
            yield batch.take(pc.index_in(new_ids, batch["event_id"]))

    return events.mapInArrow(deduplicate_batches, events.schema)


def movie_totals_view(folder: str) -> FeedView:
    """Build a view of each movie's rating count and sum, for `compute_effects_from_totals`."""
    return FeedView(IncrementalTable(folder, TOTALS_SCHEMA, add_totals), movie_totals)


def latest_ratings_view(folder: str) -> FeedView:
    """Build a view of the latest rating and the event count for each (user, movie) pair."""
    table = IncrementalTable(
        folder,
        f"{RATING_SCHEMA}, event_id BIGINT, n_events BIGINT",
        lambda partials: get_latest_ratings(partials, n_events=F.sum("n_events")),
    )
    return FeedView(
        table, lambda events: get_latest_ratings(events, n_events=count("*"))
    )


def weekly_error_view(
    folder: str, model: EffectModel, genres: DataFrame | None = None
) -> FeedView:
    """Build a view of a frozen model's error by `rated_at` week; late events update their own week.

    Events do not include genres, so a model with a genre effect requires the `genres` lookup table.
    """
    if genres is None and any(stage.key == "genres" for stage in model.stages):
        raise ValueError("A model with a genre effect needs the movies' genres")

    def summarise(events: DataFrame) -> DataFrame:
        enriched_df = (
            events if genres is None else with_catalogue(events, genres, reuse=True)
        )
        return compute_error_by_group(
            model.predict(with_week(enriched_df), unseen_as_average=True), "week"
        )

    schema = (
        "week BIGINT, n BIGINT, mean_rating DOUBLE, mean_prediction DOUBLE, rmse DOUBLE"
    )
    table = IncrementalTable(
        folder, schema, lambda partials: merge_group_errors(partials, "week")
    )
    return FeedView(table, summarise)


def coverage_view(
    folder: str, known_values: Mapping[str, DataFrame], genres: DataFrame
) -> FeedView:
    """Build a view counting events with key values unseen in training, by UTC arrival date.

    `known_values` holds the training set's key values, from `materialize_known_values`.
    """
    conditions = {
        "n": lit(True),
        "n_new_movie": is_new("movie_id"),
        "n_new_user": is_new("user_id"),
        "n_new_week": is_new("week"),
        "n_new_genres": is_new("genres"),
        "n_uncovered": ~is_covered(EFFECT_KEYS),
    }

    def summarise(events: DataFrame) -> DataFrame:
        flagged_df = flag_unseen_by_lookup(
            with_catalogue(with_week(events), genres, reuse=True), known_values
        )
        day = utc_date(unix_seconds("received_at")).alias("received_day")
        return flagged_df.groupBy(day).agg(
            *(count_if(c).alias(name) for name, c in conditions.items())
        )

    def merge_counts(partials: DataFrame) -> DataFrame:
        return partials.groupBy("received_day").agg(
            *(F.sum(name).alias(name) for name in conditions)
        )

    schema = ", ".join(
        ["received_day DATE", *(f"{name} BIGINT" for name in conditions)]
    )
    return FeedView(IncrementalTable(folder, schema, merge_counts), summarise)
