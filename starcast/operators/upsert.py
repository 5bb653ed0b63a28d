"""Deduplicate and upsert ratings, keeping the latest per user and movie."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, struct

from starcast.operators.layout import Layout, as_layout, bucket_by_user_movie
from starcast.operators.prepare import rated
from starcast.operators.sizing import fits_broadcast
from starcast.sources.scratch import materialize, temporary_scratch
from starcast.sources.tables import bind_to_session
from starcast.sources.versions import (
    list_complete_versions,
    publish,
    publish_once,
    read_published,
)

_PAIR_KEYS = ["user_id", "movie_id"]


def get_latest_ratings(ratings: DataFrame | Layout, **extra_aggs: Column) -> DataFrame:
    """Return the latest row per user and movie, by `rated_at`, then `event_id`, then `rating`.

    Nulls sort first, so a row without a timestamp ranks lowest, and an event wins a tie against a
    stored row with no event id. `extra_aggs` adds named aggregates over all rows of each pair.
    Aggregating instead of using a window reduces even heavily skewed groups before the shuffle.
    """
    latest = F.max(struct("rated_at", "event_id", "rating")).alias("winner")
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    aggregated = as_layout(ratings).aggregate(_PAIR_KEYS, latest, *agg_exprs)
    return aggregated.select(
        *_PAIR_KEYS, "winner.rating", "winner.rated_at", "winner.event_id", *extra_aggs
    )


@temporary_scratch()
def store_current_ratings(
    history: DataFrame, folder: str, source: str = "history"
) -> DataFrame:
    """Initialise the table in `folder` with the latest rating per user and movie in `history`.

    `source` identifies the history. If the table was already built from that source, it is left
    unchanged and `history` is not read. If it was built from another source, previously merged
    events are retained where they are still the latest.
    """
    spark = history.sparkSession

    def build_current_ratings() -> DataFrame:
        ratings_df = rated(history).withColumn("event_id", lit(None).cast("long"))
        if list_complete_versions(spark, folder):
            ratings_df = ratings_df.unionByName(
                read_published(spark, folder).where("event_id IS NOT NULL")
            )
        return get_latest_ratings(bucket_by_user_movie(ratings_df))

    return bind_to_session(
        spark, publish_once(spark, folder, source, build_current_ratings)
    )


@temporary_scratch()
def merge_events(events: DataFrame, folder: str) -> DataFrame:
    """Idempotently upsert rated events into the current ratings in `folder`.

    If the batch's keys are small enough to broadcast, unaffected rows are not shuffled.
    """
    spark = events.sparkSession
    current_df = read_published(spark, folder)
    updates_df = materialize(get_latest_ratings(rated(events)))
    if fits_broadcast(updates_df.select(_PAIR_KEYS)):
        update_keys_df = broadcast(updates_df.select(_PAIR_KEYS))
        candidates_df = current_df.join(update_keys_df, _PAIR_KEYS, "semi").union(
            updates_df
        )
        merged_df = current_df.join(update_keys_df, _PAIR_KEYS, "anti").union(
            get_latest_ratings(candidates_df)
        )
    else:
        merged_df = get_latest_ratings(
            bucket_by_user_movie(current_df.union(updates_df))
        )
    return bind_to_session(
        spark,
        publish(merged_df, folder, tag=list_complete_versions(spark, folder)[-1].tag),
    )
