"""Jobs that incrementally update stored tables and models from a batch of rating events.

A rerun with the same `output` applies the new batch on top of earlier ones. Historical ratings are
read only on the first run and when their files change.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from starcast.models import movie_totals, promotion
from starcast.operators.checks import compute_fingerprint
from starcast.operators.upsert import merge_events, store_current_ratings
from starcast.plans.inputs import RatingData
from starcast.sources.files import fingerprint
from starcast.sources.scratch import output_folder, temporary_scratch
from starcast.sources.tables import RATING_COLUMNS
from starcast.sources.versions import (
    list_complete_versions,
    current_path,
    path_if_current,
    publish_once,
)
from starcast.workflows import train


def merge_new_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the latest rating per user and movie, then upsert the feed into that table."""
    data = RatingData(spark, data_dir)
    table_dir = f"{output_folder(spark, output)}/current_ratings"
    store_current_ratings(
        data.table("ratings"), table_dir, fingerprint(spark, [data.path("ratings")])
    )
    merged = merge_events(data.table("rating_feed"), table_dir)
    origin = when(isnull("event_id"), "stored").otherwise("feed")
    return merged.select(*RATING_COLUMNS, origin.alias("origin"))


def refresh_movie_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a movie model built from historical ratings, then update it using only the feed.

    A changed history may already include events from earlier batches, so it triggers a rebuild.
    """
    data = RatingData(spark, data_dir)
    model_dir = f"{output_folder(spark, output)}/movie_model"
    history_fingerprint = fingerprint(spark, [data.path("ratings")])
    if not movie_totals.is_built_from(spark, model_dir, history_fingerprint):
        movie_totals.initialise_movie_model(
            data.table("ratings"), model_dir, history_fingerprint
        )
    movie_totals.refresh_movie_model(data.table("rating_feed"), model_dir)
    model = movie_totals.load_movie_model(spark, model_dir)
    return model.select("movie_id", "n", "n_new", "effect", "mu")


@temporary_scratch()
def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain on the history merged with the feed, and promote the new model only if it is better.

    The incumbent is tuned on the history alone. `output`/live records each comparison and points to
    the live model. Models and comparisons are tagged with content fingerprints of their inputs, so
    a duplicate or reordered batch triggers neither training nor a new comparison.
    """
    data, output = RatingData(spark, data_dir), output_folder(spark, output)
    registry_dir = f"{output}/live"

    def get_content_fingerprint(
        tables: list[str], build_df: Callable[[], DataFrame]
    ) -> str:
        """Fingerprint the result of `build_df`, recomputing only if the tables' files changed."""
        cache_dir = f"{output}/contents/{tables[0]}"
        file_fingerprint = fingerprint(spark, [data.path(name) for name in tables])
        return (
            publish_once(
                spark,
                cache_dir,
                file_fingerprint,
                lambda: compute_fingerprint(build_df()),
            )
            .first()
            .token
        )

    def train_if_stale(ratings_path: str, role: str, tag: str) -> str:
        role_dir = f"{output}/{role}"
        other_paths = map(data.path, ("test_ratings", "movies"))
        if not path_if_current(spark, f"{role_dir}/model", tag):
            train(spark, ratings_path, *other_paths, role_dir, tag=tag)
        return current_path(spark, f"{role_dir}/model")

    def merge_feed() -> DataFrame:
        return merge_new_ratings(spark, data_dir, output).select(*RATING_COLUMNS)

    test_tag = get_content_fingerprint(
        ["test_ratings"], lambda: data.rated("test_ratings").drop("row_no")
    )
    shared_tag = f"{test_tag}-{get_content_fingerprint(['movies'], data.genres)}"
    history_tag = get_content_fingerprint(["ratings"], data.rated)
    incumbent_path = train_if_stale(
        data.path("ratings"), "incumbent", f"{history_tag}-{shared_tag}"
    )
    if not list_complete_versions(spark, registry_dir):
        promotion.promote_model(spark, registry_dir, incumbent_path)

    candidate_tag = f"{get_content_fingerprint(['rating_feed', 'ratings'], merge_feed)}-{shared_tag}"
    candidate_path = train_if_stale(
        current_path(spark, f"{output}/current_ratings"), "candidate", candidate_tag
    )
    if not path_if_current(
        spark, registry_dir, comparison_tag := f"{history_tag}-{candidate_tag}"
    ):
        promotion.compare_and_promote(
            registry_dir,
            incumbent_path,
            candidate_path,
            data.holdout_layout("test"),
            comparison_tag,
        )
    return promotion.get_latest_comparison(
        registry_dir, data.holdout_layout("validation")
    )
