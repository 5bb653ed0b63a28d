"""Jobs that replay a stored table as a stream and return the resulting table.

This backfills a streaming table. A rerun with the same `output` resumes where the last run stopped
and processes rows added since then. Models and their genre lookups are saved on the first run and
are not updated when the training tables change. To process live files, pass your own `FileSource`
to the functions in `starcast.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.models.movie_totals import compute_effects_from_totals
from starcast.models.store import load_or_fit_model, load_or_build_tables
from starcast.operators.coverage import materialize_known_values
from starcast.plans.inputs import RatingData
from starcast.sources.scratch import materialize, output_folder
from starcast.sources.text import parse_movies
from starcast.sources.versions import publish_once
from starcast.streaming import feed, serving
from starcast.streaming.files import await_all, replay


def stream_ingest_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse rating files in micro-batches and append them to a snapshot exactly once."""
    data = RatingData(spark, data_dir)
    output = output_folder(spark, output)
    source = replay(
        data.table("rating_lines").select("line"), f"{output}/replayed_lines", "text"
    )
    movies = materialize(parse_movies(data.table("movie_lines")))
    await_all(serving.start_ingest(source, movies, output))
    return serving.read_ingested(spark, output)


def stream_predict_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the tuned model and use it to score a stream of requests."""
    data = RatingData(spark, data_dir)
    output = output_folder(spark, output)
    model = load_or_fit_model(
        spark, f"{output}/scoring_model", lambda: data.tuning_set().fit()
    )
    source = replay(data.table("score_requests"), f"{output}/replayed_requests")
    await_all(
        serving.start_scoring(source, model, _snapshot_genres(data, output), output)
    )
    return serving.read_predictions(spark, output)


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the mean rating and regularised movie effects as events arrive."""
    data = RatingData(spark, data_dir)
    output = output_folder(spark, output)
    totals = _run_feed_view(
        data, feed.movie_totals_view(f"{output}/movie_totals"), output
    )
    return compute_effects_from_totals(totals).drop("total")


def stream_weekly_rmse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the movie-and-user model's weekly RMSE as events arrive, including late events."""
    data = RatingData(spark, data_dir)
    output = output_folder(spark, output)
    model = load_or_fit_model(spark, f"{output}/monitored_model", data.simple_model)
    return _run_feed_view(
        data, feed.weekly_error_view(f"{output}/weekly_errors", model), output
    )


def stream_coverage_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count events per day with keys not seen in training, as a signal to retrain."""
    data = RatingData(spark, data_dir)
    output = output_folder(spark, output)
    known_values = load_or_build_tables(
        spark,
        f"{output}/known_values",
        lambda: materialize_known_values(data.known_values()),
    )
    view = feed.coverage_view(
        f"{output}/daily_coverage", known_values, _snapshot_genres(data, output)
    )
    return _run_feed_view(data, view, output)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and movie, handling late and duplicate events."""
    data = RatingData(spark, data_dir)
    output = output_folder(spark, output)
    return _run_feed_view(
        data, feed.latest_ratings_view(f"{output}/latest_ratings"), output
    )


def _snapshot_genres(data: RatingData, output: str) -> DataFrame:
    return publish_once(data.spark, f"{output}/genres", "frozen", data.genres)


def _run_feed_view(data: RatingData, view: feed.FeedView, output: str) -> DataFrame:
    source = replay(data.table("rating_feed"), f"{output}/replayed_feed")
    await_all(view.start(data.spark, source))
    return view.table.read(data.spark)
