"""Batch scoring and recommendation jobs."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions import numeric
from starcast.models.effects import effect_column
from starcast.models.learners import is_liked
from starcast.models.recommend import compute_hit_rates, recommend_unrated_movies
from starcast.operators.coverage import TrainingData, flag_unseen_keys, is_covered
from starcast.plans.inputs import RatingData
from starcast.sources.scratch import output_folder
from starcast.workflows import run_prediction

_EFFECT_NAMES = {
    "movie_id": "movie_effect",
    "user_id": "user_effect",
    "week": "week_effect",
    "genres": "genre_effect",
}


def predict_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the tuned model, and answer every request from it into `output`/predictions."""
    data = RatingData(spark, data_dir)
    output = output_folder(spark, output)
    data.stored_model(output)
    requests_path = data.path("score_requests")
    movies_path = data.path("movies")
    return run_prediction(spark, f"{output}/model", requests_path, movies_path, output)


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request, using a zero effect for unseen movies, users, weeks and genres."""
    data = RatingData(spark, data_dir)
    scored = data.tuning_set().fit().predict(data.requests(), unseen_as_average=True)
    return scored.select("request_id", "prediction", "n_unseen")


def lookup_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each validation prediction down into its four effects, with null for unseen keys."""
    data = RatingData(spark, data_dir)
    scored = data.tuning_set().fit().predict(data.holdout("validation"))
    effects = [
        numeric.snap_to_zero(effect_column(key)).alias(name)
        for key, name in _EFFECT_NAMES.items()
    ]
    return scored.select("row_no", "rating", *effects, "raw_prediction")


def clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's movie-and-user model prediction before and after clamping to [1, 5]."""
    data = RatingData(spark, data_dir)
    scored = data.simple_model().predict(data.table("score_requests"))
    return scored.select("request_id", "raw_prediction", "prediction")


def is_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the movie-and-user model can score each request."""
    data = RatingData(spark, data_dir)
    keys = ("movie_id", "user_id")
    flagged = flag_unseen_keys(
        data.table("score_requests"), TrainingData(data.rated(), keys)
    )
    return flagged.select("request_id", is_covered(keys).alias("present"))


def recommend_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 unrated movies, ranked by the tuned model."""
    data = RatingData(spark, data_dir)
    return recommend_unrated_movies(
        data.tuning_set().fit(), data.rated(), data.table("movies")
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates of the top 10 recommendations against liked movies in the validation set."""
    data = RatingData(spark, data_dir)
    model = data.tuning_set().fit()
    recommendations = recommend_unrated_movies(
        model, data.rated(), data.table("movies")
    )
    user_effects = next(
        stage.effects for stage in model.stages if stage.key == "user_id"
    )
    return compute_hit_rates(
        recommendations,
        data.table("validation_ratings").where(is_liked()),
        user_effects,
    )
