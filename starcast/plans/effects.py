"""Jobs that fit and inspect effects with fixed penalties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit

from starcast.defaults import EFFECT_KEYS, PENALTY
from starcast.functions.calendar import nearest_week, ntz_to_epoch_seconds
from starcast.functions.numeric import is_finite, snap_to_zero
from starcast.models.backfit import backfit
from starcast.models.effects import EffectModel
from starcast.models.fitting import (
    Stage,
    fit,
    fit_chains,
    build_fixed_chain,
    get_keys_through,
)
from starcast.models.least_squares import fit_jointly, add_group_stage
from starcast.operators.binning import histogram
from starcast.operators.numbering import take_top_n
from starcast.operators.prepare import append, layout_with_catalogue, with_catalogue
from starcast.plans.inputs import RatingData
from starcast.sources.scratch import materialize, output_folder
from starcast.sources.tables import read_table, create_small_table
from starcast.sources.versions import publish

_ORDER_LINE_STAGES = (
    Stage("l_partkey", (5,)),
    Stage("l_suppkey", (7,)),
    Stage("week", (20,)),
    Stage("l_returnflag", (0,)),
)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean training rating, the baseline for every model."""
    train_df = RatingData(spark, data_dir).rated()
    return train_df.agg(avg("rating").alias("mu"), count("*").alias("n"))


def group_mean_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's deviation from the global mean, unadjusted for movie and user effects."""
    return _get_last_stage_effects(
        fit(RatingData(spark, data_dir).rated(), build_fixed_chain(["week"]))
    )


def group_shrunk_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's deviation from the global mean, shrunk for users with few ratings."""
    train_df = RatingData(spark, data_dir).rated()
    return _get_last_stage_effects(
        fit(train_df, build_fixed_chain(["user_id"], PENALTY))
    )


def movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's effect as its deviation from the global mean."""
    return _fit_unregularised_effects(spark, data_dir, "movie_id")


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's effect, controlling for movie effects."""
    return _fit_unregularised_effects(spark, data_dir, "user_id")


def week_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's effect, controlling for movie and user effects."""
    return _fit_unregularised_effects(spark, data_dir, "week")


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre combination's effect, controlling for movie, user and week effects."""
    return _fit_unregularised_effects(spark, data_dir, "genres")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each training rating's fitted value and residual under the four unregularised effects."""
    data = RatingData(spark, data_dir)
    fitted = col("raw_prediction")
    train_layout = data.laid_out("rated_at")
    model = fit(train_layout, build_fixed_chain(), attributes=data.genres())
    scored_layout = model.predict_laid_out(
        layout_with_catalogue(train_layout, data.genres(), reuse=True)
    )
    return scored_layout.select(
        *data.table("ratings").columns,
        snap_to_zero(fitted).alias("fitted"),
        snap_to_zero(col("rating") - fitted).alias("residual"),
    ).result()


def effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the unregularised movie effects, using a rounded bin width."""
    (movie_stage,) = (
        RatingData(spark, data_dir).fit(build_fixed_chain(["movie_id"])).stages
    )
    return histogram(
        movie_stage.effects.select(F.round("effect", 9).alias("effect")), "effect"
    )


def best_and_worst_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """List the top and bottom `n` movies with and without shrinkage, as small samples are noisy."""
    data = RatingData(spark, data_dir)
    penalties = (0.0, PENALTY)
    models = fit_chains(
        data.rated(), [build_fixed_chain(["movie_id"], p) for p in penalties]
    )
    rounded_effect = F.round("effect", 9)
    rankings_df = append(
        take_top_n(
            model.stages[0].effects, [sort_order, desc("n"), "movie_id"], n
        ).withColumns({"penalty": lit(penalty), "side": lit(side)})
        for penalty, model in zip(penalties, models)
        for side, sort_order in (
            ("best", rounded_effect.desc()),
            ("worst", rounded_effect.asc()),
        )
    )
    enriched_df = with_catalogue(
        materialize(rankings_df), data.table("movies").select("movie_id", "title")
    )
    effect = snap_to_zero(col("effect")).alias("effect")
    return enriched_df.select(
        "penalty", "side", "position", "movie_id", "title", effect, "n"
    )


def order_line_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit part, supplier, shipping week and return flag effects to order-line prices.

    Fitting is not specific to ratings: it accepts any target and any ordered list of keys.
    """
    target = "l_extendedprice"
    line_items_df = read_table(spark, data_dir, "lineitem").where(
        is_finite(col(target))
    )
    train_df = line_items_df.withColumn(
        "week", nearest_week(ntz_to_epoch_seconds(col("l_shipdate")))
    )
    model = fit(train_df, _ORDER_LINE_STAGES, target=target)
    return model.as_table(spark, tolerance=1e-4).drop("penalty")


def backfit_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfit the four regularised effects in five passes.

    The error after each pass is written to `output`/history.
    """
    model, history_df = backfit(RatingData(spark, data_dir).keyed_layout())
    publish(history_df, f"{output_folder(spark, output)}/history")
    return append(stage.as_rows() for stage in model.stages).drop("penalty")


def joint_linear_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit all four effects jointly by least squares, writing per-step RMSE to `output`/history."""
    data = RatingData(spark, data_dir)
    model, rmse_history = fit_jointly(
        data.rated(), [key for key in EFFECT_KEYS if key != "genres"]
    )
    history_df = create_small_table(
        spark, enumerate(rmse_history), "step INT, train_rmse DOUBLE"
    )
    publish(history_df, f"{output_folder(spark, output)}/history")
    full_model = add_group_stage(model, "movie_id", data.genres(), "genres")
    return full_model.as_table(spark, mean_label="intercept").drop("penalty")


def _fit_unregularised_effects(
    spark: SparkSession, data_dir: str, key: str
) -> DataFrame:
    return _get_last_stage_effects(
        RatingData(spark, data_dir).fit(build_fixed_chain(get_keys_through(key)))
    )


def _get_last_stage_effects(model: EffectModel) -> DataFrame:
    return model.stages[-1].tidied()
