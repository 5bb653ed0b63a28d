"""Jobs that tune regularisation penalties and evaluate the impact of each penalty and stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from starcast.defaults import PENALTY_GRIDS
from starcast.functions.numeric import double
from starcast.models.evaluation import TUNED_POSITIONS
from starcast.models.fitting import Settings, get_keys_through, build_tuning_chain
from starcast.models.folds import cross_validate
from starcast.models.orders import compare_key_orders
from starcast.models.tuning import (
    run_ablation,
    run_joint_grid_search,
    penalty_curves,
    compute_shrinkage_by_penalty,
)
from starcast.operators.prepare import append
from starcast.plans.inputs import RatingData
from starcast.sources.scratch import output_folder
from starcast.sources.tables import create_small_table
from starcast.workflows import run_tuning

# Wider and finer grids than the defaults, with the lower prediction bound set to half a star.
_WIDE_SETTINGS = Settings(
    grids={
        "user_id": [i / 2 for i in range(31)],
        "week": range(61),
        "genres": [i / 2 for i in range(41)],
    },
    bounds=(0.5, 5.0),
)


def movie_effect_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and fit regularised movie effects, shrinking those of movies with few ratings."""
    return _tuned_effects(spark, data_dir, "movie_id")


def user_effect_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and fit regularised user effects on top of the tuned movie effects."""
    return _tuned_effects(spark, data_dir, "user_id")


def week_effect_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and fit regularised week effects on top of the tuned movie and user effects."""
    return _tuned_effects(spark, data_dir, "week")


def genre_effect_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and fit regularised genre effects on top of the tuned movie, user and week effects."""
    return _tuned_effects(spark, data_dir, "genres")


def train_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the final model, save it to `output`/model and return the reloaded model as a table.

    A rerun with the same `output` and unchanged input tables reuses completed stages.
    """
    return (
        RatingData(spark, data_dir)
        .stored_model(output_folder(spark, output))
        .as_table(spark)
    )


def retune_with_settings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    wide: Settings = _WIDE_SETTINGS,
) -> DataFrame:
    """Compare tuning and validation results under the default and `wide` settings."""
    data, output = RatingData(spark, data_dir), output_folder(spark, output)
    paths = list(
        map(data.path, ("ratings", "test_ratings", "validation_ratings", "movies"))
    )
    return append(
        run_tuning(spark, *paths, output, settings).select(
            lit(name).alias("run_name"), "*"
        )
        for name, settings in (("default", Settings()), ("wide", wide))
    )


def lambda_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's candidate penalties and the shrinkage they would apply to its effects."""
    train = RatingData(spark, data_dir).keyed(reuse=True)
    return append(
        compute_shrinkage_by_penalty(train, stage) for stage in build_tuning_chain()
    )


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE for every candidate penalty in each of the four stages."""
    return penalty_curves(spark, RatingData(spark, data_dir).tuning_set().fit())


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stage's best penalty, the RMSE with and without it, and an end-of-grid flag."""
    model = RatingData(spark, data_dir).tuning_set().fit()
    rows = []
    for position, stage in zip(TUNED_POSITIONS, model.stages):
        rmse_by_penalty = {trial.penalty: trial.holdout_rmse for trial in stage.trials}
        best_penalty = stage.best.penalty
        rows.append(
            (
                position,
                stage.key,
                best_penalty,
                rmse_by_penalty[best_penalty],
                rmse_by_penalty[0],
                stage.at_grid_end,
            )
        )
    return create_small_table(
        spark,
        rows,
        "position INT, stage STRING, penalty DOUBLE, rmse DOUBLE, rmse_at_zero DOUBLE,"
        " at_grid_end BOOLEAN",
    )


def joint_penalty_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search movie and user penalties jointly, for comparison with sequential tuning."""
    return run_joint_grid_search(RatingData(spark, data_dir).tuning_set())


def cross_validated_penalty(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Select the movie penalty by cross-validation, keeping each user-movie pair in one fold."""
    fold = pmod(pmod("user_id", lit(folds)) + pmod("movie_id", lit(folds)), lit(folds))
    ratings = RatingData(spark, data_dir).rated().withColumn("fold", fold)
    return cross_validate(ratings, "movie_id", PENALTY_GRIDS["movie_id"])


def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each effect's contribution by tuning the model without it."""
    return run_ablation(RatingData(spark, data_dir).tuning_set())


def effect_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of unregularised effects fitted in each of the 24 possible orders."""
    data = RatingData(spark, data_dir)
    return compare_key_orders(data.keyed_layout(), data.tuning_set().keyed_test())


def _tuned_effects(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    stage = (
        RatingData(spark, data_dir)
        .tuning_set()
        .fit(build_tuning_chain(get_keys_through(key)))
        .stages[-1]
    )
    return stage.tidied().withColumns(
        {
            "penalty": double(stage.best.penalty),
            "test_rmse": double(stage.best.holdout_rmse),
        }
    )
