"""Jobs that evaluate the additive models on held-out ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, asc_nulls_last, col, count, inline, lit, struct

from starcast.functions import metrics
from starcast.functions.numeric import double
from starcast.models import evaluation
from starcast.models.effects import EffectModel
from starcast.models.fitting import (
    build_chain_from_model,
    fit,
    build_fixed_chain,
    build_tuning_chain,
)
from starcast.models.folds import backtest
from starcast.operators.numbering import take_top_n
from starcast.operators.prepare import append
from starcast.plans.inputs import RatingData
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_small_table
from starcast.workflows import compare_models


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of a baseline that always predicts the mean training rating."""
    model = RatingData(spark, data_dir).tuning_set().fit(())
    return create_small_table(
        spark,
        [(model.mu, model.n_train, model.n_holdout, model.errors.holdout_rmse)],
        "mu DOUBLE, n_train BIGINT, n_test BIGINT, rmse DOUBLE",
    )


def metric_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unregularised movie model's leaderboard row without fitting the other models."""
    model = (
        RatingData(spark, data_dir).tuning_set().fit(build_fixed_chain(["movie_id"]))
    )
    row = (evaluation.MODEL_LABELS[1], model.errors.holdout_rmse)
    return create_small_table(spark, [row], "model STRING, rmse DOUBLE")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie-and-user model's RMSE on all validation ratings, as a benchmark."""
    data = RatingData(spark, data_dir)
    scored_df = data.simple_model().predict(
        data.rated("validation_ratings"), unseen_as_average=True
    )
    rmse_expr = metrics.rmse(col("rating"), col("prediction"))
    return scored_df.agg(rmse_expr.alias("rmse"), count("*").alias("n"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ten models by test RMSE: the mean, four unregularised, four tuned and one clamped."""
    return compare_models(RatingData(spark, data_dir).tuning_set()).leaderboard


def leaderboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard rows for the four regularised models."""
    stages = RatingData(spark, data_dir).tuning_set().fit().stages
    rows = [
        (position, evaluation.MODEL_LABELS[position - 1], stage.best.holdout_rmse)
        for position, stage in zip(evaluation.TUNED_POSITIONS, stages)
    ]
    return create_small_table(spark, rows, "position INT, model STRING, rmse DOUBLE")


def leaderboard_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each covered test rating with all ten models, for actual-versus-predicted plots."""
    data = RatingData(spark, data_dir)
    unregularised, tuned = data.tuning_set().fit_chains(
        [build_fixed_chain(), build_tuning_chain()]
    )
    scored_df = evaluation.predictions_by_model(
        unregularised, tuned, data.holdout("test")
    )
    return scored_df.select("row_no", "position", "model", "rating", "prediction")


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of leaderboard models for a statistically significant difference in error."""
    tuning_set = RatingData(spark, data_dir).tuning_set()
    unregularised, tuned = tuning_set.fit_chains(
        [build_fixed_chain(), build_tuning_chain()]
    )
    return evaluation.compare_models_pairwise(
        unregularised, tuned, tuning_set.keyed_test()
    )


def preview_model(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Return the row count and first `n` rows of each effect table and of the final predictions."""
    data = RatingData(spark, data_dir)
    unregularised, tuned = data.tuning_set().fit_chains(
        [build_fixed_chain(), build_tuning_chain()]
    )
    scored_df = tuned.predict_covered(data.holdout("validation")).select(
        "row_no", "prediction"
    )
    tables = [("tuned", stage.tidied()) for stage in tuned.stages]
    tables += [("plain", stage.tidied()) for stage in unregularised.stages]
    tables.append(("prediction", materialize(scored_df)))

    def build_preview(section: str, df: DataFrame) -> DataFrame:
        key_col, value_col = df.columns[:2]
        return take_top_n(df, [asc_nulls_last(key_col)], n).select(
            lit(section).alias("section"),
            lit(key_col).alias("stage"),
            "position",
            col(key_col).cast("string").alias("key_value"),
            col(value_col).alias("figure"),
            lit(df.count()).cast("long").alias("n_rows"),
        )

    return append(build_preview(*entry) for entry in tables)


def clamped_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tuned model's test prediction range and the improvement from clamping to 1..5."""
    tuning_set = RatingData(spark, data_dir).tuning_set()
    return evaluation.summarise_clamping(tuning_set.fit(), tuning_set.keyed_test())


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned model's minimum and maximum test predictions before clamping."""
    return clamped_model(spark, data_dir).select("min_prediction", "max_prediction")


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation ratings once with the final model; report RMSE and completeness."""
    data = RatingData(spark, data_dir)
    result = evaluation.validate(
        data.tuning_set().fit(), data.holdout_layout("validation")
    )
    schema = "rmse DOUBLE, n BIGINT, n_missing BIGINT, n_uncovered BIGINT"
    return create_small_table(spark, [result], schema)


def refit_on_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation RMSE before and after refitting on train and test with tuned penalties."""
    data = RatingData(spark, data_dir)
    tuned = data.tuning_set().fit()
    train_and_test_df = data.rated().union(data.rated("test_ratings").drop("row_no"))
    refitted = fit(
        train_and_test_df, build_chain_from_model(tuned), attributes=data.genres()
    )
    models = {"train": tuned, "train_and_test": refitted}
    validation_layout = data.holdout_layout("validation")
    scored_df = evaluation.predict_with_models(models, validation_layout)

    def build_summary(name: str, model: EffectModel) -> Column:
        return struct(
            lit(name).alias("fitted_on"),
            lit(model.n_train).cast("long").alias("n_fit"),
            double(model.mu).alias("mu"),
            count("*").alias("n_scored"),
            metrics.rmse(col("rating"), col(name)).alias("rmse"),
        )

    summaries = array(*(build_summary(name, model) for name, model in models.items()))
    metrics_df = scored_df.agg(summaries.alias("summaries")).select(inline("summaries"))
    return validation_layout.deliver(metrics_df)


def yearly_backtest(
    spark: SparkSession, data_dir: str, years: range = range(2017, 2024)
) -> DataFrame:
    """Predict each year from prior years to measure forecast error, which a random split cannot."""
    return backtest(RatingData(spark, data_dir).rated(), years, ("movie_id", "user_id"))


def actual_vs_predicted(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """Return the first `n` pairs of actual and predicted validation ratings, for a scatter plot."""
    scored_df = RatingData(spark, data_dir).scored_validation()
    return scored_df.select("row_no", "rating", "prediction").orderBy("row_no").limit(n)


def prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate actual against predicted stars over all covered validation ratings."""
    return evaluation.build_rating_crosstab(
        RatingData(spark, data_dir).scored_validation([])
    )


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's validation error for each genre combination."""
    return evaluation.compute_error_by_group(
        RatingData(spark, data_dir).scored_validation(), "genres"
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation error by movie and user rating count, with and without regularisation."""
    data = RatingData(spark, data_dir)
    unregularised, tuned = data.tuning_set().fit_chains(
        [build_fixed_chain(), build_tuning_chain()]
    )
    models = {"tuned": tuned, "plain": unregularised}
    return evaluation.compute_error_by_support(
        models, data.holdout("validation"), ("movie_id", "user_id")
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of the final model's absolute error per actual rating."""
    return evaluation.compute_error_quantiles(
        RatingData(spark, data_dir).scored_validation()
    )


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the final RMSE, to separate real gains from noise."""
    scored_df = RatingData(spark, data_dir).scored_validation(["row_no"])
    return evaluation.compute_bootstrap_interval(scored_df, "row_no")
