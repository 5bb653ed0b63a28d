"""Model evaluation: the leaderboard, final validation, error breakdowns and confidence intervals.

Functions that take `scored` rows expect a `rating` and the columns added by `EffectModel.predict`.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    stddev_samp,
    transform,
    when,
    xxhash64,
)

from starcast.defaults import SEED
from starcast.errors import DataCheckError
from starcast.functions.metrics import max_value, min_value, rmse
from starcast.functions.numeric import (
    is_present,
    nearest_half,
    power_of_two_floor,
    snap_to_zero,
)
from starcast.models.effects import EffectModel, support_column
from starcast.operators.layout import Layout, as_layout, bucket_for_lookups
from starcast.sources.tables import create_small_table

# The ten leaderboard models: the mean, four cumulative unregularised, four tuned, and one clamped.
MODEL_LABELS = (
    "guessing",
    "lm movie effect",
    "lm movie + user effect",
    "lm movie + user + time effect",
    "lm movie + user + time + genre effect",
    "lm movie effect (with regularization)",
    "lm movie + user effect (with regularization)",
    "lm movie + user + time effect (with regularization)",
    "lm movie + user + time + genre effect (with regularization)",
    "lm 4 regularized effects + limit cut",
)
TUNED_POSITIONS = range(6, 10)

# Critical z-value for a two-sided test at the 5% significance level.
_Z_CRITICAL = 1.96


class ValidationResult(NamedTuple):
    """The final RMSE over `n` covered rows, and counts of the rows that could not be scored."""

    rmse: float | None
    n: int
    n_missing: int
    n_uncovered: int


def leaderboard(
    spark: SparkSession,
    untuned: EffectModel,
    tuned: EffectModel,
    clamped_rmse: float | None,
) -> DataFrame:
    """Return the test RMSE of the ten models. All but the last were computed during fitting."""
    stages = (*untuned.stages, *tuned.stages)
    errors = [
        tuned.baseline.holdout_rmse,
        *(s.best.holdout_rmse for s in stages),
        clamped_rmse,
    ]
    rows = [
        (i, *entry) for i, entry in enumerate(zip(MODEL_LABELS, errors, strict=True), 1)
    ]
    return create_small_table(spark, rows, "position INT, model STRING, rmse DOUBLE")


def predictions_by_model(
    untuned: EffectModel, tuned: EffectModel, rows: DataFrame
) -> DataFrame:
    """Return each covered row once per leaderboard `position`, with its `model` and `prediction`."""
    input_cols = rows.columns
    exploded_cols = posexplode("predictions").alias("index", "prediction")
    exploded_df = _predict_all_models(untuned, tuned, rows).select(
        *input_cols, exploded_cols
    )
    position = col("index") + 1
    label = get(lit(list(MODEL_LABELS)), "index")
    return exploded_df.select(
        *input_cols, position.alias("position"), label.alias("model"), "prediction"
    )


def compare_models_pairwise(
    untuned: EffectModel, tuned: EffectModel, rows: DataFrame
) -> DataFrame:
    """Run a paired z-test on the covered rows' squared errors for each pair of leaderboard models.

    Differences are model a's squared error minus model b's. The `winner` is 'a', 'b' or, if the
    mean difference is not statistically significant, 'neither'.
    """
    squared_errors = transform(
        "predictions", lambda prediction: (col("rating") - prediction) ** 2
    )
    pairs = list(combinations(range(1, len(MODEL_LABELS) + 1), 2))
    pairs_df = create_small_table(
        rows.sparkSession, pairs, "position_a INT, position_b INT"
    )
    a, b = (element_at("squared", col(position)) for position in pairs_df.columns)
    pair_stats = (
        _predict_all_models(untuned, tuned, rows)
        .select(squared_errors.alias("squared"))
        .selectExpr(
            "squared", f"inline(array{tuple(pairs)}) AS (position_a, position_b)"
        )
        .groupBy(pairs_df.columns)
        .agg(
            F.count("*").alias("n"),
            sqrt(avg(a)).alias("rmse_a"),
            sqrt(avg(b)).alias("rmse_b"),
            snap_to_zero(avg(a - b)).alias("mean_diff"),
            snap_to_zero(stddev_samp(a - b) / sqrt(F.count("*"))).alias("std_error"),
        )
    )
    mean_diff = col("mean_diff")
    margin = _Z_CRITICAL * col("std_error")
    winner = (
        when(mean_diff > margin, "b")
        .when(mean_diff < -margin, "a")
        .otherwise("neither")
    )
    return (
        pairs_df.join(pair_stats, pairs_df.columns, "left")
        .fillna(0, "n")
        .withColumn("winner", winner)
    )


def filter_tuned_entries(leaderboard_df: DataFrame) -> DataFrame:
    """Return the leaderboard rows for the four regularised models."""
    return leaderboard_df.where(col("position").isin(*TUNED_POSITIONS))


def summarise_clamping(model: EffectModel, rows: DataFrame | Layout) -> DataFrame:
    """Summarise covered rows: raw prediction range, out-of-bounds counts, raw and clamped RMSE."""
    raw = col("raw_prediction")
    rating = col("rating")
    low, high = model.bounds
    return model.predict_covered(rows).agg(
        F.count("*").alias("n"),
        min_value(raw).alias("min_prediction"),
        max_value(raw).alias("max_prediction"),
        count_if(raw < low).alias("n_below"),
        count_if(raw > high).alias("n_above"),
        rmse(rating, raw).alias("rmse_unclamped"),
        rmse(rating, col("prediction")).alias("rmse_clamped"),
    )


def validate(
    model: EffectModel, rows: DataFrame | Layout, *, allow_uncovered: bool = True
) -> ValidationResult:
    """Score rated rows, raising `DataCheckError` unless each covered row has exactly one prediction."""
    rows = bucket_for_lookups(rows, [stage.key for stage in model.stages])
    prediction = col("prediction")
    n_rows = rows.rows.count()
    groups = model.predict(rows).groupBy((col("n_unseen") == 0).alias("covered"))
    metrics = groups.agg(
        rmse(col("rating"), prediction), F.count("*"), count_if(~is_present(prediction))
    )
    metrics_by_coverage = {covered: values for covered, *values in metrics.collect()}
    error, n, n_missing = metrics_by_coverage.get(True, (None, 0, 0))
    _, n_uncovered, _ = metrics_by_coverage.get(False, (None, 0, 0))
    if n_missing or n + n_uncovered != n_rows:
        raise DataCheckError(
            f"{n_rows} validation rows gave {n + n_uncovered} scored rows, "
            f"of which {n_missing} are covered but have no prediction"
        )
    if n_uncovered and not allow_uncovered:
        raise DataCheckError(
            f"{n_uncovered} validation rows have a key that training lacks"
        )
    return ValidationResult(error, n, n_missing, n_uncovered)


def compute_error_by_group(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute the row count `n`, mean rating, mean prediction and RMSE for each group."""
    return scored.groupBy(group_col).agg(
        F.count("*").alias("n"),
        avg("rating").alias("mean_rating"),
        avg("prediction").alias("mean_prediction"),
        rmse(col("rating"), col("prediction")).alias("rmse"),
    )


def merge_group_errors(partials: DataFrame, group_col: str) -> DataFrame:
    """Merge `compute_error_by_group` results from disjoint rows into the result for their union."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("n")) / F.sum("n")

    return partials.groupBy(group_col).agg(
        F.sum("n").alias("n"),
        weighted_mean(col("mean_rating")).alias("mean_rating"),
        weighted_mean(col("mean_prediction")).alias("mean_prediction"),
        sqrt(weighted_mean(col("rmse") ** 2)).alias("rmse"),
    )


def predict_with_models(
    models: Mapping[str, EffectModel], rows: DataFrame | Layout
) -> DataFrame:
    """Return the rows covered by all models, with a prediction column named after each model.

    The other `EffectModel.predict` columns come from the last model.
    """
    rows = as_layout(rows)
    keep_cols = rows.columns
    last_model_name = list(models)[-1]
    for name, model in models.items():
        scored = model.predict_laid_out(
            rows.select(*keep_cols), reuse=name != last_model_name
        )
        covered = scored.where(col("n_unseen") == 0)
        rows = covered.with_columns({name: col("prediction")}).drop("prediction")
        keep_cols.append(name)
    return rows.rows.drop("_block")


def compute_error_by_support(
    models: Mapping[str, EffectModel], rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute RMSE per key and power-of-two support bucket, for models sharing a training set."""
    support_buckets = [
        power_of_two_floor(support_column(key)).alias(key) for key in keys
    ]
    scored = predict_with_models(models, rows).select(
        "rating", *models, *support_buckets
    )
    unpivoted = scored.unpivot(["rating", *models], list(keys), "stage", "min_support")
    errors = [rmse(col("rating"), col(name)).alias(f"rmse_{name}") for name in models]
    return unpivoted.groupBy("stage", "min_support").agg(
        F.count("*").alias("n"), *errors
    )


def build_rating_crosstab(scored: DataFrame) -> DataFrame:
    """Count rows by actual rating and predicted half star, with their share of that rating's rows."""
    stars = nearest_half(col("prediction")).alias("predicted_stars")
    counts = scored.groupBy("rating", stars).agg(F.count("*").alias("n"))
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("rating"))
    )


def compute_error_quantiles(
    scored: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 2_500,
) -> DataFrame:
    """Compute approximate absolute error quantiles per actual rating, within 1/accuracy in rank."""
    abs_error = F.abs(col("rating") - col("prediction"))
    quantiles_df = scored.groupBy("rating").agg(
        F.count("*").alias("n"),
        lit(list(quantiles)).alias("quantile"),
        percentile_approx(abs_error, list(quantiles), accuracy).alias("abs_error"),
    )
    exploded_df = quantiles_df.select(
        "rating", "n", inline(arrays_zip("quantile", "abs_error"))
    )
    return exploded_df.select("rating", "quantile", "n", "abs_error")


def compute_bootstrap_interval(
    scored: DataFrame,
    id_col: str,
    resamples: int = 200,
    confidence_level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with the row count, RMSE and its percentile bootstrap confidence interval.

    Uses the Poisson bootstrap: a row's weight in each resample is drawn from a hash of its id,
    so all resamples are aggregated in one pass. Resample 0 contains every row exactly once.
    """
    resample = col("resample")
    squared_error = (col("rating") - col("prediction")) ** 2
    weighted_rows = (
        scored.select(
            xxhash64(lit(seed), id_col).alias("ticket"), squared_error.alias("squared")
        )
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn(
            "chance", shiftrightunsigned(xxhash64("ticket", resample), 11) / 2.0**53
        )
        .withColumn(
            "times",
            when(resample == 0, 1).otherwise(_poisson_inverse_cdf(col("chance"))),
        )
    )
    errors = weighted_rows.groupBy(resample).agg(
        F.sum("times").alias("n"),
        expr("sqrt(try_divide(sum(times * squared), sum(times)))").alias("rmse"),
    )
    bootstrap_rmse = when(resample > 0, col("rmse"))
    return errors.agg(
        coalesce(F.max(when(resample == 0, col("n"))), lit(0)).alias("n"),
        F.max(when(resample == 0, col("rmse"))).alias("rmse"),
        percentile(bootstrap_rmse, (1 - confidence_level) / 2).alias("rmse_low"),
        percentile(bootstrap_rmse, (1 + confidence_level) / 2).alias("rmse_high"),
    )


def _predict_all_models(
    untuned: EffectModel, tuned: EffectModel, rows: DataFrame
) -> DataFrame:
    """Return the covered rows with an array of the ten models' `predictions`."""
    input_cols = rows.columns
    untuned_predictions = array(*untuned.running_predictions()).alias("plain")
    scored = tuned.predict(
        untuned.predict_covered(rows, reuse=True).select(
            *input_cols, untuned_predictions
        )
    )
    predictions = concat("plain", array(*tuned.running_predictions()[1:], "prediction"))
    return scored.select(*input_cols, predictions.alias("predictions"))


def _poisson_inverse_cdf(uniform: Column, max_count: int = 12) -> Column:
    """Map a uniform draw to a Poisson(1) count. About one in 10^10 would exceed the default cap."""
    cdf = list(
        accumulate(math.exp(-1) / math.factorial(count) for count in range(max_count))
    )
    poisson_count = when(uniform < cdf[0], 0)
    for count, threshold in enumerate(cdf[1:], 1):
        poisson_count = poisson_count.when(uniform < threshold, count)
    return poisson_count.otherwise(max_count)
