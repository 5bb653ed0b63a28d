"""Hyperparameter tuning of the rating model on a test set, and tuning diagnostics."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, posexplode

from starcast.defaults import EFFECT_KEYS, PENALTY_GRIDS
from starcast.models.effects import EffectModel, argmin_error
from starcast.models.fitting import (
    Chain,
    Stage,
    StepStore,
    fit_chains,
    store_in_scratch,
    build_tuning_chain,
)
from starcast.operators.coverage import TrainingData, filter_covered
from starcast.operators.prepare import rated, with_catalogue, with_week
from starcast.sources.tables import create_small_table


class TuningSet(NamedTuple):
    """Training rows and the test rows they cover. `genres` is set if the rows lack that column."""

    train: DataFrame
    test: DataFrame
    genres: DataFrame | None = None

    def keyed_test(self) -> DataFrame:
        """Return the test rows with all key columns, joining in genres if needed."""
        if self.genres is None:
            return self.test
        return with_catalogue(self.test, self.genres, reuse=True)

    def fit(self, chain: Chain = build_tuning_chain(), **options) -> EffectModel:
        """Tune and fit one chain, defaulting to the final model's chain."""
        return self.fit_chains([chain], **options)[0]

    def fit_chains(self, chains: Iterable[Chain], **options) -> list[EffectModel]:
        """Tune and fit several chains in shared passes over the data."""
        return fit_chains(
            self.train, chains, holdout=self.test, attributes=self.genres, **options
        )


def tuning_set(
    ratings: DataFrame,
    test_ratings: DataFrame,
    movies: DataFrame,
    store: StepStore = store_in_scratch,
) -> TuningSet:
    """Build a `TuningSet` from separate input tables. `movies` must be unique on `movie_id`.

    Each movie then has a single genres value, so checking movie coverage also covers genres.
    """
    rating_keys = [key for key in EFFECT_KEYS if key != "genres"]
    train, test = (
        with_week(rated(df)).select(*rating_keys, "rating")
        for df in (ratings, test_ratings)
    )
    covered_test = store(
        "covered_test", lambda: filter_covered(test, TrainingData(train, rating_keys))
    )
    return TuningSet(train, covered_test, movies.select("movie_id", "genres"))


def penalty_curves(spark: SparkSession, model: EffectModel) -> DataFrame:
    """Return the test RMSE of every penalty tried at each stage, flagging the selected one."""
    return create_small_table(
        spark,
        [
            (
                stage.key,
                index + 1,
                trial.penalty,
                trial.holdout_rmse,
                trial == stage.best,
            )
            for stage in model.stages
            for index, trial in enumerate(stage.trials)
        ],
        "stage STRING, position INT, penalty DOUBLE, rmse DOUBLE, chosen BOOLEAN",
    )


def compute_shrinkage_by_penalty(train: DataFrame, stage: Stage) -> DataFrame:
    """Compute the shrinkage factor `n / (n + penalty)` for each penalty in a stage's grid.

    The factor is averaged over key values and over rows. If it barely changes across the grid, the
    grid is too narrow for this key to be worth tuning.
    """
    candidates = posexplode(lit([float(penalty) for penalty in stage.grid]))
    counts = train.groupBy(stage.key).agg(count("*").alias("n"))
    shrinkage_factor = col("n") / (col("n") + col("penalty"))
    return (
        counts.select("n", candidates.alias("index", "penalty"))
        .groupBy(
            lit(stage.key).alias("stage"),
            (col("index") + 1).alias("position"),
            "penalty",
        )
        .agg(
            avg(shrinkage_factor).alias("kept_per_value"),
            (F.sum(shrinkage_factor * col("n")) / F.sum("n")).alias("kept_per_row"),
        )
    )


def run_joint_grid_search(data: TuningSet) -> DataFrame:
    """Return the test RMSE of every (movie, user) penalty pair, flagging the `best` one.

    Each movie penalty gets its own chain, so the whole grid needs only two aggregations.
    """
    user_stage = Stage("user_id", PENALTY_GRIDS["user_id"])
    models = data.fit_chains(
        (Stage("movie_id", (p,)), user_stage) for p in PENALTY_GRIDS["movie_id"]
    )
    results = [
        (model.stages[0].best.penalty, trial.penalty, trial.holdout_rmse)
        for model in models
        for trial in model.stages[1].trials
    ]
    best_index = argmin_error([error for _, _, error in results])
    return create_small_table(
        data.train.sparkSession,
        [(*result, index == best_index) for index, result in enumerate(results)],
        "movie_penalty DOUBLE, user_penalty DOUBLE, rmse DOUBLE, best BOOLEAN",
    )


def run_ablation(data: TuningSet) -> DataFrame:
    """Return the test RMSE of the full tuned model and of a model retuned without each key.

    An infinite penalty sets a stage's effects to zero. Disabling stages this way gives all five
    chains the same key order, so they share every pass over the data.
    """
    omitted_keys = ("none", *EFFECT_KEYS)
    models = data.fit_chains(
        [
            Stage(s.key, (float("inf"),)) if s.key == omitted else s
            for s in build_tuning_chain()
        ]
        for omitted in omitted_keys
    )
    return create_small_table(
        data.train.sparkSession,
        [
            (omitted, m.errors.holdout_rmse, m.n_holdout)
            for omitted, m in zip(omitted_keys, models)
        ],
        "omitted STRING, rmse DOUBLE, n_test BIGINT",
    )
