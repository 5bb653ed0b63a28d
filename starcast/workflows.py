"""The end-to-end analysis pipeline and other path-based entry points."""

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from starcast.defaults import HOLDOUT_FRACTION, EFFECT_KEYS, SEED
from starcast.errors import DataCheckError
from starcast.models.effects import EffectModel
from starcast.models.evaluation import (
    ValidationResult,
    summarise_clamping,
    leaderboard,
    filter_tuned_entries,
    validate,
)
from starcast.models.fitting import Settings, build_fixed_chain
from starcast.models.store import load_model, save_model
from starcast.models.tuning import TuningSet, penalty_curves, tuning_set
from starcast.operators.checks import require_same_rows
from starcast.operators.prepare import (
    prepare_for_scoring,
    rated,
    with_catalogue,
    with_week,
)
from starcast.operators.splitting import RatingSplitter, Split, split_ratings
from starcast.session import map_concurrently
from starcast.sources.files import fingerprint
from starcast.sources.scratch import temporary_scratch
from starcast.sources.snapshot import load_snapshot, resume_or_ingest
from starcast.sources.tables import read_with_schema, create_small_table
from starcast.sources.versions import new_version, publish, publish_once, write_table


class ModelComparison(NamedTuple):
    """The final model, the ten-model leaderboard and the test set's `summarise_clamping` row."""

    model: EffectModel
    leaderboard: DataFrame
    clamping: Row


def compare_models(data: TuningSet, settings: Settings = Settings()) -> ModelComparison:
    """Fit the baseline and tuned chains in shared passes, and rank all their stages."""
    baseline, tuned = data.fit_chains(
        [build_fixed_chain(), settings.chain()], bounds=settings.bounds
    )
    clamping = summarise_clamping(tuned, data.keyed_test()).first()
    leaderboard_df = leaderboard(
        data.train.sparkSession, baseline, tuned, clamping.rmse_clamped
    )
    return ModelComparison(tuned, leaderboard_df, clamping)


def analyse(
    snapshot: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    settings: Settings = Settings(),
) -> tuple[ModelComparison, ValidationResult]:
    """Split a snapshot, compare models on the test set and evaluate the final one on validation."""
    split = split_ratings(_select_model_columns(snapshot), fraction, seed)
    comparison = compare_models(_build_tuning_set(split), settings)
    validation = validate(comparison.model, split.validation, allow_uncovered=False)
    n_split = comparison.model.n_train + comparison.model.n_holdout + validation.n
    if n_split != (n_rated := rated(snapshot).count()):
        raise DataCheckError(
            f"The three sets hold {n_split} of the snapshot's {n_rated} ratings"
        )
    return comparison, validation


@temporary_scratch()
def run_analysis(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    settings: Settings = Settings(),
) -> DataFrame:
    """Analyse the two text exports and return the leaderboard plus the final validation error.

    Writes `snapshot`, `quarantine`, `model` and `results` under `output`. A restart reuses the
    snapshot if it is complete and the exports have not changed.
    """
    snapshot = resume_or_ingest(spark, ratings_path, movies_path, output)
    comparison, validation = analyse(snapshot, fraction, seed, settings)
    save_model(spark, comparison.model, f"{output}/model")
    n_test = comparison.model.n_holdout
    rows = [
        (i, label, "test", rmse, n_test, 0)
        for i, label, rmse in comparison.leaderboard.collect()
    ]
    rows.append(
        (
            len(rows) + 1,
            "final",
            "validation",
            validation.rmse,
            validation.n,
            validation.n_missing,
        )
    )
    schema = "position INT, model STRING, holdout STRING, rmse DOUBLE, n BIGINT, n_missing BIGINT"
    return publish(
        create_small_table(spark, rows, schema).coalesce(1), f"{output}/results"
    )


@temporary_scratch()
def run_report(
    spark: SparkSession,
    snapshot_folder: str,
    output: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute the report metrics from a stored snapshot alone, as (section, item, figure) rows.

    Writes `penalty_curves`, `leaderboard`, `regularised_models` and `figures` under `output`.
    """
    snapshot = load_snapshot(spark, snapshot_folder)
    (model, leaderboard_df, clamping), validation = analyse(
        snapshot, fraction, seed, settings
    )
    sections = {
        "snapshot": {"rows": snapshot.count(), "columns": len(snapshot.columns)},
        "split": {
            "train": model.n_train,
            "test": model.n_holdout,
            "validation": validation.n,
        },
        "model": {"mu": model.mu},
        "penalty": {stage.key: stage.best.penalty for stage in model.stages},
        "test_rmse": {
            str(entry.position): entry.rmse for entry in leaderboard_df.collect()
        },
        "test_range": {"min": clamping.min_prediction, "max": clamping.max_prediction},
        "validation": {
            "rmse": validation.rmse,
            "rows": validation.n,
            "missing": validation.n_missing,
        },
    }
    metrics = [
        (name, *entry)
        for name, section in sections.items()
        for entry in section.items()
    ]
    tables = {
        "penalty_curves": penalty_curves(spark, model),
        "leaderboard": leaderboard_df,
        "regularised_models": filter_tuned_entries(leaderboard_df),
        "figures": create_small_table(
            spark, metrics, "section STRING, item STRING, figure DOUBLE"
        ),
    }
    published_tables = map_concurrently(
        spark,
        lambda name: publish(tables[name].coalesce(1), f"{output}/{name}"),
        tables,
    )
    return published_tables[-1]


@temporary_scratch()
def compare_test_fractions(
    snapshot: DataFrame, fractions: tuple[float, ...] = (0.1, 0.5), seed: int = SEED
) -> DataFrame:
    """Tune a model for each test fraction and evaluate them all on the same validation set."""
    splitter = RatingSplitter(_select_model_columns(snapshot), seed=seed)

    def evaluate_fraction(fraction: float) -> tuple:
        split = splitter.split(fraction)
        model = _build_tuning_set(split).fit()
        test = validate(model, split.test)
        validation = validate(model, split.validation)
        return fraction, model.n_train, test.n, test.rmse, validation.n, validation.rmse

    return create_small_table(
        snapshot.sparkSession,
        map_concurrently(snapshot.sparkSession, evaluate_fraction, fractions),
        "test_fraction DOUBLE, n_train BIGINT, n_test BIGINT, test_rmse DOUBLE,"
        " n_validation BIGINT, validation_rmse DOUBLE",
    )


@temporary_scratch()
def train(
    spark: SparkSession,
    ratings_path: str,
    test_path: str,
    movies_path: str,
    output: str,
    settings: Settings = Settings(),
    tag: str = "",
) -> EffectModel:
    """Tune the final model on Parquet tables, publish it to `output`/model and load it back.

    Each completed stage is checkpointed in `output`/stages and reused while the input tables, its
    grid and all earlier grids are unchanged, so a restart resumes from the first missing stage.
    The published model version is tagged with `tag`.
    """
    input_fingerprint = fingerprint(spark, [ratings_path, test_path, movies_path])
    chain = settings.chain()

    def checkpoint_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        chain_prefix = (
            chain[: EFFECT_KEYS.index(name) + 1] if name in EFFECT_KEYS else ()
        )
        cache_key = hashlib.sha256(
            repr((input_fingerprint, chain_prefix)).encode()
        ).hexdigest()[:16]
        return publish_once(spark, f"{output}/stages/{name}", cache_key, build)

    ratings, test = (
        read_with_schema(spark, path, "ratings") for path in (ratings_path, test_path)
    )
    data = tuning_set(
        ratings, test, read_with_schema(spark, movies_path, "movies"), checkpoint_stage
    )
    save_model(
        spark,
        data.fit(chain, bounds=settings.bounds, store=checkpoint_stage),
        f"{output}/model",
        tag,
    )
    return load_model(spark, f"{output}/model")


def run_training(
    spark: SparkSession,
    ratings_path: str,
    test_path: str,
    movies_path: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Tune and save the final model, resuming any interrupted run, and return it as a table."""
    return train(
        spark, ratings_path, test_path, movies_path, output, settings
    ).as_table(spark)


@temporary_scratch()
def run_tuning(
    spark: SparkSession,
    ratings_path: str,
    test_path: str,
    validation_path: str,
    movies_path: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Tune and save the final model, and report each stage's best penalty and the validation error.

    `n` counts the validation ratings that the saved model covers, and `n_clamped` the predictions
    clamped to its bounds. If `at_grid_end` is true, consider extending the penalty grid.
    """
    model = train(spark, ratings_path, test_path, movies_path, output, settings)
    genres = read_with_schema(spark, movies_path, "movies").drop("title")
    validation_df = with_week(
        rated(read_with_schema(spark, validation_path, "ratings"))
    ).drop("rated_at")
    clamping = summarise_clamping(
        model, prepare_for_scoring(validation_df, genres)
    ).first()
    metrics = clamping.n, clamping.n_below + clamping.n_above, clamping.rmse_clamped
    stage_rows = [
        (
            stage.key,
            stage.best.penalty,
            stage.at_grid_end,
            stage.best.holdout_rmse,
            *metrics,
        )
        for stage in model.stages
    ]
    return create_small_table(
        spark,
        stage_rows,
        "stage STRING, penalty DOUBLE, at_grid_end BOOLEAN, test_rmse DOUBLE,"
        " n BIGINT, n_clamped BIGINT, validation_rmse DOUBLE",
    )


@temporary_scratch()
def run_prediction(
    spark: SparkSession,
    model_folder: str,
    requests_path: str,
    movies_path: str,
    output: str,
) -> DataFrame:
    """Score every request with a saved model; uncovered requests get a null prediction.

    Predictions are committed to `output`/predictions only if no request was dropped or duplicated.
    """
    requests = read_with_schema(spark, requests_path, "score_requests")
    genres = read_with_schema(spark, movies_path, "movies").drop("title")
    enriched_df = with_catalogue(with_week(requests, "asked_for"), genres, reuse=True)
    scored_df = load_model(spark, model_folder).predict(enriched_df)
    with new_version(spark, f"{output}/predictions") as path:
        stored_df = write_table(
            scored_df.select("request_id", "raw_prediction", "prediction"), path
        )
        require_same_rows(requests.select("request_id"), stored_df, "The predictions")
    return stored_df


def _build_tuning_set(split: Split) -> TuningSet:
    """Build a tuning set from a split without materializing the training rows.

    They are a filter over stored data, so fitting copies them only if it needs blocks.
    """
    return TuningSet(split.train.select(*EFFECT_KEYS, "rating"), split.test)


def _select_model_columns(snapshot: DataFrame) -> DataFrame:
    """Select the model columns of the rated rows, pruning the unused title before the split."""
    return with_week(rated(snapshot)).select(*EFFECT_KEYS, "rating", "rated_at")
