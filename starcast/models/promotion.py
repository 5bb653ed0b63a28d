"""Tracking the live model and promoting candidates by comparing them with the incumbent.

Each version in a registry directory points to a complete, saved model. Promotion publishes one such
version atomically, so an interrupted run does not affect readers of the live model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from starcast.functions.metrics import rmse
from starcast.models.effects import EffectModel, argmin_error
from starcast.models.store import (
    read_effect_model,
    read_model_artifacts,
    write_model_artifacts,
)
from starcast.operators.layout import Layout, as_layout
from starcast.sources.tables import create_small_table
from starcast.sources.versions import current_path, new_version

_COMPARISON_SCHEMA = (
    "model STRING, n_train BIGINT, mu DOUBLE, n_test BIGINT, n_uncovered BIGINT, test_rmse DOUBLE,"
    " live BOOLEAN"
)


def promote_model(spark: SparkSession, registry_dir: str, model_path: str) -> None:
    """Promote a saved model to live without a comparison."""
    with new_version(spark, registry_dir) as path:
        write_model_artifacts(spark, path, {"live_model": model_path}, {})


def load_live_model(spark: SparkSession, registry_dir: str) -> EffectModel:
    """Load the model that the registry currently points to."""
    metadata, _ = read_model_artifacts(spark, current_path(spark, registry_dir))
    return read_effect_model(spark, metadata["live_model"])


def compare_and_promote(
    registry_dir: str,
    incumbent_path: str,
    candidate_path: str,
    test: DataFrame | Layout,
    tag: str = "",
) -> None:
    """Promote the saved model with the lower RMSE on all test rows. Ties go to the incumbent."""
    spark = as_layout(test).spark
    paths = {"incumbent": incumbent_path, "candidate": candidate_path}
    models = {name: read_effect_model(spark, path) for name, path in paths.items()}
    rows = [
        (name, model.n_train, model.mu, *_score(model, test))
        for name, model in models.items()
    ]
    winner = list(paths)[argmin_error([row[-1] for row in rows])]
    comparison = create_small_table(
        spark, [(*row, row[0] == winner) for row in rows], _COMPARISON_SCHEMA
    )
    with new_version(spark, registry_dir, tag) as path:
        write_model_artifacts(
            spark,
            path,
            {"live_model": paths[winner]},
            {"contest": comparison.coalesce(1)},
        )


def get_latest_comparison(
    registry_dir: str, validation: DataFrame | Layout
) -> DataFrame:
    """Return both rows of the latest comparison, adding the live model's validation RMSE."""
    spark = as_layout(validation).spark
    _, tables = read_model_artifacts(spark, current_path(spark, registry_dir))
    *_, validation_rmse = _score(load_live_model(spark, registry_dir), validation)
    rows = [
        (*row, validation_rmse if row.live else None)
        for row in tables["contest"].collect()
    ]
    return create_small_table(
        spark, rows, f"{_COMPARISON_SCHEMA}, validation_rmse DOUBLE"
    )


def _score(
    model: EffectModel, rows: DataFrame | Layout
) -> tuple[int, int, float | None]:
    """Return the row count, uncovered row count and RMSE, treating unseen key values as average."""
    rmse_expr = rmse(col("rating"), col("prediction"))
    predictions = model.predict(rows, unseen_as_average=True)
    return predictions.agg(count("*"), count_if(col("n_unseen") > 0), rmse_expr).first()
