"""Model persistence: a JSON manifest of scalar metadata plus one Parquet table per key."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starcast.models.effects import EffectModel, FittedStage, PenaltyTrial
from starcast.session import map_concurrently
from starcast.sources.files import read_small_file, write_small_file
from starcast.sources.versions import list_complete_versions, current_path, new_version

_MANIFEST_FILE = "manifest.json"


def write_model_artifacts(
    spark: SparkSession, path: str, metadata: dict, tables: Mapping[str, DataFrame]
) -> None:
    """Write a model's metadata and named tables under `path`."""
    map_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{path}/{name}"), tables
    )
    schemas = {name: table.schema.toDDL() for name, table in tables.items()}
    manifest = json.dumps({**metadata, "tables": schemas}, indent=2)
    write_small_file(spark, f"{path}/{_MANIFEST_FILE}", manifest)


def read_model_artifacts(
    spark: SparkSession, path: str
) -> tuple[dict, dict[str, DataFrame]]:
    """Read the metadata and tables written by `write_model_artifacts`."""
    metadata = json.loads(read_small_file(spark, f"{path}/{_MANIFEST_FILE}"))
    tables = {
        name: spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in metadata.pop("tables").items()
    }
    return metadata, tables


def write_effect_model(spark: SparkSession, model: EffectModel, path: str) -> None:
    """Write an additive model's mean, bounds, penalties, tuning curves and effects under `path`."""
    metadata = {
        "mu": model.mu,
        "n_train": model.n_train,
        "n_holdout": model.n_holdout,
        "bounds": model.bounds,
        "baseline": model.baseline._asdict(),
        "stages": [
            {
                "key": s.key,
                "best": s.best._asdict(),
                "trials": [t._asdict() for t in s.trials],
            }
            for s in model.stages
        ],
    }
    write_model_artifacts(
        spark, path, metadata, {stage.key: stage.effects for stage in model.stages}
    )


def read_effect_model(spark: SparkSession, path: str) -> EffectModel:
    """Read a model written by `write_effect_model`."""
    metadata, tables = read_model_artifacts(spark, path)
    stages = tuple(
        FittedStage(
            key=stage["key"],
            effects=tables[stage["key"]],
            trials=tuple(PenaltyTrial(**trial) for trial in stage["trials"]),
            best=PenaltyTrial(**stage["best"]),
        )
        for stage in metadata["stages"]
    )
    return EffectModel(
        mu=metadata["mu"],
        n_train=metadata["n_train"],
        n_holdout=metadata["n_holdout"],
        baseline=PenaltyTrial(**metadata["baseline"]),
        stages=stages,
        bounds=tuple(metadata["bounds"]),
    )


def save_model(
    spark: SparkSession, model: EffectModel, model_dir: str, tag: str = ""
) -> None:
    """Publish an additive model atomically. Readers see either the new version or the previous one."""
    with new_version(spark, model_dir, tag) as path:
        write_effect_model(spark, model, path)


def load_model(spark: SparkSession, model_dir: str) -> EffectModel:
    """Load the current version of the additive model in `model_dir`."""
    return read_effect_model(spark, current_path(spark, model_dir))


def load_or_fit_model(
    spark: SparkSession, model_dir: str, fit: Callable[[], EffectModel]
) -> EffectModel:
    """Load the model in `model_dir`, fitting and saving it first if no complete version exists."""
    if not list_complete_versions(spark, model_dir):
        save_model(spark, fit(), model_dir)
    return load_model(spark, model_dir)


def load_or_build_tables(
    spark: SparkSession, tables_dir: str, build: Callable[[], Mapping[str, DataFrame]]
) -> dict[str, DataFrame]:
    """Load the named tables, building and saving them first if no complete version exists."""
    if not list_complete_versions(spark, tables_dir):
        with new_version(spark, tables_dir) as path:
            write_model_artifacts(spark, path, {}, build())
    return read_model_artifacts(spark, current_path(spark, tables_dir))[1]
