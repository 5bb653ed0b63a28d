"""Backfitting: iteratively refit each key's effects against the latest effects of the other keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, sqrt

from starcast.defaults import EFFECT_KEYS, PENALTY
from starcast.functions.numeric import sum_columns, double, regularized_mean
from starcast.models.effects import EffectModel, FittedStage, effect_column
from starcast.operators.layout import Blocks, Layout, bucket_for_lookups
from starcast.operators.prepare import append
from starcast.operators.sizing import fits_broadcast
from starcast.sources.scratch import ScratchGenerations, materialize


class BackfitResult(NamedTuple):
    """The refined model, and a table of the training RMSE after each pass."""

    model: EffectModel
    history: DataFrame


def backfit(
    train: DataFrame | Layout,
    keys: Sequence[str] = EFFECT_KEYS,
    penalty: float = PENALTY,
    passes: int = 5,
) -> BackfitResult:
    """Refit the keys in order, `passes` times. The first pass is the ordinary one-pass fit.

    Effects too large to broadcast are co-partitioned with the rows' blocks on each update, so a pass
    shuffles effects but not ratings. Inputs too small for blocks are materialized with those effects
    joined in.
    """
    rows = bucket_for_lookups(train.select(*keys, "rating"), keys)
    mu, n_train = rows.rows.agg(avg("rating"), count("*")).first()
    fitted: dict[str, DataFrame] = {}
    lookup_tables: dict[str, DataFrame] = {}
    history = []
    row_scratch = ScratchGenerations()
    effect_scratch = {key: ScratchGenerations() for key in keys}
    for pass_no in range(1, passes + 1):
        for key in keys:
            lookup_tables.pop(key, None)
            other_effects = [effect_column(other) for other in fitted if other != key]
            residual = (
                col("rating") - sum_columns([double(mu), *other_effects])
            ).alias("residual")
            base_rows = rows.drop(*(f"{other}_effect" for other in lookup_tables))
            refitted = _refit_effects(
                base_rows.lookup_all(lookup_tables, select=[key, residual]),
                key,
                penalty,
            )
            is_last = key == keys[-1]
            fitted[key] = rows.store(
                refitted if is_last else refitted.drop("squared_error")
            )
            effects = {
                key: fitted[key].select(key, col("effect").alias(f"{key}_effect"))
            }
            if isinstance(rows, Blocks):
                with effect_scratch[key].next():
                    lookup_tables |= rows.deal(effects, reuse=True)
            elif fits_broadcast(effects[key]):
                lookup_tables |= effects
            else:
                with row_scratch.next():
                    rows = Layout(
                        materialize(rows.drop(f"{key}_effect").lookup_all(effects).rows)
                    )
        history.append(_compute_training_rmse(fitted[keys[-1]], pass_no))
    stages = (
        FittedStage.untuned(key, fitted[key].drop("squared_error"), penalty)
        for key in keys
    )
    return BackfitResult(
        EffectModel(mu, n_train, stages=tuple(stages)), append(history)
    )


def _refit_effects(residuals: Layout, key: str, penalty: float) -> DataFrame:
    """Compute each key value's updated effect and the residual sum of squares after applying it."""
    total, n = F.sum("residual"), count("*")
    effect = regularized_mean(total, n, penalty)
    squared_error = F.sum(col("residual") * col("residual")) + effect * (
        n * effect - 2 * total
    )
    return residuals.aggregate(
        [key],
        effect.alias("effect"),
        n.alias("n"),
        squared_error.alias("squared_error"),
    )


def _compute_training_rmse(last_stage: DataFrame, pass_no: int) -> DataFrame:
    train_rmse = sqrt(greatest(F.sum("squared_error"), lit(0.0)) / F.sum("n"))
    return last_stage.agg(lit(pass_no).alias("pass_no"), train_rmse.alias("train_rmse"))
