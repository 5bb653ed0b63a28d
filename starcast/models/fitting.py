"""Sequential fitting and tuning of additive effects, one key per stage.

Each stage assigns every value of its key the effect `sum(residual) / (rows + penalty)`, where the
residual is the target minus the global mean and the effects of earlier stages.

The penalty appears only in that denominator. For a key value with `m` rows whose residuals sum to
`t`, an effect `b` changes the sum of squared errors (SSE) by `m*b*b - 2*b*t`. One aggregation per
stage therefore scores every candidate penalty, and a larger grid needs no extra scan of the ratings.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, col, count, explode, expr, lit, var_pop

from starcast.defaults import EFFECT_KEYS, PENALTY_GRIDS, RATING_BOUNDS
from starcast.errors import DataCheckError
from starcast.functions.numeric import double, regularized_mean
from starcast.models.effects import EffectModel, FittedStage, PenaltyTrial, argmin_error
from starcast.operators.layout import Layout, as_layout, bucket_for_lookups
from starcast.sources.scratch import ScratchGenerations, materialize
from starcast.sources.tables import bind_to_session


class Stage(NamedTuple):
    """A key and the grid of candidate penalties for its effects."""

    key: str
    grid: Sequence[float] = (0.0,)


Chain = Sequence[Stage]

# Persists and returns the output of a named step. It may skip the build if that output exists.
StepStore = Callable[[str, Callable[[], DataFrame]], DataFrame]


def store_in_scratch(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a step in scratch storage. This is the `StepStore` for non-resumable fits."""
    return materialize(build())


def get_keys_through(last_key: str) -> tuple[str, ...]:
    """Return the default effect keys up to and including `last_key`."""
    return EFFECT_KEYS[: EFFECT_KEYS.index(last_key) + 1]


def build_fixed_chain(keys: Iterable[str] = EFFECT_KEYS, penalty: float = 0.0) -> Chain:
    """Build stages that share one fixed penalty. A penalty of 0 gives unregularized group means."""
    return tuple(Stage(key, (penalty,)) for key in keys)


def build_tuning_chain(keys: Iterable[str] = EFFECT_KEYS) -> Chain:
    """Build stages that tune their penalties over the default grids."""
    return tuple(Stage(key, PENALTY_GRIDS[key]) for key in keys)


@dataclass(frozen=True)
class Settings:
    """Per-key overrides of the default penalty grids, and the prediction bounds."""

    grids: Mapping[str, Sequence[float]] = field(default_factory=dict)
    bounds: tuple[float, float] = RATING_BOUNDS

    def __post_init__(self) -> None:
        for key, grid in self.grids.items():
            if (
                key not in EFFECT_KEYS
                or not len(grid)
                or not all(penalty >= 0 for penalty in grid)
            ):
                raise ValueError(
                    f"A grid belongs to one of {EFFECT_KEYS} and has penalties of 0 or more"
                )
        if not self.bounds[0] <= self.bounds[1]:
            raise ValueError("The lower bound must not exceed the upper one")

    def chain(self) -> Chain:
        """Return the stages of the final model."""
        grids = {**PENALTY_GRIDS, **self.grids}
        return tuple(Stage(key, tuple(map(float, grids[key]))) for key in EFFECT_KEYS)


def build_chain_from_model(model: EffectModel) -> Chain:
    """Build a chain from a fitted model, with each stage fixed at its selected penalty."""
    return tuple(Stage(stage.key, (stage.best.penalty,)) for stage in model.stages)


def fit(train: DataFrame | Layout, chain: Chain, **options) -> EffectModel:
    """Fit one chain of stages. See `fit_chains` for the options."""
    return fit_chains(train, [chain], **options)[0]


def fit_chains(
    train: DataFrame | Layout,
    chains: Iterable[Chain],
    *,
    holdout: DataFrame | None = None,
    target: str = "rating",
    bounds: tuple[float, float] = RATING_BOUNDS,
    attributes: DataFrame | None = None,
    store: StepStore = store_in_scratch,
) -> list[EffectModel]:
    """Fit chains that differ only in their grids in shared passes, returning one model per chain.

    Each stage selects the first penalty in its grid with the lowest error on `holdout`, with
    earlier stages frozen, and is kept even if it does not reduce the error. Every key value in the
    holdout must occur in `train`. Rows with a null target are ignored.

    `attributes` has one row per value of the first key and provides the keys missing from `train`,
    such as each movie's genres. They are joined together with the first effects, saving a join.
    """
    chains = list(chains)
    keys = _get_common_keys(chains, tunable=holdout is not None)
    train_keys = [key for key in keys if attributes is None or key in train.columns]
    attribute_keys = [key for key in keys if key not in train_keys]
    rows = _with_holdout_flag(as_layout(train), train_keys, target, held_out=False)
    if holdout is not None:
        holdout_layout = _with_holdout_flag(
            Layout(holdout), train_keys, target, held_out=True
        )
        rows = Layout(rows.result().union(holdout_layout.rows))
    models = [_fit_mean(rows.rows, bounds)] * len(chains)
    lookup_keys = [key for key in keys[:-1] if key in train_keys]

    with closing(ScratchGenerations()) as generations:
        # Residuals (one column per chain) are built lazily, only when a stage is not yet persisted.
        residuals = cache(
            partial(_subtract_mean, rows, lookup_keys, models, generations)
        )
        for stages in zip(*chains):
            key = stages[0].key
            key_attributes = (
                attributes.select(key, *attribute_keys) if attribute_keys else None
            )
            sums = store(
                key, partial(_sum_by_key, residuals, key, len(chains), key_attributes)
            )
            sums = bind_to_session(rows.spark, sums)
            sse_deltas = {} if holdout is None else _compute_error_deltas(sums, stages)
            models = [
                _add_stage(m, i, stages[i], sums, sse_deltas)
                for i, m in enumerate(models)
            ]
            residuals = cache(
                partial(
                    _subtract_stage,
                    residuals,
                    models,
                    sums,
                    attribute_keys,
                    generations,
                )
            )
            attribute_keys = []
    return models


def _get_common_keys(chains: list[Chain], tunable: bool) -> list[str]:
    keys = [stage.key for stage in chains[0]]
    if any([stage.key for stage in chain] != keys for chain in chains):
        raise ValueError(
            "Chains that are fitted together need the same keys in the same order"
        )
    if not tunable and any(len(stage.grid) > 1 for chain in chains for stage in chain):
        raise ValueError("Choosing between penalties takes a holdout")
    return keys


def _with_holdout_flag(
    rows: Layout, keys: list[str], target: str, held_out: bool
) -> Layout:
    target_col = col(target).cast("double")
    return rows.where(target_col.isNotNull()).select(
        *keys, target_col.alias("_target"), lit(held_out).alias("_held_out")
    )


def _fit_mean(rows: DataFrame, bounds: tuple[float, float]) -> EffectModel:
    moments = rows.groupBy("_held_out").agg(
        count("*"), avg("_target"), var_pop("_target")
    )
    stats_by_split = {held_out: stats for held_out, *stats in moments.collect()}
    n_train, mu, train_variance = stats_by_split.get(False, (0, None, None))
    if mu is None or True not in stats_by_split:
        return EffectModel(
            mu,
            n_train,
            baseline=PenaltyTrial(0.0, _safe_sqrt(train_variance)),
            bounds=bounds,
        )
    n_holdout, mean, variance = stats_by_split[True]
    baseline = PenaltyTrial(
        0.0, _safe_sqrt(train_variance), _safe_sqrt(variance + (mean - mu) ** 2)
    )
    return EffectModel(mu, n_train, n_holdout, baseline, bounds=bounds)


def _subtract_mean(
    rows: Layout, keys: list[str], models: list[EffectModel], copies: ScratchGenerations
) -> Layout:
    """Bucket the rows for lookups on `keys` and set each chain's residual to the centred target."""
    centred = col("_target") - double(models[0].mu)
    residuals = {f"_residual_{i}": centred for i in range(len(models))}
    with copies.same():
        return bucket_for_lookups(rows, keys).with_columns(residuals).drop("_target")


def _sum_by_key(
    residuals: Callable[[], Layout],
    key: str,
    n_chains: int,
    attributes: DataFrame | None,
) -> DataFrame:
    """Aggregate row counts and each chain's residual sums by key, for training and holdout rows."""
    agg_exprs = ["count_if(NOT _held_out) AS n", "count_if(_held_out) AS n_holdout"]
    for i in range(n_chains):
        agg_exprs.append(f"sum(if(_held_out, 0D, _residual_{i})) AS train_{i}")
        agg_exprs.append(f"sum(if(_held_out, _residual_{i}, 0D)) AS holdout_{i}")
    sums = residuals().aggregate([key], *map(expr, agg_exprs))
    return sums if attributes is None else sums.join(attributes, key, "left")


def _compute_error_deltas(sums: DataFrame, stages: Sequence[Stage]) -> dict[float, Row]:
    """Compute the change in each chain's training and holdout SSE for every candidate penalty."""
    agg_exprs = ["any(n = 0) AS uncovered"]
    for i in range(len(stages)):
        effect = f"try_divide(train_{i}, n + penalty)"
        for sum_col, count_col in ((f"train_{i}", "n"), (f"holdout_{i}", "n_holdout")):
            agg_exprs.append(
                f"sum({effect} * ({count_col} * {effect} - 2 * {sum_col})) AS {sum_col}"
            )
    penalties = sorted({float(penalty) for stage in stages for penalty in stage.grid})
    candidates = sums.withColumn("penalty", explode(lit(penalties)))
    delta_rows = candidates.groupBy("penalty").agg(*map(expr, agg_exprs)).collect()
    if any(row.uncovered for row in delta_rows):
        raise DataCheckError(f"The holdout has a {stages[0].key} that training lacks")
    return {row.penalty: row for row in delta_rows}


def _add_stage(
    model: EffectModel,
    i: int,
    stage: Stage,
    sums: DataFrame,
    sse_deltas: dict[float, Row],
) -> EffectModel:
    """Return the model for chain `i` with the stage appended at its best penalty."""

    def evaluate_penalty(penalty: float) -> PenaltyTrial:
        if penalty not in sse_deltas:
            return PenaltyTrial(penalty)
        return PenaltyTrial(
            penalty,
            _adjust_rmse(
                model.errors.train_rmse,
                sse_deltas[penalty][f"train_{i}"],
                model.n_train,
            ),
            _adjust_rmse(
                model.errors.holdout_rmse,
                sse_deltas[penalty][f"holdout_{i}"],
                model.n_holdout,
            ),
        )

    trials = tuple(evaluate_penalty(float(penalty)) for penalty in stage.grid)
    best = trials[argmin_error([trial.holdout_rmse for trial in trials])]
    effects = sums.select(
        stage.key, _shrunk_effect(i, best.penalty).alias("effect"), "n"
    )
    return replace(
        model, stages=(*model.stages, FittedStage(stage.key, effects, trials, best))
    )


def _subtract_stage(
    residuals: Callable[[], Layout],
    models: list[EffectModel],
    sums: DataFrame,
    supplied: list[str],
    copies: ScratchGenerations,
) -> Layout:
    """Subtract the latest stage's effects from each chain's residuals and drop the stage's key.

    If this requires a shuffle, the result is materialized in `copies` for the duration of the fit.
    """
    rows, key = residuals(), models[0].stages[-1].key
    effects = [
        _shrunk_effect(i, m.errors.penalty).alias(f"_effect_{i}")
        for i, m in enumerate(models)
    ]
    residual_cols = [
        expr(f"_residual_{i} - _effect_{i} AS _residual_{i}")
        for i in range(len(models))
    ]
    other_cols = [
        name
        for name in rows.columns
        if name != key and not name.startswith("_residual_")
    ]
    lookup_table = sums.select(key, *effects, *supplied)
    with copies.same():
        return rows.lookup_all(
            {key: lookup_table},
            select=[*other_cols, *supplied, *residual_cols],
            reuse=True,
        )


def _shrunk_effect(i: int, penalty: float) -> Column:
    return regularized_mean(col(f"train_{i}"), col("n"), penalty)


def _adjust_rmse(rmse: float | None, sse_delta: float, n: int) -> float | None:
    """Return the RMSE of `n` rows after their SSE changes by `sse_delta`."""
    return None if rmse is None else _safe_sqrt(rmse**2 + sse_delta / n)


def _safe_sqrt(mse: float | None) -> float | None:
    """Take the square root, clamping at 0: rounding can make a perfect fit's MSE slightly negative."""
    return None if mse is None else math.sqrt(max(mse, 0.0))
