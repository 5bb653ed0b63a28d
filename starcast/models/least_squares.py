"""Joint least-squares fit of all effects, which sequential group means only approximate.

There is one coefficient per user and per movie, too many for a solver that keeps them on a single
machine. The conjugate gradient method needs only products with the normal matrix. Each product is
a lookup on the keys followed by a sum per key value, so every vector remains a DataFrame.

With a `Blocks` layout, the optimal effects of the `home` key given the other effects are means
that can be computed within each block. They are eliminated from the iterative solve, which reduces
data movement and iterations. The fitted values are the same, but the effects may be a different,
equally optimal solution.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, var_pop

from starcast.functions.numeric import sum_columns, double
from starcast.models.effects import EffectModel, FittedStage
from starcast.operators.grouping import aggregate_per_key, sum_per_key
from starcast.operators.layout import Blocks, Layout, bucket_for_lookups
from starcast.operators.lookup import null_safe_join, lookup
from starcast.operators.prepare import append
from starcast.sources.scratch import ScratchGenerations, materialize, materialize_all
from starcast.sources.tables import bind_to_session

# A squared error this small is treated as a perfect fit.
_EPSILON = 1e-6


class JointFitResult(NamedTuple):
    """The fitted model (`mu` is the intercept) and its training RMSE before and after each step."""

    model: EffectModel
    train_rmse: list[float]


def fit_jointly(
    train: DataFrame,
    keys: Sequence[str],
    tolerance: float = 1e-10,
    max_steps: int = 1000,
) -> JointFitResult:
    """Minimise the squared error of an intercept plus one effect per key value.

    Scaling each coefficient by its row count (the Jacobi preconditioner) makes rare and hot keys
    converge at similar rates. The solver stops when the squared norm of the scaled gradient is at
    most `tolerance` times the squared error. Small improvements do not imply convergence, because
    weakly connected groups of users cause long plateaus. Raises `RuntimeError` if the solver does
    not converge within `max_steps`.
    """
    rating = col("rating")
    mu, n, variance = train.agg(avg(rating), count("*"), var_pop(rating)).first()
    layout = bucket_for_lookups(
        train.select(*keys, rating), keys if len(keys) > 1 else ()
    )
    solver_keys = [
        key for key in keys if not isinstance(layout, Blocks) or key != layout.home
    ]
    centred = rating - double(mu)
    initial_residuals = _residualise(layout, centred, solver_keys)
    sse = initial_residuals.agg(F.sum(col("value") ** 2)).first()[0]
    sse_history = [n * variance] if n else []
    generations = ScratchGenerations()
    grad_norm_sq = math.inf
    with generations.next():
        columns = "0D AS effect", "n", "value AS gradient", "value / n AS direction"
        state = {
            key: bind_to_session(layout.spark, sums).selectExpr(key, *columns)
            for key, sums in sum_per_key(initial_residuals, solver_keys).items()
        }
    while sse_history and grad_norm_sq > tolerance * max(sse, _EPSILON):
        if len(sse_history) > max_steps:
            raise RuntimeError(f"Least squares has not converged in {max_steps} steps")
        with generations.next():
            state, sse_reduction, grad_norm_sq = _take_conjugate_gradient_step(
                _compute_curvature(layout, state)
            )
        sse = max(sse - sse_reduction, 0.0)
        sse_history.append(sse)
    effects = {key: df.select(key, "effect", "n") for key, df in state.items()}
    if isinstance(layout, Blocks):
        agg_exprs = avg(centred - col("total")).alias("effect"), count("*").alias("n")
        block_effects = _with_total(layout, state, "effect").aggregate(
            [layout.home], *agg_exprs
        )
        effects[layout.home] = layout.store(block_effects)
    stages = tuple(FittedStage.untuned(key, effects[key]) for key in keys)
    return JointFitResult(
        EffectModel(mu, n, stages=stages), [math.sqrt(e / n) for e in sse_history]
    )


def add_group_stage(
    model: EffectModel, key: str, groups: DataFrame, group_key: str
) -> EffectModel:
    """Add a stage for a key that is functionally dependent on another, as genres are on the movie.

    Least squares cannot identify the two effects separately. Each group gets the row-weighted mean
    effect of its members, and each member keeps its deviation from it. Fitted values are unchanged.
    """
    key_effects = next(stage.effects for stage in model.stages if stage.key == key)
    members = materialize(key_effects.join(groups.select(key, group_key), key, "left"))
    mean = F.sum(col("effect") * col("n")) / F.sum("n")
    group_effects = materialize(
        members.groupBy(group_key).agg(mean.alias("effect"), F.sum("n").alias("n"))
    )
    joined_df = lookup(
        members, group_effects.selectExpr(group_key, "effect AS shared"), group_key
    )
    deviations = FittedStage.untuned(
        key, joined_df.selectExpr(key, "effect - shared AS effect", "n")
    )
    stages = [deviations if stage.key == key else stage for stage in model.stages]
    return replace(
        model, stages=(*stages, FittedStage.untuned(group_key, group_effects))
    )


def _with_total(layout: Layout, state: dict[str, DataFrame], vector_col: str) -> Layout:
    """Add a `total` column that sums the state's `vector_col` over each row's key values."""
    tables = {
        key: df.selectExpr(key, f"{vector_col} AS {key}_term")
        for key, df in state.items()
    }
    total = sum_columns(col(f"{key}_term") for key in state)
    return layout.lookup_all(tables, select=[*layout.columns, total.alias("total")])


def _residualise(layout: Layout, value: Column, keys: Sequence[str]) -> DataFrame:
    """Select the keys and `value`, removing the `home` key's effects if the layout is `Blocks`."""
    with_value = layout.with_columns({"value": value})
    residuals = (
        with_value.centred("value") if isinstance(with_value, Blocks) else with_value
    )
    return residuals.rows.select(*keys, "value")


def _compute_curvature(
    layout: Layout, state: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Add each coefficient's `curvature`: the normal matrix times the search direction."""
    row_deltas = _residualise(
        _with_total(layout, state, "direction"), col("total"), list(state)
    )
    sums = aggregate_per_key(row_deltas, list(state), {"curvature": "sum(value)"})
    return materialize_all(
        {key: null_safe_join(df, sums[key], key) for key, df in state.items()}
    )


def _take_conjugate_gradient_step(
    state: dict[str, DataFrame],
) -> tuple[dict[str, DataFrame], float, float]:
    """Take the optimal step along the search direction.

    Returns the next state, the reduction in squared error, and the new scaled gradient's squared norm.
    """
    coefficients = append(df.drop(key) for key, df in state.items())
    grad_norm_sq, curvature, cross_term, quadratic_term = coefficients.selectExpr(
        "sum(gradient * gradient / n)",
        "sum(direction * curvature)",
        "sum(gradient * curvature / n)",
        "sum(curvature * curvature / n)",
    ).first()
    step_size = (
        grad_norm_sq / curvature
        if grad_norm_sq > _EPSILON**3 and curvature > 0
        else 0.0
    )
    next_grad_norm_sq = max(
        grad_norm_sq - 2 * step_size * cross_term + step_size**2 * quadratic_term, 0.0
    )
    beta = next_grad_norm_sq / grad_norm_sq if step_size else 0.0
    effect = f"effect + {step_size}D * direction AS effect"
    gradient = f"gradient - {step_size}D * curvature"
    direction = f"({gradient}) / n + {beta}D * direction AS direction"
    columns = effect, "n", f"{gradient} AS gradient", direction
    next_state = {key: df.selectExpr(key, *columns) for key, df in state.items()}
    return next_state, step_size * grad_norm_sq, next_grad_norm_sq
