"""Unregularized effects fitted for every permutation of their keys.

A step is a prefix of a permutation and represents the effect of its last key given the earlier
ones. All steps of the same length that end in the same key are fitted in a single aggregation.
"""

from collections.abc import Sequence
from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from starcast.defaults import EFFECT_KEYS
from starcast.functions.numeric import double
from starcast.operators.layout import Layout, bucket_for_lookups
from starcast.operators.prepare import union_with_source_label
from starcast.session import map_concurrently
from starcast.sources.tables import create_small_table


def compare_key_orders(
    train: DataFrame | Layout, test: DataFrame, keys: Sequence[str] = EFFECT_KEYS
) -> DataFrame:
    """Return the RMSE of unclamped predictions per `key_order` on training and covered test rows."""
    train = bucket_for_lookups(train.select(*keys, "rating"), keys)
    mu = train.rows.agg(avg("rating")).first()[0]
    centred = (col("rating") - double(mu)).alias("centred")
    tables = _fit_effect_tables(train.select(*keys, centred), keys)
    rmse_exprs = {
        ",".join(o): f"sqrt(avg(pow({_residual_sql(o)}, 2)))"
        for o in permutations(keys)
    }

    def evaluate(layout: Layout) -> DataFrame:
        scored_df = layout.select(*keys, centred).lookup_all(tables).rows
        rmse_row = scored_df.selectExpr(*rmse_exprs.values()).first()
        return create_small_table(
            train.spark, zip(rmse_exprs, rmse_row), "key_order STRING, rmse DOUBLE"
        )

    rmse_by_split = {"train_rmse": evaluate(train), "test_rmse": evaluate(Layout(test))}
    metrics_df = union_with_source_label(rmse_by_split, "role")
    return (
        metrics_df.groupBy("key_order").pivot("role", list(rmse_by_split)).max("rmse")
    )


def _fit_effect_tables(train: Layout, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Fit one table per key, with an effect column for every step that ends in that key."""
    steps, tables = [], {}
    for length in range(1, len(keys) + 1):
        steps += permutations(keys, length)
        fitted_tables = map_concurrently(
            train.spark, partial(_fit_key, train, tables, steps), keys
        )
        tables = dict(zip(keys, fitted_tables))
    return tables


def _fit_key(
    train: Layout, tables: dict[str, DataFrame], steps: list[tuple[str, ...]], key: str
) -> DataFrame:
    """Fit the effects of the steps that end in `key`. They depend only on steps without that key."""
    prior_tables = {
        other_key: table.drop(
            *(_effect_column_name(step) for step in steps if key in step)
        )
        for other_key, table in tables.items()
        if other_key != key
    }
    effects = [
        f"avg({_residual_sql(s[:-1])}) AS {_effect_column_name(s)}"
        for s in steps
        if s[-1] == key
    ]
    return train.store(
        train.lookup_all(prior_tables).aggregate([key], *map(expr, effects))
    )


def _residual_sql(step: tuple[str, ...]) -> str:
    """Build SQL for the residual after a step. It is linear, so it applies to rows and their sums."""
    return " - ".join(
        ["centred", *(_effect_column_name(step[: i + 1]) for i in range(len(step)))]
    )


def _effect_column_name(step: tuple[str, ...]) -> str:
    return "effect_" + "_then_".join(step)
