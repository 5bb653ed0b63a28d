"""Aggregate by several keys in a single pass using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starcast.operators.sizing import fits_broadcast_on_disk
from starcast.sources.scratch import materialize, materialize_all


def aggregate_per_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    having: str = "true",
) -> dict[str, DataFrame]:
    """Return a materialized table per key with its values and the named SQL aggregates.

    `having` filters the groups before they are written. It may reference `grouped_by`, the key name.
    """
    when_clauses = " ".join(f"WHEN grouping({key}) = 0 THEN '{key}'" for key in keys)
    agg_exprs = {"grouped_by": f"CASE {when_clauses} END", **aggregates}
    grouped = df.groupingSets([[key] for key in keys], *keys)
    agg_df = materialize(
        grouped.agg(*(expr(agg_exprs[name]).alias(name) for name in agg_exprs)).where(
            having
        )
    )
    tables = {
        key: agg_df.where(f"grouped_by = '{key}'").select(key, *aggregates)
        for key in keys
    }
    # Materialize a large result separately per key so that its small tables can be broadcast.
    return tables if fits_broadcast_on_disk(agg_df) else materialize_all(tables)


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Return a materialized table per key with each value's row count `n` and non-key column sums."""
    sums = {name: f"sum({name})" for name in df.columns if name not in keys}
    return aggregate_per_key(df, keys, {"n": "count(*)", **sums})
