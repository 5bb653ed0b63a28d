"""Identify the holdout rows a model can predict: those whose key values all occur in training.

Keys are checked independently, so a user and a movie need not have occurred together.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, get, lit, posexplode

from starcast.defaults import EFFECT_KEYS
from starcast.operators.grouping import aggregate_per_key
from starcast.operators.layout import Layout, bucket_for_lookups
from starcast.operators.lookup import lookup_all
from starcast.operators.sizing import each_fits_broadcast, fits_broadcast_on_disk


class TrainingData(NamedTuple):
    """The training rows and their keys.

    `attributes` is a dimension table with one row per value of the first key. It supplies keys
    missing from `rows`, such as movie genres, so they are looked up per value rather than per row.
    """

    rows: DataFrame
    keys: Sequence[str] = EFFECT_KEYS
    attributes: DataFrame | None = None

    def split_keys(self) -> tuple[list[str], list[str]]:
        """Split the keys into those present in `rows` and those supplied by `attributes`."""
        row_keys = [
            key
            for key in self.keys
            if self.attributes is None or key in self.rows.columns
        ]
        return row_keys, [key for key in self.keys if key not in row_keys]


def is_new(key: str) -> Column:
    """Return a predicate for flagged rows whose value of `key` is unseen in training."""
    return col(_flag_column_name(key))


def is_covered(keys: Sequence[str]) -> Column:
    """Return a predicate for flagged rows whose values of `keys` all occur in training."""
    return ~reduce(or_, map(is_new, keys))


def flag_unseen_keys(df: DataFrame, training: TrainingData) -> DataFrame:
    """Add the flag columns read by `is_new`, scanning the training data once for all keys.

    An aggregation first finds the few unseen values. Only those are joined to `df`, which avoids
    joining the much larger sets of known values.
    """

    def union_key_values(train_df: DataFrame, keys: list[str]) -> DataFrame:
        return df.selectExpr(*keys, "true AS drawn").union(
            train_df.selectExpr(*keys, "false")
        )

    row_keys, attribute_keys = training.split_keys()
    values = _find_unseen_values(
        union_key_values(training.rows, row_keys),
        row_keys,
        all_of=row_keys[0] if attribute_keys else "",
    )
    if attribute_keys:
        known_df = (
            values[row_keys[0]]
            .where("NOT is_new")
            .join(training.attributes, row_keys[0], "left")
        )
        values |= _find_unseen_values(
            union_key_values(known_df, attribute_keys), attribute_keys
        )
    return _join_flags(Layout(df), _build_flag_tables(values))


def flag_unseen_in_sample(sample_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `drawn` rows, flagged as in `flag_unseen_keys` with the rest as training data.

    A large sample may have too many unseen values to broadcast. It is then bucketed for the join,
    so materialize the result before joining it to other tables.
    """
    layout = Layout(sample_df.where("drawn"))
    flag_tables = _build_flag_tables(_find_unseen_values(sample_df, keys))
    if not fits_broadcast_on_disk(layout.rows):
        broadcastable = each_fits_broadcast(list(flag_tables.values()))
        layout = bucket_for_lookups(
            layout,
            [
                key
                for key, can_broadcast in zip(flag_tables, broadcastable)
                if not can_broadcast
            ],
        )
    return _join_flags(layout, flag_tables)


def filter_covered(df: DataFrame, training: TrainingData) -> DataFrame:
    """Return the rows whose key values all occur in the training data."""
    return (
        flag_unseen_keys(df, training)
        .where(is_covered(training.keys))
        .select(*df.columns)
    )


def materialize_known_values(training: TrainingData) -> dict[str, DataFrame]:
    """Materialize each key's distinct training values for reuse across batches."""
    row_keys, attribute_keys = training.split_keys()
    values = aggregate_per_key(training.rows, row_keys, {})
    if attribute_keys:
        enriched_df = values[row_keys[0]].join(training.attributes, row_keys[0], "left")
        values |= aggregate_per_key(enriched_df, attribute_keys, {})
    return values


def flag_unseen_by_lookup(
    df: DataFrame, known_values: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the flag columns read by `is_new`, using the result of `materialize_known_values`."""
    flag_tables = {
        key: values_df.withColumn(_flag_column_name(key), lit(False))
        for key, values_df in known_values.items()
    }
    return lookup_all(df, flag_tables).fillna(
        True, list(map(_flag_column_name, known_values))
    )


def build_coverage_funnel(flagged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the input, dropped and remaining row counts per key, checking the keys in order."""
    covered_counts = [
        count_if(is_covered(keys[: position + 1])) for position in range(len(keys))
    ]
    counts_df = flagged_df.agg(array(count("*"), *covered_counts).alias("remaining"))
    n_before = get("remaining", "index")
    n_after = get("remaining", col("index") + 1)
    return counts_df.select(
        "*", posexplode(lit(list(keys))).alias("index", "stage")
    ).select(
        (col("index") + 1).alias("position"),
        "stage",
        n_before.alias("n_before"),
        (n_before - n_after).alias("n_dropped"),
        n_after.alias("n_after"),
    )


def _find_unseen_values(
    df: DataFrame, keys: Sequence[str], all_of: str = ""
) -> dict[str, DataFrame]:
    """Return each key's values that occur only in `drawn` rows, and all values of key `all_of`."""
    having = f"is_new OR grouped_by = '{all_of}'"
    return aggregate_per_key(df, keys, {"is_new": "every(drawn)"}, having)


def _build_flag_tables(values: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        key: df.where("is_new").toDF(key, _flag_column_name(key))
        for key, df in values.items()
    }


def _join_flags(layout: Layout, flag_tables: Mapping[str, DataFrame]) -> DataFrame:
    return (
        layout.lookup_all(flag_tables)
        .rows.drop("_block")
        .fillna(False, list(map(_flag_column_name, flag_tables)))
    )


def _flag_column_name(key: str) -> str:
    return f"{key}_is_new"
