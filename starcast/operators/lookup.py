"""Left joins to lookup tables that handle any table size and key skew.

Movie and user tables grow with the ratings, and a single key may hold a third of all rows. The join
strategy therefore depends on the size of each lookup table:

* A table within the session's broadcast threshold is broadcast, avoiding a shuffle.
* If the left side is small, a larger table is pruned to the referenced keys and measured again.
* Otherwise both sides are shuffled, with each hot key salted across several tasks.

All joins are null-safe: null keys match each other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starcast.operators.sizing import (
    each_fits_broadcast,
    fits_broadcast,
    get_integer_columns,
    fits_broadcast_on_disk,
)
from starcast.session import shuffle_partitions
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_small_table

# Fraction of rows sampled to detect hot keys. It affects load balancing, never the result.
_SKEW_SAMPLE_FRACTION = 0.02

# A salt bucket holds at most an average task's row count divided by this number.
_SALT_BUCKETS_PER_TASK = 4


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, *, reuse: bool = False
) -> DataFrame:
    """Left join a lookup table on `key`, leaving its columns null for unmatched rows."""
    return lookup_all(df, {key: lookup_df}, reuse=reuse)


def lookup_all(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    *,
    select: Sequence[Column | str] = ("*",),
    reuse: bool = False,
) -> DataFrame:
    """Left join each lookup table on its own key, then select the requested columns.

    The tables should be scans of stored data, so that their sizes are known. Pass `reuse` if the
    result will be read more than once: it is then materialized if any join required a shuffle.
    """
    joined_df, shuffled = df, False
    broadcastable = each_fits_broadcast(list(tables.values()))
    for (key, lookup_df), can_broadcast in zip(tables.items(), broadcastable):
        if not can_broadcast and fits_broadcast_on_disk(df):
            lookup_df = _prune_lookup_table(lookup_df, df, key)
            can_broadcast = fits_broadcast(lookup_df)
        if can_broadcast:
            joined_df = null_safe_join(joined_df, broadcast(lookup_df), key)
        else:
            joined_df = _salted_join(joined_df, lookup_df, key, find_hot_keys(df, key))
            shuffled = True
    selected_df = joined_df.select(*select)
    return materialize(selected_df) if reuse and shuffled else selected_df


def find_hot_keys(df: DataFrame, key: str, n_tasks: int | None = None) -> DataFrame:
    """Return the skewed key values and the number of salt buckets (`_pieces`) for each.

    Each hot key has more rows than one salt bucket holds, so the result size is bounded by
    `n_tasks` (the shuffle partition count by default) rather than by the input size.
    """
    total_salt_buckets = _SALT_BUCKETS_PER_TASK * (
        n_tasks or shuffle_partitions(df.sparkSession)
    )
    counts_df = (
        df.select(key).sample(_SKEW_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    row_fraction = col("count") / counts_df.agg(F.sum("count")).scalar()
    hot_keys_df = counts_df.select(
        key, ceil(row_fraction * total_salt_buckets).alias("_pieces")
    ).where("_pieces > 1")
    return create_small_table(
        df.sparkSession, hot_keys_df.collect(), hot_keys_df.schema
    )


def _prune_lookup_table(lookup_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    return materialize(
        null_safe_join(lookup_df, df.select(key).distinct(), key, "left_semi")
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys_df: DataFrame
) -> DataFrame:
    """Left join with hot keys salted, replicating their lookup rows to every salt bucket.

    The salt must be deterministic across task retries, so it cannot be random. It includes the
    partition ID so that even exact duplicates are spread across salt buckets.
    """
    n_salts = coalesce(col("_pieces"), lit(1))
    salt = pmod(xxhash64(spark_partition_id(), *get_integer_columns(df)), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1)).alias("_piece")
    left_df = null_safe_join(df, broadcast(hot_keys_df), key).select(
        *df.columns, salt.alias("_salt")
    )
    right_df = null_safe_join(lookup_df, broadcast(hot_keys_df), key).select(
        *lookup_df.columns, all_salts
    )
    # A shuffle hash join avoids sorting if each lookup partition fits in memory. Without either
    # hint, Spark might broadcast the table based on its on-disk size.
    fits_in_memory = fits_broadcast(
        lookup_df, pieces=shuffle_partitions(df.sparkSession)
    )
    right_df = right_df.hint("shuffle_hash" if fits_in_memory else "merge")
    return null_safe_join(
        left_df, right_df, key, also=col("_salt") == col("_piece")
    ).drop("_salt", "_piece")


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str = "left",
    also: Column | None = None,
) -> DataFrame:
    """Join on `key` with null-safe equality, preserving the left side's column order.

    `<=>` hashes a pair of values. For integral keys the longer condition hashes a single value,
    which lets Spark use a hash table that is about twice as fast.
    """
    if isinstance(left_df.schema[key].dataType, IntegralType):
        same_key = expr(
            f"coalesce(`{key}`, 0) = coalesce(_key, 0)"
            f" AND coalesce(`{key}` = _key, `{key}` IS NULL AND _key IS NULL)"
        )
    else:
        same_key = expr(f"`{key}` <=> _key")
    condition = same_key if also is None else same_key & also
    return left_df.join(right_df.withColumnRenamed(key, "_key"), condition, how).drop(
        "_key"
    )
