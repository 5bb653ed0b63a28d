"""Data layouts that support repeated joins and aggregations with at most one shuffle of the rows.

Joining a lookup table too large to broadcast normally shuffles every row, and a model fit needs
many such joins. Instead, the rows are written once, bucketed by their highest-cardinality key:

* Lookup rows are replicated to the buckets that reference them, so the joins are co-partitioned.
* Sums by the bucket key need no shuffle, and other sums shuffle one row per bucket and value.
* Rows with a hot bucket key value are salted across all buckets to prevent skew.

Each bucket has a bounded row count, which also bounds its share of any replicated lookup table.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from starcast.operators.lookup import find_hot_keys, null_safe_join, lookup_all
from starcast.operators.sizing import (
    each_fits_broadcast,
    get_integer_columns,
    fits_broadcast_on_disk,
    fixed_width_fits_broadcast,
)
from starcast.session import copy_session
from starcast.sources.scratch import materialize, materialize_in_buckets
from starcast.sources.tables import bind_to_session

# These sizes affect cost and memory, never the result. Small inputs are not worth bucketing.
_BLOCK_ROWS = 6_000_000
_MIN_ROWS = 20_000

# Grouping by user and movie keeps nearly a whole bucket in memory, so those buckets are smaller.
_PAIR_BLOCK_ROWS = 4_000_000

# A typical lookup table has a key and four numeric columns.
_TABLE_COLUMNS = 5

_BUCKETING_CONF = {
    # Allow tables partitioned by `_block` to be joined on `_block` and a key without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Fewer buckets than this are written directly. With more, each is shuffled to its own task.
    "spark.sql.maxConcurrentOutputFileWriters": "129",
}


@dataclass(frozen=True)
class Layout:
    """An unbucketed DataFrame, suitable for small inputs or low-cardinality keys."""

    rows: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The session of the source DataFrame."""
        return self.rows.sparkSession

    @property
    def columns(self) -> list[str]:
        """The column names, excluding the internal `_block` column."""
        return [name for name in self.rows.columns if name != "_block"]

    def select(self, *columns: Column | str) -> "Layout":
        """Select columns, preserving the layout."""
        return replace(self, rows=self.rows.select(*columns))

    def with_columns(self, columns: Mapping[str, Column]) -> "Layout":
        """Add or replace columns, preserving the layout."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def drop(self, *columns: str) -> "Layout":
        """Drop columns, preserving the layout."""
        return replace(self, rows=self.rows.drop(*columns))

    def where(self, condition: Column) -> "Layout":
        """Filter rows, preserving the layout."""
        return replace(self, rows=self.rows.where(condition))

    def lookup_all(
        self,
        tables: Mapping[str, DataFrame],
        *,
        select: Sequence[Column | str] = ("*",),
        reuse: bool = False,
    ) -> "Layout":
        """Left join the lookup tables using `lookup.lookup_all`."""
        return Layout(lookup_all(self.rows, tables, select=select, reuse=reuse))

    def aggregate(self, keys: Sequence[str], *aggregates: Column) -> DataFrame:
        """Group by `keys` and aggregate. The caller should materialize the result."""
        return self.rows.groupBy(*keys).agg(*aggregates)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame derived from this layout and bind it to the source session."""
        return bind_to_session(self.spark, materialize(df))

    def store_for_lookup(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Materialize a lookup table for joins with this layout. May add a `_depot` column."""
        return self.store(lookup_df)

    def deliver(self, df: DataFrame) -> DataFrame:
        """Return a derived DataFrame for use outside this layout, materializing it only if needed."""
        return df

    def result(self) -> DataFrame:
        """Return the rows as a plain DataFrame."""
        return self.rows


@dataclass(frozen=True)
class Blocks(Layout):
    """A DataFrame bucketed by `_block` and read in a copy of the `owner` session.

    `labels` holds one `_block` value per bucket. `home` is the bucket key, and `hot` lists its
    salted values. For other keys, `routes` maps each value to the `_blocks` that contain it. These
    routing tables are bucketed by `_depot`, a hash of the key, to co-locate them with lookup tables.
    """

    owner: SparkSession
    home: str
    buckets: int
    labels: Sequence[int]
    hot: Sequence
    routes: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.owner

    def select(self, *columns: Column | str) -> "Blocks":
        selected_df = self.rows.select(*columns)
        bucketed_df = (
            selected_df
            if "_block" in selected_df.columns
            else self.rows.select(*columns, "_block")
        )
        return replace(self, rows=bucketed_df)

    def lookup_all(
        self,
        tables: Mapping[str, DataFrame],
        *,
        select: Sequence[Column | str] = ("*",),
        reuse: bool = False,
    ) -> "Blocks":
        """Left join tables, possibly already replicated. `reuse` materializes only the replicas."""
        joined_df = self.rows
        same_bucket = col("_block") == col("_dealt_to")
        for key, lookup_df in self.deal(tables, reuse=reuse).items():
            if "_block" in lookup_df.columns:
                replicated_df = lookup_df.withColumnRenamed("_block", "_dealt_to").hint(
                    "shuffle_hash"
                )
                joined_df = null_safe_join(
                    joined_df, replicated_df, key, also=same_bucket
                ).drop("_dealt_to")
            else:
                joined_df = null_safe_join(
                    joined_df, broadcast(lookup_df.drop("_depot")), key
                )
        return replace(self, rows=joined_df).select(*select)

    def deal(
        self, tables: Mapping[str, DataFrame], *, reuse: bool
    ) -> dict[str, DataFrame]:
        """Replicate rows of tables too large to broadcast to each bucket that references them."""
        prepared_tables = dict(tables)
        pending_keys = [
            key
            for key, lookup_df in tables.items()
            if "_block" not in lookup_df.columns
        ]
        for key, can_broadcast in zip(
            pending_keys, each_fits_broadcast([tables[key] for key in pending_keys])
        ):
            if can_broadcast:
                continue
            replicated_df = self._copies(
                bind_to_session(self.rows.sparkSession, tables[key]), key
            )
            if reuse:
                prepared_tables[key] = materialize_in_buckets(
                    replicated_df, "_block", self.buckets
                )
            else:
                prepared_tables[key] = replicated_df.repartition(self.buckets, "_block")
        return prepared_tables

    def aggregate(self, keys: Sequence[str], *aggregates: Column) -> DataFrame:
        if self.home not in keys:
            return super().aggregate(keys, *aggregates)
        local_agg_df = (
            self.rows.where(~self._is_hot()).groupBy(*keys, "_block").agg(*aggregates)
        )
        hot_agg_df = self.rows.where(self._is_hot()).groupBy(*keys).agg(*aggregates)
        return local_agg_df.drop("_block").union(hot_agg_df)

    def store_for_lookup(self, lookup_df: DataFrame, key: str) -> DataFrame:
        labeled_df = bind_to_session(self.rows.sparkSession, lookup_df).withColumn(
            "_depot", self._own(key)
        )
        return materialize_in_buckets(labeled_df, "_depot", self.buckets)

    def deliver(self, df: DataFrame) -> DataFrame:
        return self.store(df)

    def result(self) -> DataFrame:
        return self.store(self.rows.drop("_block"))

    def centred(self, column: str) -> "Blocks":
        """Mean-center a column within each value of the bucket key."""
        df = self.rows
        mean = avg(column).over(Window.partitionBy(self.home, "_block"))
        if self.hot:
            hot_means_df = (
                df.where(self._is_hot())
                .groupBy(self.home)
                .agg(avg(column).alias("_mean"))
            )
            df = null_safe_join(df, broadcast(hot_means_df), self.home)
            mean = coalesce("_mean", mean)
        return replace(
            self, rows=df.withColumn(column, col(column) - mean).drop("_mean")
        )

    def _copies(self, lookup_df: DataFrame, key: str) -> DataFrame:
        if key == self.home:
            target_buckets = when(self._is_hot(), self._labels()).otherwise(
                array(self._own(key))
            )
            return lookup_df.withColumn("_block", explode(target_buckets)).drop(
                "_depot"
            )
        routes_df = self.routes[key] if key in self.routes else self._routes(key)
        routes_df = self._at_depots(routes_df, key).withColumnRenamed(
            "_depot", "_start"
        )
        same_bucket = col("_depot") == col("_start")
        lookup_df = self._at_depots(lookup_df, key)
        routed_df = null_safe_join(
            lookup_df, routes_df.hint("shuffle_hash"), key, "inner", same_bucket
        )
        return routed_df.select(
            *lookup_df.columns, explode("_blocks").alias("_block")
        ).drop("_depot")

    def _at_depots(self, df: DataFrame, key: str) -> DataFrame:
        if "_depot" in df.columns:
            return df
        return df.withColumn("_depot", self._own(key)).repartition(
            self.buckets, "_depot"
        )

    def _own(self, key: str) -> Column:
        """Return the bucket label that the key's value hashes to."""
        return self._label(xxhash64(col(key).cast(self.rows.schema[key].dataType)))

    def _routes(self, key: str) -> DataFrame:
        key_buckets_df = self.rows.select(key, "_block").distinct()
        return (
            key_buckets_df.repartition(key)
            .groupBy(key)
            .agg(collect_list("_block").alias("_blocks"))
        )

    def _placed(self, routing_keys: Sequence[str]) -> "Blocks":
        """Bucket and materialize the rows, along with a routing table for each given key."""
        salt = xxhash64(spark_partition_id(), *get_integer_columns(self.rows))
        bucket_label = self._label(
            when(self._is_hot(), salt).otherwise(xxhash64(self.home))
        )
        bucketed_df = materialize_in_buckets(
            self.rows.withColumn("_block", bucket_label), "_block", self.buckets
        )
        layout = replace(self, rows=bucketed_df)
        routes = {
            key: layout.store_for_lookup(layout._routes(key), key)
            for key in routing_keys
        }
        return replace(layout, routes=routes)

    def _is_hot(self) -> Column:
        key_col = col(self.home)
        hot_values = [value for value in self.hot if value is not None]
        return coalesce(key_col.isin(hot_values), lit(False)) | (
            key_col.isNull() & lit(None in self.hot)
        )

    def _labels(self) -> Column:
        return expr(f"array({', '.join(map(str, self.labels))})")

    def _label(self, hash_col: Column) -> Column:
        return get(self._labels(), pmod(hash_col, lit(len(self.labels))).cast("int"))


def as_layout(data: DataFrame | Layout) -> Layout:
    """Wrap a DataFrame in a `Layout`, or return an existing layout unchanged."""
    return data if isinstance(data, Layout) else Layout(data)


def bucket_by_user_movie(df: DataFrame) -> Layout:
    """Prepare for grouping by user and movie, where partial aggregation barely reduces the data."""
    return bucket_for_lookups(df, ["user_id"], block_rows=_PAIR_BLOCK_ROWS)


def bucket_for_lookups(
    data: DataFrame | Layout,
    keys: Sequence[str],
    bucket_key: str | None = None,
    block_rows: int = _BLOCK_ROWS,
) -> Layout:
    """Bucket the data for joins on `keys` if any key has too many distinct values to broadcast.

    `bucket_key` defaults to the highest-cardinality key. Bucketed input is returned unchanged.
    """
    layout = as_layout(data)
    df, spark = layout.rows, layout.spark
    if isinstance(layout, Blocks) or not keys or fits_broadcast_on_disk(df):
        return layout
    n_rows, *distinct_counts = df.agg(
        count("*"), *map(approx_count_distinct, keys)
    ).first()
    cardinalities = dict(zip(keys, distinct_counts))
    large_keys = [
        key
        for key in keys
        if not fixed_width_fits_broadcast(df, cardinalities[key] * _TABLE_COLUMNS)
    ]
    if n_rows < _MIN_ROWS or not large_keys:
        return layout
    bucket_key, parallelism = (
        bucket_key or max(large_keys, key=cardinalities.get),
        spark.sparkContext.defaultParallelism,
    )
    n_buckets = parallelism * math.ceil(n_rows / parallelism / block_rows)
    candidates_df = spark.range(32 * n_buckets, numPartitions=1)
    label_by_bucket = dict(
        candidates_df.selectExpr(f"pmod(hash(int(id)), {n_buckets})", "id").collect()
    )
    hot_values = [row[0] for row in find_hot_keys(df, bucket_key, n_buckets).collect()]
    rebound_df = bind_to_session(copy_session(spark, _BUCKETING_CONF), df)
    bucketed_layout = Blocks(
        rebound_df,
        spark,
        bucket_key,
        n_buckets,
        list(label_by_bucket.values()),
        hot_values,
    )
    return bucketed_layout._placed([key for key in large_keys if key != bucket_key])
