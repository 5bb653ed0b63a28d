"""Data profiling: table shapes, column statistics and key cardinalities."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from starcast.operators.prepare import append, union_with_source_label

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15
_MERGE_GROUPS = 1024


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row and column counts."""
    return append(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
        )
        for name, df in tables.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and exact row, null and distinct counts.

    Each column is scanned and grouped separately, because multiple distinct counts in one
    aggregation would expand every row once per column.
    """

    def profile_column(position: int, name: str, data_type: str) -> DataFrame:
        value_counts_df = df.groupBy(col(name).alias("value")).count()
        return value_counts_df.agg(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            F.sum("count").alias("n_rows"),
            F.sum(when(isnull("value"), col("count"))).alias("n_null"),
            count("value").alias("n_distinct"),
        )

    profile_df = append(
        profile_column(i, *column) for i, column in enumerate(df.dtypes, 1)
    )
    return profile_df.fillna(0, ["n_rows", "n_null"])


def estimate_cardinality(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Estimate the distinct count of each named column group, counting null as a value.

    Scans the input once and shuffles only HyperLogLog sketches. They are merged in two stages, so
    that no task receives a sketch from every input partition.
    """
    sketches = [
        hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS).alias(name)
        for name, columns in keys.items()
    ]
    grouped = df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    estimates = [hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys]
    wide_df = grouped.agg(count("*").alias("n"), *sketches).agg(
        F.sum("n").alias("n"), *estimates
    )
    cardinality_df = wide_df.unpivot("n", list(keys), "key_name", "n_levels")
    return cardinality_df.selectExpr("key_name", "coalesce(n, 0) AS n_rows", "n_levels")


def compare_distributions(datasets: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Return value frequencies of a low-cardinality column per dataset, including zero counts."""
    values_df = union_with_source_label(
        {name: df.select(column) for name, df in datasets.items()}, "set_name"
    )
    wide_df = values_df.groupBy(column).agg(
        *(count_if(col("set_name") == name).alias(name) for name in datasets)
    )
    dataset_size = F.sum("n").over(Window.partitionBy("set_name"))
    return wide_df.unpivot(column, list(datasets), "set_name", "n").select(
        "set_name",
        column,
        "n",
        dataset_size.alias("n_set"),
        try_divide("n", dataset_size).alias("share"),
    )
