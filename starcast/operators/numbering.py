"""Row numbering that avoids moving a whole table or a large group into a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from starcast.operators.lookup import lookup_all
from starcast.session import map_concurrently, shuffle_partitions
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_small_table

# Maximum number of rows that one input row is exploded into per chunk.
_MAX_REPEATS_PER_CHUNK = 10_000


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number following the total order given by `order_by`.

    Rows are range-partitioned, numbered within each partition and materialized. A per-partition
    offset, based on the sizes of the preceding partitions, then makes the numbers global.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets_df = create_small_table(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(partition_stats, starts)
        ],
        "_part INT, _shift BIGINT",
    )
    row_number = (col("_serial") + col("_shift")).alias(output_col)
    return sorted_df.join(broadcast(offsets_df), "_part").select(
        *df.columns, row_number
    )


def factorize(df: DataFrame, code_cols: Mapping[str, str]) -> DataFrame:
    """Encode each key as dense 1-based codes in sort order, in the column named by `code_cols`.

    Null keys get a null code.
    """

    def build_code_table(key: str) -> DataFrame:
        return materialize(
            add_row_numbers(df.select(key).dropna().distinct(), [key], code_cols[key])
        )

    return lookup_all(
        df,
        dict(
            zip(
                code_cols,
                map_concurrently(df.sparkSession, build_code_table, code_cols),
            )
        ),
    )


def repeat_rows(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Repeat each row by its positive count in `count_col`, numbering the copies from 1.

    Large counts are first split into chunks, which are distributed across tasks.
    """
    count, start = col(count_col), col("_start")
    single_chunk_df = df.where(count <= _MAX_REPEATS_PER_CHUNK).withColumn(
        "_start", lit(1).cast("long")
    )
    multi_chunk_df = (
        df.where(count > _MAX_REPEATS_PER_CHUNK)
        .withColumn(
            "_start", explode(sequence(lit(1), count, lit(_MAX_REPEATS_PER_CHUNK)))
        )
        .repartition(shuffle_partitions(df.sparkSession), "_start", *df.columns)
    )
    copy_numbers = sequence(start, least(start + (_MAX_REPEATS_PER_CHUNK - 1), count))
    return (
        single_chunk_df.union(multi_chunk_df)
        .withColumn(output_col, explode(copy_numbers))
        .drop("_start", count_col)
    )


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Number the duplicates of each distinct row from 1, making every row unique."""
    return repeat_rows(
        df.groupBy(df.columns).agg(F.count("*").alias("_times")), "_times", output_col
    )


def take_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows with a leading 1-based `position`. Each task emits at most `n`."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(n).select(position.alias("position"), *df.columns)
    )


def take_top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their 1-based `position`.

    Spark also applies the limit before the shuffle, so no task receives an entire large group.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)
