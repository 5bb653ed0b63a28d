"""Table size estimates for choosing a join strategy."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

# In-memory slot size per value. Variable-length values also need space for their content.
_SLOT_BYTES = 8


def fits_broadcast_on_disk(df: DataFrame, pieces: int = 1) -> bool:
    """Return whether the on-disk size divided by `pieces` is within the broadcast threshold."""
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_in_bytes) <= _get_broadcast_threshold(df) * pieces


def fits_broadcast(df: DataFrame, pieces: int = 1) -> bool:
    """Return whether the in-memory size divided by `pieces` is within the broadcast threshold.

    The threshold is the session's spark.sql.autoBroadcastJoinThreshold. Repetitive values can
    decompress to hundreds of times their on-disk size, so a table that passes the on-disk check
    is also scanned to estimate its size in memory.
    """
    return each_fits_broadcast([df], pieces)[0]


def each_fits_broadcast(dfs: Sequence[DataFrame], pieces: int = 1) -> list[bool]:
    """Evaluate `fits_broadcast` for several DataFrames in a single job."""

    def build_size_check(index: int, df: DataFrame) -> DataFrame:
        renamed_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
        memory_bytes = F.sum(
            _estimate_bytes(
                [(col(field.name), field.dataType) for field in renamed_df.schema]
            )
        )
        fits = zeroifnull(memory_bytes) <= _get_broadcast_threshold(df) * pieces
        return renamed_df.coalesce(pieces).agg(lit(index), fits)

    size_checks = [
        build_size_check(i, df)
        for i, df in enumerate(dfs)
        if fits_broadcast_on_disk(df, pieces)
    ]
    fits_by_index = (
        dict(reduce(DataFrame.union, size_checks).collect()) if size_checks else {}
    )
    return [fits_by_index.get(index, False) for index in range(len(dfs))]


def fixed_width_fits_broadcast(df: DataFrame, n_values: int) -> bool:
    """Return whether `n_values` fixed-width values are within the session's broadcast threshold."""
    return n_values * _SLOT_BYTES <= _get_broadcast_threshold(df)


def get_integer_columns(df: DataFrame) -> list[str]:
    """Return the integer column names, for use as repartition keys.

    Integers are cheap to hash and, unlike doubles, deterministic across retries.
    """
    return [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_bytes(typed_columns: list[tuple[Column, DataType]]) -> Column:
    """Estimate the combined in-memory size of the given columns, in bytes per row."""
    total = lit(_SLOT_BYTES * len(typed_columns)).cast("long")
    for column, data_type in typed_columns:
        if isinstance(data_type, StringType | BinaryType):
            total += zeroifnull(octet_length(column))
        elif isinstance(data_type, StructType):
            total += _estimate_bytes(
                [(column[field.name], field.dataType) for field in data_type]
            )
        elif isinstance(data_type, ArrayType):
            total += _estimate_array_bytes(column, data_type.elementType)
        elif isinstance(data_type, MapType):
            total += _estimate_array_bytes(map_keys(column), data_type.keyType)
            total += _estimate_array_bytes(map_values(column), data_type.valueType)
    return total


def _estimate_array_bytes(array: Column, element_type: DataType) -> Column:
    zero = lit(0).cast("long")
    return zeroifnull(
        aggregate(
            array, zero, lambda acc, x: acc + _estimate_bytes([(x, element_type)])
        )
    )
