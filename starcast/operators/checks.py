"""Consistency checks that jobs run on their own output."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright, xxhash64, zeroifnull

from starcast.errors import DataCheckError


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum aggregate that sums the row hashes."""
    row_hash = shiftright(xxhash64(*columns), 16).cast("decimal(18, 0)")
    return zeroifnull(F.sum(row_hash)).alias("checksum")


def compute_fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with a content hash, `token`, independent of row order and file layout."""
    return df.agg(F.hex(xxhash64(count("*"), checksum(df.columns))).alias("token"))


def require_same_rows(expected_df: DataFrame, actual_df: DataFrame, label: str) -> None:
    """Raise `DataCheckError` unless both DataFrames have the same rows, including duplicates.

    Compares row counts and checksums, which takes one scan of each and shuffles no rows.
    """
    require_count_and_checksum(
        expected_df,
        *actual_df.agg(count("*"), checksum(expected_df.columns)).first(),
        label,
    )


def require_count_and_checksum(
    expected_df: DataFrame, actual_count: int, actual_checksum: Decimal, label: str
) -> None:
    """Raise `DataCheckError` unless the row count and `checksum` match those of `expected_df`."""
    expected_count, expected_checksum = expected_df.agg(
        count("*"), checksum(expected_df.columns)
    ).first()
    if (
        count_diff := actual_count - expected_count
    ) or actual_checksum != expected_checksum:
        raise DataCheckError(
            f"{label}: rows were lost, doubled or changed ({count_diff:+d} in all)"
        )
