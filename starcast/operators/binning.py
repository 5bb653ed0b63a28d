"""Binning of numeric columns into right-closed intervals, for stratified sampling and histograms."""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, percentile_approx

from starcast.functions.numeric import is_finite
from starcast.sources.tables import create_small_table

_QUARTILES = [0.25, 0.5, 0.75]

# (limit, multiplier) pairs: a raw bin width up to limit * 10^k is rounded to multiplier * 10^k.
_NICE_BIN_WIDTHS = (("1.4", 1), ("2.8", 2), ("7", 5), ("10", 10))


def quartile_breaks(rows: DataFrame, column: str) -> list[float]:
    """Return the distinct values among the minimum, the interpolated quartiles and the maximum.

    Use only for low-cardinality columns such as star ratings: value counts are collected to the driver.
    """
    return weighted_quartile_breaks(
        dict(rows.groupBy(column).count().dropna().collect())
    )


def weighted_quartile_breaks(counts: Mapping[float, int]) -> list[float]:
    """Compute `quartile_breaks` from a mapping of values to their counts."""
    values = sorted(counts)
    cum_counts = list(accumulate(counts[value] for value in values))

    def quantile(probability: float) -> float:
        rank = probability * (cum_counts[-1] - 1)
        low, high = (
            values[bisect_right(cum_counts, round_fn(rank))]
            for round_fn in (math.floor, math.ceil)
        )
        return low + (high - low) * (rank % 1)

    return sorted({quantile(p) for p in (0.0, *_QUARTILES, 1.0)}) if values else []


def sketched_quartile_breaks(
    rows: DataFrame, column: str, accuracy: int = 2_500
) -> list[float]:
    """Return approximate quartile breaks for a continuous column.

    The minimum and maximum are exact; the quartiles have a relative rank error of at most 1/accuracy.
    """
    low, quartiles, high = rows.agg(
        F.min(column), percentile_approx(column, _QUARTILES, accuracy), F.max(column)
    ).first()
    return sorted({low, *quartiles, high}) if quartiles else []


def nice_breaks(low: float, high: float, n: int) -> list[float]:
    """Return evenly spaced breaks covering `n` values, 1, 2 or 5 times a power of ten apart.

    Sturges' rule sets the target number of bins. Decimal arithmetic prevents floating-point error
    from putting a boundary value on the wrong side of a break.
    """
    if low == high:
        return [low]
    start = Decimal(repr(low))
    end = Decimal(repr(high))
    raw_width = (end - start) / ((n - 1).bit_length() + 1)
    magnitude = Decimal(1).scaleb(raw_width.adjusted())
    mantissa = round(raw_width / magnitude, 6)
    width = magnitude * next(
        multiplier
        for limit, multiplier in _NICE_BIN_WIDTHS
        if mantissa <= Decimal(limit)
    )
    return [
        float(i * width)
        for i in range(math.floor(start / width), math.ceil(end / width) + 1)
    ]


def assign_bin(value: Column, breaks: Sequence[float]) -> Column:
    """Return the 1-based bin of a value within the breaks. The first bin includes its lower break."""
    bin_number = lit(1)
    for inner_break in breaks[1:-1]:
        bin_number += (value > inner_break).cast("int")
    return bin_number


def count_by_bin(
    rows: DataFrame, column: str, breaks: Sequence[float], **conditions: Column
) -> DataFrame:
    """Return one row per `bin`, including empty bins, with its breaks and row count `n`.

    Each keyword argument adds a count of the bin's rows that satisfy that condition. Rows outside
    the breaks are excluded, and a single break defines one bin containing only that value.
    """
    edges = list(pairwise(breaks)) or [(edge, edge) for edge in breaks]
    bins = create_small_table(
        rows.sparkSession,
        [
            (bin_number, float(low), float(high))
            for bin_number, (low, high) in enumerate(edges, 1)
        ],
        "bin INT, lower_break DOUBLE, upper_break DOUBLE",
    )
    value = col(column)
    in_range_df = rows.where(
        value.between(min(breaks, default=None), max(breaks, default=None))
    )
    counts = in_range_df.groupBy(assign_bin(value, breaks).alias("bin")).agg(
        count("*").alias("n"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return bins.join(counts, "bin", "left").fillna(0, ["n", *conditions])


def histogram(
    rows: DataFrame, column: str, breaks: Sequence[float] | None = None
) -> DataFrame:
    """Count the column's finite values per bin, using `nice_breaks` if no breaks are given."""
    rows = rows.where(is_finite(col(column)))
    if breaks is None:
        low, high, n = rows.agg(F.min(column), F.max(column), count("*")).first()
        breaks = nice_breaks(low, high, n) if n else []
    return count_by_bin(rows, column, breaks)
