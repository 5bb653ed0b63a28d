"""Numeric column expressions for ratings, effects and predictions."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, isnan, length, lit, when


def double(value: float | None) -> Column:
    """Return a DOUBLE literal, or a typed null if `value` is None."""
    return lit(value).cast("double")


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum one or more columns from left to right."""
    return reduce(add, columns)


def is_present(value: Column) -> Column:
    """Return true where the value is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def is_finite(value: Column) -> Column:
    """Return true where the value is not null, NaN or infinite."""
    return is_present(value) & (F.abs(value) != float("inf"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp values to [low, high].

    Null and NaN are preserved. `least` and `greatest` would replace them with a bound, masking a
    failed prediction.
    """
    return (
        when(value < low, float(low))
        .when((value > high) & ~isnan(value), float(high))
        .otherwise(value)
    )


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Zero out values within `tolerance` of 0 to suppress floating-point summation error."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def regularized_mean(total: Column, n: Column, penalty: Column | float) -> Column:
    """Compute a mean shrunk towards 0, using `penalty` as a pseudocount of zero-valued rows.

    Returns null for empty groups to distinguish an unknown effect from a zero effect.
    """
    return when(n > 0, total / (n + penalty))


def nearest_half(value: Column) -> Column:
    """Round to the nearest multiple of 0.5, with ties rounding up."""
    return floor(value * 2 + 0.5) / 2


def power_of_two_floor(count: Column) -> Column:
    """Round a positive count down to a power of two, avoiding logarithm rounding errors."""
    return F.pow(lit(2), length(F.bin(count)) - 1).cast("long")
