"""Aggregate metrics for evaluating predictions.

Spark's aggregates skip nulls, so failed predictions on difficult rows could improve a model's
score. These aggregates return null if any input is null or NaN.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, sqrt, when

from starcast.functions.numeric import is_present


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error, or null if any input is missing."""
    error = actual - predicted
    return _null_if_any_missing(error, sqrt(avg(error * error)))


def min_value(value: Column) -> Column:
    """Return the minimum, or null if any input is missing."""
    return _null_if_any_missing(value, F.min(value))


def max_value(value: Column) -> Column:
    """Return the maximum, or null if any input is missing."""
    return _null_if_any_missing(value, F.max(value))


def _null_if_any_missing(value: Column, aggregate: Column) -> Column:
    return when(bool_and(is_present(value)), aggregate)
