"""Tests for global row numbering, row replication and binning."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, spark_partition_id

from starcast.operators import binning, numbering
from starcast.sources.tables import create_small_table
from tests.support import row_counts, executed_plan


def make_single_column_df(spark, values, data_type="DOUBLE"):
    return create_small_table(spark, [(value,) for value in values], f"x {data_type}")


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = numbering.add_row_numbers(
        session.range(5000).repartition(5), [desc("id")], "place"
    )
    assert row_counts(numbered) == Counter(
        (value, 5000 - value) for value in range(5000)
    )


def test_factorize_uses_numeric_order_and_skips_nulls(spark):
    encoded = numbering.factorize(
        make_single_column_df(spark, [10, 9, None, 2**40, 9], "BIGINT"), {"x": "code"}
    )
    assert row_counts(encoded) == {
        (9, 1): 2,
        (10, 2): 1,
        (2**40, 3): 1,
        (None, None): 1,
    }


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    df = create_small_table(
        spark, [("few", 2), ("many", 100_001)], "name STRING, times BIGINT"
    )
    repeated = numbering.repeat_rows(df, "times", "copy")
    with_partition_id = repeated.withColumn("task", spark_partition_id())
    aggs = [
        count("*"),
        count_distinct("copy"),
        F.max("copy"),
        count_distinct("task") > 3,
    ]
    assert set(row_counts(with_partition_id.groupBy("name").agg(*aggs))) == {
        ("few", 2, 2, 2, False),
        ("many", 100_001, 100_001, 100_001, True),
    }


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("group", col("id") % 2)
    top_n_df = numbering.take_top_n_per_group(df, "group", [desc("id")], 2)
    assert set(row_counts(top_n_df)) == {
        (999, 1, 1),
        (997, 1, 2),
        (998, 0, 1),
        (996, 0, 2),
    }
    assert "row_number(), 2, Partial" in executed_plan(top_n_df)


@pytest.mark.parametrize(
    "values", [[1, 2, 3, 5], [4, 4, 4], [1, 5], [0.5, 4, 4, 4, 4, 5], []]
)
def test_quartile_breaks_are_interpolated_and_deduplicated(spark, values):
    expected = (
        sorted(set(np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))) if values else []
    )
    assert (
        binning.quartile_breaks(make_single_column_df(spark, values), "x") == expected
    )


@pytest.mark.parametrize(
    ("low", "high", "n", "expected"),
    [
        (-0.3, 0.3, 32, [-0.3, -0.2, -0.1, 0, 0.1, 0.2, 0.3]),
        (0.0, 2.8, 2, [0, 1, 2, 3]),
        (0.0, 2.9, 2, [0, 2, 4]),
        (0.01, 0.15, 2, [0, 0.05, 0.1, 0.15]),
        (1.0, 16.0, 2, [0, 10, 20]),
        (0.25, 0.25, 9, [0.25]),
    ],
)
def test_nice_breaks(low, high, n, expected):
    assert binning.nice_breaks(low, high, n) == expected


def test_histogram_bins_are_right_closed_and_kept_when_empty(spark):
    df = make_single_column_df(spark, [0, 1, 1.5, 2, 7, None, float("nan")])
    bins = binning.histogram(df, "x", [0, 1, 2, 3])
    assert set(row_counts(bins)) == {(1, 0, 1, 2), (2, 1, 2, 2), (3, 2, 3, 0)}


def test_histogram_handles_constant_and_empty_input(spark):
    assert set(
        row_counts(binning.histogram(make_single_column_df(spark, [2, 2]), "x"))
    ) == {(1, 2, 2, 2)}
    assert binning.histogram(make_single_column_df(spark, []), "x").isEmpty()
