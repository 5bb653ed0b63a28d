"""Tests that lookup joins return the same rows at any table size and mitigate key skew."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from starcast.operators.lookup import find_hot_keys, lookup
from starcast.operators.sizing import fits_broadcast_on_disk
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_small_table
from tests.support import row_counts, executed_plan


@pytest.mark.parametrize("session", ["spark", "shuffling"])
@pytest.mark.parametrize(
    ("kind", "zero", "other"), [("BIGINT", 0, 1), ("STRING", "", " ")]
)
def test_lookup_uses_null_safe_equality(request, session, kind, zero, other):
    spark = request.getfixturevalue(session)
    df = create_small_table(
        spark, enumerate([None, zero, other] * 200), f"id INT, key {kind}"
    )
    lookup_df = create_small_table(
        spark, [(None, "null"), (zero, "zero")], f"key {kind}, name STRING"
    )
    joined = lookup(df, lookup_df, "key")
    assert joined.columns == ["id", "key", "name"]
    assert row_counts(joined.drop("id")) == {
        (None, "null"): 200,
        (zero, "zero"): 200,
        (other, None): 200,
    }


@pytest.fixture(scope="module")
def tight(spark):
    """Return a session with a 20 kB broadcast threshold.

    AQE is disabled so that shuffle partitions are neither coalesced nor split.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def large_table(tight):
    return materialize(tight.range(20_000).selectExpr("id AS key", "id * 2 AS value"))


def test_small_lookup_table_is_broadcast(tight, large_table):
    small_df = materialize(tight.range(5).selectExpr("id AS key", "id AS extra"))
    plan = executed_plan(lookup(large_table, small_df, "key"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_large_lookup_table_is_not_shuffled_for_small_input(tight, large_table):
    joined = lookup(
        create_small_table(tight, [(3,), (3,), (-1,)], "key BIGINT"), large_table, "key"
    )
    assert row_counts(joined) == {(3, 6): 2, (-1, None): 1}
    assert "Exchange hashpartitioning" not in executed_plan(joined)


@pytest.mark.parametrize("hot", ["7", "NULL"])
@pytest.mark.parametrize(
    "payload", ["id", "if(id % 3 = 0, 0, id)"], ids=["distinct", "copies"]
)
def test_hot_key_is_spread_across_partitions(tight, large_table, hot, payload):
    df = tight.range(60_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot}, id % 20000) AS key", f"{payload} AS payload"
    )
    joined = (
        lookup(df, large_table, "key")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(joined) == 60_000
    assert all(
        row.value == (None if row.key is None else 2 * row.key) for row in joined
    )
    assert max(Counter(row.task for row in joined).values()) < 60_000 / 5


def test_uniformly_distributed_keys_are_not_salted(large_table):
    assert find_hot_keys(large_table, "key").isEmpty()


@pytest.mark.parametrize(
    "value", ["repeat('x', 9000)", "array(struct(repeat('x', 9000)))"]
)
def test_highly_compressed_table_uses_sort_merge_join(tight, large_table, value):
    wide_df = materialize(
        tight.range(500, numPartitions=1).selectExpr("id AS key", f"{value} text")
    )
    assert fits_broadcast_on_disk(wide_df)
    plan = executed_plan(lookup(large_table, wide_df, "key"))
    assert "SortMergeJoin" in plan and "ShuffledHashJoin" not in plan
