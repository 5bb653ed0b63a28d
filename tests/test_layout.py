"""Tests that bucketed lookups match broadcast joins without reshuffling the bucketed rows."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, spark_partition_id

from starcast.models import backfit, fitting, least_squares, orders
from starcast.operators.layout import Blocks, bucket_for_lookups
from starcast.sources.scratch import materialize
from tests.support import assert_same_table, row_counts

KEYS = ["movie_id", "user_id", "week"]


def ratings(spark):
    """Generate skewed ratings, including some with a null movie or week.

    One hot user, null users and one hot movie each account for a fifth of the rows.
    """
    return spark.range(24_000, numPartitions=2).selectExpr(
        "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE pmod(xxhash64(id), 1100) END AS user_id",
        "if(id % 35 < 7, 7, nullif(pmod(xxhash64(id, 1), 800), 1)) AS movie_id",
        "nullif(pmod(xxhash64(id, 2), 4), 1) AS week",
        "(pmod(xxhash64(id, 3), 10) + 1) / 2 AS rating",
    )


@pytest.fixture(scope="module")
def tight(spark):
    """Return a session whose broadcast threshold fits weeks, but not users or movies."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    return session


@pytest.fixture
def both_ways(spark, tight, monkeypatch):
    """Return a helper that runs a job with bucketed joins, then with broadcast joins.

    In the bucketed run, no lookup may shuffle the ratings.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_write(writer, *args, **kwargs)

    def run(job):
        original_conf = tight.conf.getAll
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", recording_write)
            bucketed_result = job(ratings(tight)).toArrow()
        assert not any(
            re.search(r"_salt|Exchange hashpartitioning\(.*, _block#", p) for p in plans
        )
        assert any("ShuffledHashJoin" in plan for plan in plans)
        assert tight.conf.getAll == original_conf and not tight.catalog.listTables()
        return bucketed_result, job(ratings(spark)).toArrow()

    return run


def test_buckets_are_balanced_and_hot_keys_are_fully_aggregated(tight):
    bucketed = bucket_for_lookups(ratings(tight), KEYS)
    assert isinstance(bucketed, Blocks) and bucketed.home == "user_id"
    sizes = row_counts(bucketed.rows.select(spark_partition_id()))
    assert (
        len(sizes) == bucketed.buckets
        and max(sizes.values()) < 1.3 * 24_000 / bucketed.buckets
    )
    counts_df = bucketed.store(bucketed.aggregate(["user_id"], count("*").alias("n")))
    assert counts_df.sparkSession is tight
    assert row_counts(counts_df) == row_counts(
        ratings(tight).groupBy("user_id").count()
    )


def test_bucketed_lookups_handle_null_duplicate_and_unmatched_keys(both_ways):
    def job(df):
        lookup_df = df.sparkSession.range(1500).selectExpr(
            "int(nullif(id % 700, 1))", "id"
        )
        tables = {key: materialize(lookup_df.toDF(key, f"of_{key}")) for key in KEYS}
        return (
            bucket_for_lookups(df, KEYS)
            .lookup_all(tables)
            .where(col("rating") == 5)
            .result()
        )

    assert_same_table(*both_ways(job))


def test_bucketed_fit_matches_broadcast(both_ways):
    def job(df):
        spark = df.sparkSession
        genres_df = spark.range(700).selectExpr(
            "id AS movie_id", "string(id % 3) AS genres"
        )
        options = {"holdout": df.where("rating > 4"), "attributes": genres_df}
        return fitting.fit(df, fitting.build_tuning_chain(), **options).as_table(spark)

    assert_same_table(*both_ways(job))


def test_bucketed_backfit_matches_broadcast(both_ways):
    def job(df):
        return backfit.backfit(df, KEYS, passes=2).model.as_table(df.sparkSession)

    assert_same_table(*both_ways(job))


def test_bucketed_joint_fit_matches_broadcast_in_fewer_iterations(spark, both_ways):
    histories = []

    def job(df):
        model, errors = least_squares.fit_jointly(df, KEYS)
        histories.append(errors)
        return model.predict(ratings(spark)).orderBy(KEYS).select("raw_prediction")

    actual, expected = (table[0].to_pylist() for table in both_ways(job))
    assert actual == pytest.approx(expected, abs=1e-3)
    assert histories[0][-1] == pytest.approx(histories[1][-1], rel=1e-8)
    assert len(histories[0]) < len(histories[1])


def test_bucketed_key_order_comparison_matches_broadcast(both_ways):
    def job(df):
        return orders.compare_key_orders(df, df.where("rating > 4"), KEYS)

    assert_same_table(*both_ways(job))
