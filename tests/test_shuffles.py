"""Jobs avoid shuffling the ratings when the user and movie tables are too large to broadcast."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from starcast.operators.splitting import split_covered_holdout
from starcast.operators.upsert import merge_events, store_current_ratings
from starcast.plans import (
    evaluation,
    evaluation_sql,
    leakage,
    leakage_sql,
    tuning,
    tuning_sql,
)
from starcast.plans.inputs import RatingData
from tests.support import assert_same_table, row_counts, run_sql


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write random ratings (2,500 users, 700 movies) with duplicates, nulls and unknown IDs."""
    folder = tmp_path_factory.mktemp("many")
    rng = np.random.default_rng(3)
    n = 60_000
    for index, name in enumerate(["ratings", "test_ratings", "validation_ratings"]):
        columns = {
            "user_id": rng.integers(2500 + 9 * index, size=n),
            "movie_id": ((700 + 9 * index) * rng.random(n) ** 2).astype(np.int64),
            "rating": pa.array(rng.integers(1, 11, n) / 2, mask=rng.random(n) < 0.01),
            "rated_at": pa.array(
                rng.integers(10**7, size=n), mask=rng.random(n) < 0.01
            ),
        }
        row_numbers = {"row_no": np.arange(n)} if index else {}
        pq.write_table(pa.table(row_numbers | columns), folder / f"{name}.parquet")
    ids = np.arange(5, 705)
    movies = {
        "movie_id": ids,
        "title": ids.astype(str),
        "genres": (ids % 7).astype(str),
    }
    pq.write_table(pa.table(movies), folder / "movies.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tight(spark):
    """Return a session whose broadcast threshold fits weeks and genres, but not users or movies."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    return session


@pytest.fixture
def planned(monkeypatch):
    """Return a regex search function over the physical plans of all collects and writes so far."""
    plans = []

    def capture_plans(target_class, action, get_df):
        original = getattr(target_class, action)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(target_class, action, wrapper)

    capture_plans(DataFrame, "collect", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    capture_plans(DataFrameWriter, "saveAsTable", lambda writer: writer._df)
    return lambda pattern: re.findall(pattern, "\n".join(plans))


def test_tuning_does_not_shuffle_validation_ratings(tight, folder, planned):
    actual = tuning.retune_with_settings(tight, folder).toArrow()
    assert not planned("_salt")
    assert_same_table(actual, run_sql(tuning_sql.RUNS_BY_SETTINGS, folder))


def test_holdout_split_with_many_unseen_users_does_not_shuffle_ratings(
    tight, folder, planned
):
    ratings_df = (
        RatingData(tight, folder)
        .rated()
        .selectExpr("*", "user_id < 1500 OR rating = 5 drawn")
    )
    holdout = split_covered_holdout(ratings_df, ["user_id", "week"])
    assert not planned("_salt") and holdout.held_out.sparkSession is tight
    known_users = {row.user_id for row in holdout.undrawn.collect()}
    sampled_rows = ratings_df.where("drawn").collect()
    assert row_counts(holdout.held_out) == Counter(
        tuple(row) for row in sampled_rows if row.user_id in known_users
    )
    assert row_counts(holdout.held_out) + row_counts(holdout.rest) == row_counts(
        ratings_df
    )


def test_refit_comparison_does_not_shuffle_validation_ratings(tight, folder, planned):
    actual_df = evaluation.refit_on_train_and_test(tight, folder)
    assert not planned("_salt") and actual_df.sparkSession is tight
    assert_same_table(
        actual_df.toArrow(), run_sql(evaluation_sql.REFIT_COMPARISON, folder)
    )


def test_large_batch_merge_does_not_shuffle_history(
    spark, tight, folder, planned, tmp_path
):
    def run_merge(session, output_dir):
        data = RatingData(session, folder)
        store_current_ratings(data.table("ratings"), output_dir)
        events_df = data.table("test_ratings").withColumnRenamed("row_no", "event_id")
        return merge_events(events_df, output_dir).toArrow()

    actual = run_merge(tight, f"{tmp_path}/blocks")
    assert len(planned(r"Exchange hashpartitioning\(user_id#\w+, movie_id#")) == 1
    assert_same_table(actual, run_merge(spark, f"{tmp_path}/broadcast"))


def test_overlap_audit_does_not_shuffle_history(tight, folder, planned):
    actual = leakage.audit_holdout_overlap(tight, folder).toArrow()
    assert not planned(r"Exchange hashpartitioning.*\n.*partial_min\((claim|set)#")
    assert_same_table(actual, run_sql(leakage_sql.ERRORS_BY_OVERLAP, folder))


def test_final_validation_does_not_shuffle_holdout(tight, folder, planned):
    actual = evaluation.final_validation(tight, folder).toArrow()
    assert not planned("_salt")
    assert_same_table(actual, run_sql(evaluation_sql.FINAL_VALIDATION, folder))


def test_rating_crosstab_does_not_shuffle_holdout(tight, folder, planned):
    actual = evaluation.prediction_density(tight, folder).toArrow()
    assert not planned("_salt")
    assert_same_table(actual, run_sql(evaluation_sql.RATING_CROSSTAB, folder))


def test_bootstrap_materializes_only_resampled_columns(tight, folder, planned):
    actual_df = evaluation.rmse_confidence_interval(tight, folder)
    assert not planned("_salt")
    assert tight.read.parquet(*actual_df.inputFiles()).columns == [
        "row_no",
        "rating",
        "prediction",
    ]
    interval, (expected,) = (
        actual_df.first(),
        run_sql(evaluation_sql.FINAL_VALIDATION, folder).to_pylist(),
    )
    assert (interval.n, interval.rmse) == (
        expected["n"],
        pytest.approx(expected["rmse"], rel=1e-9),
    )
    assert interval.rmse_low < interval.rmse < interval.rmse_high
