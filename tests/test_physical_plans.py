"""Tests for the jobs' physical plans when broadcast joins are disabled."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from starcast.plans import (
    coverage,
    evaluation,
    exploration,
    ingestion,
    leakage,
    scoring,
    splits,
    tuning,
)
from starcast.streaming.files import await_all, replay
from starcast.streaming.serving import read_ingested, start_ingest
from tests.support import row_counts


@pytest.fixture
def plans_of(shuffling, awkward_data, monkeypatch):
    """Return a helper that runs a job and captures the physical plan of each collect or write."""
    plans = []

    def spy_on_action(cls, action, get_df):
        original = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    spy_on_action(DataFrame, "collect", lambda df: df)
    spy_on_action(DataFrame, "toArrow", lambda df: df)
    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)

    def run(job) -> list[str]:
        job(shuffling, awkward_data).collect()
        return plans

    return run


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_snapshot,
        exploration.factorize_keys,
        splits.three_way_split,
        leakage.point_in_time_features,
        evaluation.final_validation,
        scoring.recommend_top_movies,
    ],
)
def test_plans_have_no_cross_joins_python_udfs_or_global_windows(plans_of, job):
    for plan in plans_of(job):
        assert not re.search("Cartesian|NestedLoop|Python|InArrow", plan)
        for child_operator in re.findall(r"Exchange SinglePartition.*\n\W*(\w+)", plan):
            assert child_operator.endswith("Aggregate")


def test_tuning_joins_ratings_once_per_preceding_stage(plans_of):
    residual_join_counts = [
        len(re.findall(r"(?:SortMerge|ShuffledHash)Join.*_salt", plan))
        for plan in plans_of(tuning.lambda_sweep)
        if "_residual_0" in plan
    ]
    assert sum(residual_join_counts) == 3


def test_each_export_is_scanned_and_regex_matched_once(plans_of):
    scan_plans = [
        plan for plan in plans_of(ingestion.ingest_snapshot) if "FileScan text" in plan
    ]
    assert [(plan.count("FileScan"), plan.count("RLIKE")) for plan in scan_plans] == [
        (1, 1)
    ] * 2


def test_models_never_read_titles(plans_of):
    assert not any("title" in plan for plan in plans_of(evaluation.model_leaderboard))


def test_coverage_scans_training_data_once_for_all_keys(plans_of):
    read_schema = "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double,rated_at:bigint>"
    plan_lines = [
        line for plan in plans_of(coverage.covered_rows) for line in plan.splitlines()
    ]
    assert [
        read_schema in line for line in plan_lines if "/ratings.parquet" in line
    ] == [True]


def test_streaming_ingest_without_broadcast_spreads_hot_key_across_tasks(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lines = session.range(30_000).selectExpr(
        "id || '::' || if(id % 3 = 0, 7, id) || '::4::0' line"
    )
    movies_df = session.range(9).selectExpr(
        "id AS movie_id", "'Film' AS title", "'' AS genres"
    )
    source = replay(lines, f"{tmp_path}/in", "text", batches=1)
    await_all(start_ingest(source, movies_df, str(tmp_path)))
    hot_key_df = read_ingested(session, str(tmp_path)).where("movie_id = 7")
    rows_per_file = row_counts(hot_key_df.select("_metadata.file_name"))
    assert rows_per_file.total() == 10_001 and max(rows_per_file.values()) < 5_000
