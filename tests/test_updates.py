"""Tests for idempotency and failure recovery when merging event batches into stored tables."""

import os
from datetime import datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from starcast.models.movie_totals import (
    load_movie_model,
    refresh_movie_model,
    initialise_movie_model,
)
from starcast.operators.upsert import merge_events, store_current_ratings
from starcast.plans import updates
from starcast.sources.tables import SCHEMAS, create_small_table
from starcast.sources.versions import list_complete_versions, read_published
from tests.support import row_counts

HISTORY = [
    (1, 1, 2.0, 50),
    (1, 1, 3.0, 50),
    (1, 2, 4.0, 50),
    (1, 3, 5.0, None),
    (1, 4, 1.0, 50),
]
EVENTS = [
    (10, 1, 2, 1.0, 50),
    (11, 1, 2, 0.5, 50),
    (11, 1, 2, 0.5, 50),
    (12, 1, 1, 5.0, 49),
    (13, 1, 3, 2.0, -9),
    (14, 1, 4, None, 99),
    (15, 2, 9, 3.5, None),
]


def make_feed_df(spark, events=EVENTS):
    rows = [(*event, datetime(2024, 1, 1)) for event in events]
    return create_small_table(spark, rows, SCHEMAS["rating_feed"])


def make_failing_feed_df(spark):
    return make_feed_df(spark).withColumn(
        "rating", raise_error("stopped").cast("double")
    )


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_merge_keeps_latest_rating_and_is_idempotent(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    folder = str(tmp_path)
    store_current_ratings(
        create_small_table(spark, HISTORY, SCHEMAS["ratings"]), folder
    )
    expected = [
        (1, 1, 3.0, 50, None),
        (1, 2, 0.5, 50, 11),
        (1, 3, 2.0, -9, 13),
        (1, 4, 1.0, 50, None),
        (2, 9, 3.5, None, 15),
    ]
    for events in (EVENTS, EVENTS, EVENTS[:1]):
        assert row_counts(
            merge_events(make_feed_df(spark, events), folder)
        ) == dict.fromkeys(expected, 1)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    original_df = store_current_ratings(
        create_small_table(spark, HISTORY, SCHEMAS["ratings"]), str(tmp_path)
    )
    with pytest.raises(PySparkException):
        merge_events(make_failing_feed_df(spark), str(tmp_path))
    assert row_counts(read_published(spark, str(tmp_path))) == row_counts(original_df)


def test_each_event_counts_once_across_failed_and_overlapping_batches(spark, tmp_path):
    folder = str(tmp_path)
    initialise_movie_model(
        create_small_table(spark, HISTORY, SCHEMAS["ratings"]), folder
    )
    with pytest.raises(PySparkException):
        refresh_movie_model(make_failing_feed_df(spark), folder)
    for events in (EVENTS[:4], EVENTS[:4], EVENTS[2:]):
        refresh_movie_model(make_feed_df(spark, events), folder)

    ratings_by_movie = {1: [2, 3, 5], 2: [4, 1, 0.5], 3: [5, 2], 4: [1], 9: [3.5]}
    model = {row.movie_id: row for row in load_movie_model(spark, folder).collect()}
    assert {movie_id: row.n_new for movie_id, row in model.items()} == {
        1: 1,
        2: 2,
        3: 1,
        4: 0,
        9: 1,
    }
    for movie_id, ratings in ratings_by_movie.items():
        expected_effect = sum(rating - 2.7 for rating in ratings) / (len(ratings) + 3)
        assert (model[movie_id].n, model[movie_id].mu) == (len(ratings), 2.7)
        assert model[movie_id].effect == pytest.approx(expected_effect)


def test_reinitialising_model_resets_processed_events(spark, tmp_path):
    for _ in range(2):
        initialise_movie_model(
            create_small_table(spark, HISTORY, SCHEMAS["ratings"]), str(tmp_path)
        )
        refresh_movie_model(make_feed_df(spark), str(tmp_path))
        assert (
            sum(row.n_new for row in load_movie_model(spark, str(tmp_path)).collect())
            == 5
        )


def test_interrupted_merge_preserves_previous_merge(
    spark, awkward_data, tmp_path, monkeypatch
):
    updates.merge_new_ratings(spark, awkward_data, str(tmp_path))
    expected_counts = row_counts(read_published(spark, f"{tmp_path}/current_ratings"))
    monkeypatch.setattr(updates, "merge_events", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        updates.merge_new_ratings(spark, awkward_data, str(tmp_path))
    assert (
        row_counts(read_published(spark, f"{tmp_path}/current_ratings"))
        == expected_counts
    )


def test_replacing_history_preserves_merged_events(spark, tmp_path):
    history_df = create_small_table(spark, HISTORY, SCHEMAS["ratings"])
    folder = str(tmp_path)
    store_current_ratings(history_df, folder, "old")
    merge_events(make_feed_df(spark), folder)
    rebased_df = store_current_ratings(history_df.where("movie_id = 1"), folder, "new")
    assert dict(rebased_df.select("movie_id", "event_id").collect()) == {
        1: None,
        2: 11,
        3: 13,
        9: 15,
    }
