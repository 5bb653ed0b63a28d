"""Streaming results match batch results despite restarts, batch replays and out-of-order data."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starcast.errors import DataCheckError
from starcast.models.evaluation import compute_error_by_group
from starcast.models.fitting import build_fixed_chain
from starcast.models.movie_totals import (
    TOTALS_SCHEMA,
    add_totals,
    compute_effects_from_totals,
)
from starcast.operators.coverage import materialize_known_values
from starcast.plans import streams, streams_sql
from starcast.plans.ingestion_sql import REJECTED_LINES
from starcast.plans.inputs import RatingData
from starcast.sources.files import get_size_bytes
from starcast.sources.tables import create_small_table
from starcast.sources.text import parse_movies
from starcast.sources.versions import list_complete_versions
from starcast.streaming import feed, serving
from starcast.streaming.files import FileSource, await_all, replay
from starcast.streaming.running_table import IncrementalTable
from tests.support import assert_same_table, row_counts, run_sql


@pytest.fixture
def data(spark, awkward_data):
    return RatingData(spark, awkward_data)


def deliver(
    data: RatingData, table_name: str, input_dir: Path, chunk_ids: list[int]
) -> FileSource:
    """Split a table round-robin into three chunks and write each requested chunk as one file.

    Adjacent duplicate rows end up in different files.
    """
    input_dir.mkdir(exist_ok=True)
    table = pq.read_table(data.path(table_name))
    for chunk_id in chunk_ids:
        chunk = table.take(list(range(chunk_id, table.num_rows, 3)))
        if table_name == "rating_lines":
            lines = "".join(f"{line}\n" for line in chunk["line"].to_pylist())
            (input_dir / f"{chunk_id}.txt").write_text(lines, encoding="utf-8")
        else:
            pq.write_table(chunk, input_dir / f"{chunk_id}.parquet")
    return FileSource(str(input_dir), files_per_batch=1)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash between the sink write and the checkpoint commit."""
    last_commit = max((checkpoint_dir / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


VIEWS = {
    "movies": (
        lambda data, folder: feed.movie_totals_view(folder),
        streams_sql.FEED_MOVIE_EFFECTS,
    ),
    "latest": (
        lambda data, folder: feed.latest_ratings_view(folder),
        streams_sql.LATEST_FEED_RATINGS,
    ),
    "errors": (
        lambda data, folder: feed.weekly_error_view(folder, data.simple_model()),
        streams_sql.WEEKLY_ERRORS,
    ),
    "coverage": (
        lambda data, folder: feed.coverage_view(
            folder, materialize_known_values(data.known_values()), data.genres()
        ),
        streams_sql.DAILY_COVERAGE,
    ),
}


@pytest.mark.parametrize("name", VIEWS)
def test_feed_view_is_idempotent_on_batch_replay(spark, data, tmp_path, name):
    make_view, expected_sql = VIEWS[name]
    view = make_view(data, f"{tmp_path}/view")
    await_all(view.start(spark, deliver(data, "rating_feed", tmp_path / "in", [2, 0])))
    delete_last_commit(tmp_path / "view/checkpoint")
    await_all(view.start(spark, deliver(data, "rating_feed", tmp_path / "in", [1])))
    stored_df = view.table.read(spark)
    actual_df = (
        compute_effects_from_totals(stored_df).drop("total")
        if name == "movies"
        else stored_df
    )
    assert_same_table(actual_df.toArrow(), run_sql(expected_sql, data.folder))


def test_full_model_error_view_requires_genres_and_matches_batch(spark, data, tmp_path):
    model = data.fit(build_fixed_chain())
    with pytest.raises(ValueError):
        feed.weekly_error_view(str(tmp_path), model)
    view = feed.weekly_error_view(f"{tmp_path}/view", model, data.genres())
    await_all(
        view.start(spark, deliver(data, "rating_feed", tmp_path / "in", [0, 1, 2]))
    )
    batch_predictions_df = model.predict(
        data.keyed("rating_feed").distinct(), unseen_as_average=True
    )
    assert_same_table(
        view.table.read(spark).toArrow(),
        compute_error_by_group(batch_predictions_df, "week").toArrow(),
    )


def test_batch_that_fails_before_write_is_reprocessed(spark, data, tmp_path):
    view = feed.latest_ratings_view(f"{tmp_path}/view")
    source = deliver(data, "rating_feed", tmp_path / "in", [0, 1, 2])

    def fail_after_first_batch(events_df):
        if list_complete_versions(spark, view.table.folder):
            raise InterruptedError
        return view.summarise(events_df)

    with pytest.raises(StreamingQueryException):
        await_all(
            feed.FeedView(view.table, fail_after_first_batch).start(spark, source)
        )
    await_all(view.start(spark, source))
    expected = run_sql(streams_sql.LATEST_FEED_RATINGS, data.folder)
    assert_same_table(view.table.read(spark).toArrow(), expected)


def test_query_with_trigger_interval_processes_new_files(spark, data, tmp_path):
    view = feed.latest_ratings_view(f"{tmp_path}/view")
    source = replace(
        deliver(data, "rating_feed", tmp_path / "in", [0]), interval="1 second"
    )
    deliver(data, "rating_feed", tmp_path / "later", [1, 2])
    query = view.start(spark, source)
    try:
        query.processAllAvailable()
        for file in (tmp_path / "later").iterdir():
            (tmp_path / "in" / file.name).hardlink_to(file)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(streams_sql.LATEST_FEED_RATINGS, data.folder)
    assert_same_table(view.table.read(spark).toArrow(), expected)


def test_ingest_appends_or_quarantines_each_line_exactly_once(spark, data, tmp_path):
    movies_df = parse_movies(data.table("movie_lines"))
    for chunk_ids in ([1, 2], [0]):
        source = deliver(data, "rating_lines", tmp_path / "in", chunk_ids)
        await_all(serving.start_ingest(source, movies_df, str(tmp_path)))
        delete_last_commit(tmp_path / "checkpoints/snapshot")
    snapshot_df = serving.read_ingested(spark, str(tmp_path))
    assert_same_table(
        snapshot_df.toArrow(), run_sql(streams_sql.STREAMED_SNAPSHOT, data.folder)
    )
    expected_rejected = run_sql(REJECTED_LINES, data.folder).drop_columns("line_no")
    assert_same_table(
        serving.read_quarantined(spark, str(tmp_path)).toArrow(), expected_rejected
    )


def test_each_request_is_scored_exactly_once(spark, data, tmp_path):
    model = data.tuning_set().fit()
    for chunk_ids in ([2], [0, 1]):
        source = deliver(data, "score_requests", tmp_path / "in", chunk_ids)
        await_all(serving.start_scoring(source, model, data.genres(), str(tmp_path)))
        delete_last_commit(tmp_path / "checkpoints/predictions")
    predictions_df = serving.read_predictions(spark, str(tmp_path))
    assert_same_table(
        predictions_df.toArrow(), run_sql(streams_sql.STREAMED_PREDICTIONS, data.folder)
    )


def test_replay_runs_multiple_batches_and_preserves_session_conf(spark, data, tmp_path):
    original_conf = spark.conf.getAll
    view = feed.movie_totals_view(f"{tmp_path}/view")
    source = replace(
        replay(data.table("rating_feed"), f"{tmp_path}/in"), state_partitions=3
    )
    query = view.start(spark, source)
    await_all(query)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert "Arrow" not in query._jsq.explainInternal(False)
    assert len(list_complete_versions(spark, view.table.folder)) == 3
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_rerun_with_same_output_dir_is_idempotent(spark, awkward_data, tmp_path):
    first_counts = row_counts(
        streams.stream_latest_ratings(spark, awkward_data, str(tmp_path))
    )
    assert (
        row_counts(streams.stream_latest_ratings(spark, awkward_data, str(tmp_path)))
        == first_counts
    )


def test_incremental_table_is_current_before_and_after_compaction(spark, tmp_path):
    table = IncrementalTable(str(tmp_path), TOTALS_SCHEMA, add_totals, compact_every=3)
    assert table.read(spark).isEmpty()
    for batch_id in range(5):
        table.upsert(create_small_table(spark, [(7, 1, 2.0)], TOTALS_SCHEMA), batch_id)
        assert row_counts(table.read(spark)) == {
            (7, batch_id + 1, 2.0 * (batch_id + 1)): 1
        }
    tags = [version.tag for version in list_complete_versions(spark, str(tmp_path))]
    assert tags == ["whole-0", "changes-1", "changes-2", "whole-3", "changes-4"]


def test_incremental_table_expires_only_versions_it_wrote(spark, tmp_path):
    for batch_ids in (range(1), range(1, 8)):
        table = IncrementalTable(
            str(tmp_path), TOTALS_SCHEMA, add_totals, compact_every=2
        )
        for batch_id in batch_ids:
            table.upsert(
                create_small_table(spark, [(7, 1, 2.0)], TOTALS_SCHEMA), batch_id
            )
    tags = [version.tag for version in list_complete_versions(spark, str(tmp_path))]
    assert tags == ["whole-0", "whole-4", "changes-5", "whole-6", "changes-7"]
    assert row_counts(table.read(spark)) == {(7, 8, 16.0): 1}


def test_restarts_do_not_rewrite_large_table_or_accumulate_active_versions(
    spark, tmp_path
):
    large_df = spark.range(200_000).selectExpr(
        "id AS movie_id", "1L AS n", "rand(1) AS total"
    )
    small_df = create_small_table(spark, [(-7, 1, 2.0)], TOTALS_SCHEMA)
    for batch_id in range(12):
        table = IncrementalTable(
            str(tmp_path), TOTALS_SCHEMA, add_totals, compact_every=2
        )
        table.upsert(
            small_df if batch_id else large_df.toDF(*small_df.columns), batch_id
        )
    paths = [version.path for version in list_complete_versions(spark, str(tmp_path))]
    assert get_size_bytes(spark, str(tmp_path)) < 1.1 * get_size_bytes(spark, paths[0])
    assert table.expired(spark) == paths[1:-2]
    assert table.read(spark).count() == 200_001
    assert row_counts(table.read(spark).where("movie_id < 0")) == {(-7, 11, 22.0): 1}


def test_incremental_table_lists_directory_once_per_run(spark, tmp_path, monkeypatch):
    table = IncrementalTable(str(tmp_path), TOTALS_SCHEMA, add_totals, compact_every=2)
    batch_df = create_small_table(spark, [(7, 1, 2.0)], TOTALS_SCHEMA)
    table.upsert(batch_df, 0)
    with monkeypatch.context() as patch:
        patch.setattr(
            "starcast.sources.versions.matching_paths", Mock(side_effect=AssertionError)
        )
        for batch_id in range(1, 4):
            table.upsert(batch_df, batch_id)
    assert row_counts(table.read(spark)) == {(7, 4, 8.0): 1}


def test_replay_rejects_table_missing_previously_replayed_row(spark, tmp_path):
    replay(spark.range(10), str(tmp_path))
    with pytest.raises(DataCheckError):
        replay(spark.range(1, 20), str(tmp_path))


def test_hot_event_id_is_deduplicated_per_partition_and_counted_once(spark, tmp_path):
    event_ids_df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS event_id"
    )
    events_df = event_ids_df.selectExpr(
        "event_id",
        "event_id AS user_id",
        "event_id % 2 AS movie_id",
        "4D AS rating",
        "event_id AS rated_at",
        "timestamp_micros(event_id) AS received_at",
    )
    deduplicated_df = feed.drop_local_duplicates(events_df)
    assert deduplicated_df.where("event_id = 0").count() == 3
    assert (
        events_df.subtract(deduplicated_df).isEmpty()
        and deduplicated_df.count() == 60_003
    )

    events_df.write.parquet(f"{tmp_path}/inbox")
    view = feed.latest_ratings_view(f"{tmp_path}/latest")
    await_all(query := view.start(spark, FileSource(f"{tmp_path}/inbox")))
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] <= 2
    assert row_counts(view.table.read(spark).select("n_events")) == {(1,): 60_001}
