"""Tests for versioned publishing, scratch tables and snapshot ingestion."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from starcast.errors import DataCheckError
from starcast.operators.checks import require_same_rows
from starcast.sources import scratch, snapshot, versions
from starcast.sources.tables import create_small_table
from tests.support import row_counts


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_republish_updates_result_and_retains_previous_version(spark, tmp_path):
    first_df = versions.publish(spark.range(3), str(tmp_path))
    versions.publish(spark.range(5), str(tmp_path))
    assert versions.read_published(spark, str(tmp_path)).count() == 5
    assert first_df.count() == 3


def test_interrupted_write_is_not_published(spark, tmp_path):
    versions.publish(spark.range(3), str(tmp_path))
    with pytest.raises(InterruptedError), versions.new_version(
        spark, str(tmp_path)
    ) as path:
        spark.range(9).write.parquet(f"{path}/first_part")
        raise InterruptedError
    assert versions.read_published(spark, str(tmp_path)).count() == 3
    assert versions.publish(spark.range(4), str(tmp_path)).count() == 4


def test_read_published_raises_when_no_version_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        versions.read_published(spark, f"{tmp_path}/nothing")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert get_table_folder(materialized_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_scratch_deletes_only_its_own_tables(spark, tmp_path):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.temporary_scratch():
        scratch_dfs = scratch.materialize_all({"a": existing_df, "b": existing_df})
        published_df = versions.publish(scratch_dfs["a"], str(tmp_path))
    assert not any(get_table_folder(df).exists() for df in scratch_dfs.values())
    assert existing_df.count() == published_df.count() == 3


def test_only_latest_scratch_generation_is_retained(spark):
    generations = scratch.ScratchGenerations()
    dfs = [spark.range(3)]
    for _ in range(3):
        with generations.next():
            dfs.append(scratch.materialize(dfs[-1]))
    assert [get_table_folder(df).exists() for df in dfs[1:]] == [False, False, True]


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(cluster_session)


@pytest.mark.parametrize("values", [[1, 2], [1, 2, 2, 2], [1, 1, 2], [1, 2, 3]])
def test_detects_missing_duplicated_and_changed_rows(spark, values):
    def make_df(ids):
        return create_small_table(spark, [(row_id,) for row_id in ids], "id BIGINT")

    require_same_rows(make_df([1, 2, 2]), make_df([2, 1, 2]), "The copy")
    with pytest.raises(DataCheckError):
        require_same_rows(make_df([1, 2, 2]), make_df(values), "The copy")


@pytest.fixture
def ingest(spark, tmp_path):
    """Return a function that ingests two small synthetic exports into the temp directory."""
    (tmp_path / "ratings.dat").write_text("1::10::5::0\r\nbroken\r\n2::99::0.5::-1\r\n")
    (tmp_path / "movies.dat").write_text("10::Alpha (1995)::Comedy\n")
    paths = [str(tmp_path / name) for name in ("ratings.dat", "movies.dat", "out")]
    return lambda ingest_fn=snapshot.resume_or_ingest: ingest_fn(spark, *paths)


def test_ingest_joins_and_quarantines(spark, tmp_path, ingest):
    matched_row = (1, 10, 5, 0, "Alpha (1995)", "Comedy")
    unmatched_row = (2, 99, 0.5, -1, None, None)
    assert row_counts(ingest()) == {matched_row: 1, unmatched_row: 1}
    quarantine_df = versions.read_published(spark, f"{tmp_path}/out/quarantine")
    assert set(row_counts(quarantine_df)) == {("broken", 1, "field_count")}


def test_reingest_replaces_snapshot(spark, tmp_path, ingest):
    first_df = ingest(snapshot.ingest)
    ingest(snapshot.ingest)
    current_df = snapshot.load_snapshot(spark, f"{tmp_path}/out/snapshot")
    assert get_table_folder(current_df) != get_table_folder(first_df)
    assert row_counts(current_df) == row_counts(first_df)


def test_complete_snapshot_is_reused_without_parsing(ingest, monkeypatch):
    first_df = ingest()
    monkeypatch.setattr(snapshot, "read_lines", Mock(side_effect=AssertionError))
    assert ingest().inputFiles() == first_df.inputFiles()


def test_incomplete_snapshot_is_rebuilt(ingest):
    first_df = ingest()
    (get_table_folder(first_df) / "_PUBLISHED").unlink()
    second_df = ingest()
    assert get_table_folder(second_df) != get_table_folder(first_df)
    assert row_counts(second_df) == row_counts(first_df)


def test_changed_exports_replace_snapshot(tmp_path, ingest):
    ingest()
    (tmp_path / "ratings.dat").write_text("3::10::1::0\n")
    assert [row.user_id for row in ingest().collect()] == [3]


def test_snapshot_with_mismatched_schema_is_rejected(spark, tmp_path, ingest):
    snapshot_df = ingest()
    versions.publish(
        snapshot_df.withColumn("rating", snapshot_df.rating.cast("float")),
        f"{tmp_path}/other",
    )
    with pytest.raises(DataCheckError):
        snapshot.load_snapshot(spark, f"{tmp_path}/other")
