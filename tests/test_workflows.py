"""Tests for workflow restarts, published outputs and the CLI."""

from pathlib import Path

import pytest

from starcast import cli, workflows
from starcast.defaults import EFFECT_KEYS
from starcast.errors import DataCheckError
from starcast.models.fitting import Settings
from starcast.models.store import load_model
from starcast.plans import analysis, tuning
from starcast.plans.inputs import RatingData
from starcast.plans.tuning_sql import TUNED_MODEL
from starcast.sources import versions
from tests.support import assert_same_table, run_sql


@pytest.fixture(scope="module")
def trained(spark, small_data, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("trained")
    tuning.train_model(spark, small_data, str(output_dir))
    return output_dir


def test_interrupted_training_resumes_at_first_incomplete_stage(
    spark, small_data, tmp_path, monkeypatch
):
    started_stages = []

    def fail_once_at_week_stage(spark, folder, tag, build):
        def tracked_build():
            started_stages.append(Path(folder).name)
            if started_stages == ["covered_test", "movie_id", "user_id", "week"]:
                raise InterruptedError
            return build()

        return versions.publish_once(spark, folder, tag, tracked_build)

    monkeypatch.setattr(workflows, "publish_once", fail_once_at_week_stage)
    with pytest.raises(InterruptedError):
        tuning.train_model(spark, small_data, str(tmp_path))
    assert not versions.list_complete_versions(spark, f"{tmp_path}/model")

    resumed_df = tuning.train_model(spark, small_data, str(tmp_path))
    assert started_stages[4:] == ["week", "genres"]
    assert_same_table(resumed_df.toArrow(), run_sql(TUNED_MODEL, small_data))


def test_stages_are_not_reused_when_input_tables_change(
    spark, small_data, awkward_data, tmp_path
):
    tuning.train_model(spark, small_data, str(tmp_path))
    retrained_df = tuning.train_model(spark, awkward_data, str(tmp_path))
    assert_same_table(retrained_df.toArrow(), run_sql(TUNED_MODEL, awkward_data))


def test_extending_grid_changes_best_penalty_and_rebuilds_downstream_stages(
    spark, small_data, tmp_path
):
    data = RatingData(spark, small_data)
    command = ["train", "--output", str(tmp_path), "--bounds", "2", "4"]
    for name in ("ratings", "test_ratings", "movies"):
        command += [f"--{name.replace('_', '-')}", data.path(name)]
    models = []
    for grid in ("user_id=0,0.1", "user_id=0,0.1,2"):
        cli.main([*command, "--grid", grid])
        models.append(load_model(spark, f"{tmp_path}/model"))
    assert [(m.stages[1].best.penalty, m.bounds) for m in models] == [
        (0.1, (2, 4)),
        (2, (2, 4)),
    ]
    version_counts = [
        len(versions.list_complete_versions(spark, f"{tmp_path}/stages/{key}"))
        for key in EFFECT_KEYS
    ]
    assert version_counts == [1, 2, 2, 2]


@pytest.mark.parametrize(
    ("grids", "bounds"), [({"day": [1]}, (1, 5)), ({"week": []}, (1, 5)), ({}, (5, 1))]
)
def test_invalid_fit_settings_are_rejected(grids, bounds):
    with pytest.raises(ValueError):
        Settings(grids, bounds)


def test_duplicate_predictions_are_not_published(spark, small_data, trained, tmp_path):
    data = RatingData(spark, small_data)
    duplicate_movies_path = f"{tmp_path}/listed_twice"
    data.table("movies").union(data.table("movies")).write.parquet(
        duplicate_movies_path
    )
    with pytest.raises(DataCheckError):
        workflows.run_prediction(
            spark,
            f"{trained}/model",
            data.path("score_requests"),
            duplicate_movies_path,
            str(tmp_path),
        )
    assert not versions.list_complete_versions(spark, f"{tmp_path}/predictions")


def test_report_publishes_expected_tables(spark, small_data, tmp_path):
    analysis.report_from_snapshot(spark, small_data, str(tmp_path))
    expected_counts = {
        "penalty_curves": 34,
        "leaderboard": 10,
        "regularised_models": 4,
        "figures": 25,
    }
    for name, expected_count in expected_counts.items():
        assert (
            versions.read_published(spark, f"{tmp_path}/{name}").count()
            == expected_count
        )


def test_cli_analyse_runs_end_to_end(spark, small_data, tmp_path, capsys):
    data = RatingData(spark, small_data)
    output_dir = str(tmp_path)
    ratings_path, movies_path = (
        data.text_export(name, output_dir) for name in ("rating_lines", "movie_lines")
    )
    path_args = [
        "--rating-files",
        ratings_path,
        "--movie-files",
        movies_path,
        "--output",
        output_dir,
    ]
    cli.main(["analyse", *path_args, "--fraction", "0.3", "--seed", "5"])
    assert "lm 4 regularized effects + limit cut" in capsys.readouterr().out
    final_result = max(
        versions.read_published(spark, f"{output_dir}/results").collect()
    )
    n_ratings = versions.read_published(spark, f"{output_dir}/snapshot").count()
    assert 0.2 < final_result.n / n_ratings <= 0.3
    assert versions.list_complete_versions(spark, f"{output_dir}/model")


def test_cli_predict_scores_requests_with_saved_model(
    spark, small_data, trained, tmp_path
):
    data = RatingData(spark, small_data)
    table_args = [
        "--requests",
        data.path("score_requests"),
        "--movies",
        data.path("movies"),
    ]
    cli.main(
        [
            "predict",
            "--model",
            f"{trained}/model",
            *table_args,
            "--output",
            str(tmp_path),
        ]
    )
    predictions_df = versions.read_published(spark, f"{tmp_path}/predictions")
    assert predictions_df.count() == data.table("score_requests").count()


@pytest.mark.parametrize("job", ["global_mean", "rejected_rating_lines"])
def test_cli_runs_job_by_name(spark, small_data, tmp_path, job):
    cli.main(["run", job, "--data", small_data, "--output", str(tmp_path)])
    assert not versions.read_published(spark, f"{tmp_path}/result").isEmpty()


def test_cli_lists_all_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    listing = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in listing] == list(cli.get_jobs())
