"""Tests for running sums, point-in-time features and holdout overlap detection."""

import random
from collections import Counter
from statistics import fmean

import pytest

from starcast.errors import DataCheckError
from starcast.models.history import build_point_in_time_features
from starcast.models.store import load_model
from starcast.operators.overlap import require_disjoint, with_overlap_status
from starcast.plans import leakage
from starcast.sources.tables import SCHEMAS, create_small_table
from starcast.sources.versions import current_path
from tests.support import row_counts


def test_point_in_time_features_match_reference_and_ignore_future_rows(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.randrange(9),
            rng.randrange(5),
            rng.randint(1, 10) / 2,
            rng.randint(-9, 60),
        )
        for _ in range(150)
    ]
    expected, residuals = [], {}
    for row in sorted(rows + rows[:20], key=lambda row: row[3]):
        user, movie, rating, rated_at = row
        history = [prior[:4] for prior in expected if prior[3] < rated_at]
        mu = fmean(prior[2] for prior in history) if history else None
        movie_resids = [prior[2] - mu for prior in history if prior[1] == movie]
        user_resids = [residuals[prior] for prior in history if prior[0] == user]
        movie_effect, user_effect = (
            sum(r) / (len(r) + 3) for r in (movie_resids, user_resids)
        )
        residuals[row] = rating - mu - movie_effect if history else 0
        expected.append(
            (*row, mu, len(movie_resids), movie_effect, len(user_resids), user_effect)
        )
    incomplete = [(1, 1, None, 0), (1, 1, 5.0, None)]
    future = [(1, 1, 0.5, 99)] * 50
    df = create_small_table(
        spark, rows + rows[:20] + incomplete + future, SCHEMAS["ratings"]
    )
    actual = sorted(build_point_in_time_features(df).where("rated_at < 99").collect())
    assert list(map(tuple, actual)) == [pytest.approx(row) for row in sorted(expected)]


def test_only_first_occurrence_of_user_movie_pair_is_clean(shuffling):
    def make_ratings(*numbered_movies: tuple[int, int]):
        rows = [(row_no, 1, movie, 3.0, row_no) for row_no, movie in numbered_movies]
        return create_small_table(shuffling, rows, SCHEMAS["test_ratings"])

    train = make_ratings((0, 10), (0, 10), (0, 19))
    duplicates = [(100 + n, 13) for n in range(3000)]
    holdouts = {
        "test": make_ratings((-1, 10), (2, 10), (4, 11), (3, 11)),
        "validation": make_ratings((5, 10), (-6, 11), (7, 11), (8, 12), *duplicates),
    }
    statuses = dict(
        with_overlap_status(train, holdouts).select("row_no", "status").collect()
    )
    assert statuses == {
        **dict.fromkeys([-1, 2, 5], "in_train"),
        **dict.fromkeys([-6, 7], "in_test"),
        **dict.fromkeys([4, *range(101, 3100)], "repeat"),
        **dict.fromkeys([3, 8, 100], "clean"),
    }
    require_disjoint([train, make_ratings((1, 11), (2, 11))])
    with pytest.raises(DataCheckError):
        require_disjoint(holdouts.values())


def test_audit_report_matches_output_and_tuning_uses_clean_rows(
    spark, awkward_data, tmp_path
):
    report = leakage.audit_holdout_overlap(spark, awkward_data, str(tmp_path)).collect()
    sets_path = current_path(spark, f"{tmp_path}/sets")
    counts = row_counts(
        spark.read.parquet(f"{sets_path}/quarantine").select("holdout", "status")
    )
    for name in ("test", "validation"):
        counts[name, "clean"] = spark.read.parquet(f"{sets_path}/{name}").count()
    assert counts == Counter({row[:2]: row.n for row in report})
    covered_counts = {row[:2]: row.n_covered for row in report}
    assert (
        load_model(spark, f"{tmp_path}/model").n_holdout
        == covered_counts["test", "clean"]
    )
