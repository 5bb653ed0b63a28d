"""Tests for the additive model on 12 ratings, with expected values derived as exact fractions."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, sqrt

from starcast.defaults import EFFECT_KEYS
from starcast.errors import DataCheckError
from starcast.models.backfit import backfit
from starcast.models.effects import argmin_error
from starcast.models.fitting import Stage, fit, fit_chains, build_fixed_chain
from starcast.models.store import load_model, save_model
from starcast.models.tuning import TuningSet
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_small_table
from starcast.workflows import compare_models
from tests.support import row_counts

WEEK_A, WEEK_B = 1612656000, 1613260800
GENRES = {10: "Comedy|Romance", 20: "Action", 30: "Action"}
TRAIN = [
    (1, 10, 5.0, WEEK_A),
    (1, 20, 4.5, WEEK_B),
    (2, 10, 4.5, WEEK_A),
    (2, 30, 1.0, WEEK_B),
    (3, 20, 1.0, WEEK_A),
    (3, 10, 3.5, WEEK_B),
    (4, 30, 1.5, WEEK_A),
    (4, 20, 3.0, WEEK_B),
]
TEST = [
    (1, 30, 3.0, WEEK_A),
    (2, 20, 3.0, WEEK_B),
    (3, 30, 0.5, WEEK_A),
    (4, 10, 4.0, WEEK_B),
]


def as_table(spark, ratings):
    return create_small_table(
        spark,
        [(*rating, GENRES.get(rating[1])) for rating in ratings],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, week BIGINT, genres STRING",
    )


def collect_effects(model) -> list[dict]:
    return [
        {row[0]: row.effect for row in stage.effects.collect()}
        for stage in model.stages
    ]


def assert_effects(model, expected: list[dict]) -> None:
    assert collect_effects(model) == [pytest.approx(stage) for stage in expected]


@pytest.fixture(scope="module")
def data(spark):
    return TuningSet(as_table(spark, TRAIN), as_table(spark, TEST))


@pytest.fixture(scope="module")
def comparison(data):
    return compare_models(data)


def test_unregularized_effects(data):
    model = fit(data.train, build_fixed_chain())
    assert (model.mu, model.n_train) == (3, 8)
    assert_effects(
        model,
        [
            {10: 4 / 3, 20: -1 / 6, 30: -7 / 4},
            {1: 7 / 6, 2: -1 / 24, 3: -4 / 3, 4: 5 / 24},
            {WEEK_A: -3 / 16, WEEK_B: 3 / 16},
            {"Comedy|Romance": 19 / 144, "Action": -19 / 240},
        ],
    )


def test_tuned_effects(comparison):
    assert [stage.best.penalty for stage in comparison.model.stages] == [1, 0, 0, 5]
    assert_effects(
        comparison.model,
        [
            {10: 1, 20: -1 / 8, 30: -7 / 6},
            {1: 21 / 16, 2: -1 / 6, 3: -19 / 16, 4: -5 / 48},
            {WEEK_A: -9 / 64, WEEK_B: 9 / 64},
            {"Comedy|Romance": 227 / 1536, "Action": -227 / 1920},
        ],
    )


def test_stages_and_clamping_apply_even_when_rmse_increases(comparison):
    unregularized_rmse = [1.346291, 0.970037, 0.504322, 0.655837, 0.741032]
    tuned_rmse = [0.888048, 0.186048, 0.077777, 0.181659, 0.303820]
    actual_rmse = [row.rmse for row in sorted(comparison.leaderboard.collect())]
    assert actual_rmse == pytest.approx(unregularized_rmse + tuned_rmse, abs=1e-6)


def test_predictions(data, comparison):
    rows = sorted(comparison.model.predict(data.test).collect())
    expected_raw = [2.886979, 2.730729, 0.386979, 4.184245]
    assert [row.raw_prediction for row in rows] == pytest.approx(expected_raw, abs=1e-6)
    assert [row.prediction for row in rows] == pytest.approx(
        np.clip(expected_raw, 1, 5), abs=1e-6
    )


def test_unseen_key_predicts_null_unless_treated_as_average(spark, comparison):
    unseen_user_df = as_table(spark, [(None, 10, None, WEEK_A)])
    strict = comparison.model.predict(unseen_user_df).first()
    lenient = comparison.model.predict(unseen_user_df, unseen_as_average=True).first()
    assert (strict.n_unseen, strict.raw_prediction, strict.prediction) == (
        1,
        None,
        None,
    )
    assert lenient.prediction == pytest.approx(3 + 1 - 9 / 64 + 227 / 1536)


def test_model_save_and_load_round_trip(spark, data, comparison, tmp_path):
    save_model(spark, comparison.model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert row_counts(loaded.as_table(spark)) == row_counts(
        comparison.model.as_table(spark)
    )
    assert row_counts(loaded.predict(data.test)) == row_counts(
        comparison.model.predict(data.test)
    )
    assert [s.trials for s in loaded.stages] == [
        s.trials for s in comparison.model.stages
    ]


def test_larger_penalty_never_increases_effect_magnitude(data):
    models = fit_chains(
        data.train, [build_fixed_chain(["user_id"], penalty) for penalty in (0, 1, 50)]
    )
    for user in range(1, 5):
        magnitudes = [abs(collect_effects(model)[0][user]) for model in models]
        assert magnitudes == sorted(magnitudes, reverse=True)


def test_pass_count_is_independent_of_grid_size_and_chain_count(data):
    passes = []

    def recording_store(name, build):
        passes.append(name)
        return materialize(build())

    large_grid_chain = [Stage(key, tuple(range(200))) for key in EFFECT_KEYS]
    data.fit_chains([build_fixed_chain(), large_grid_chain], store=recording_store)
    assert len(passes) == len(EFFECT_KEYS)


@pytest.mark.parametrize(
    ("errors", "position"),
    [
        ([None, 0.8, 0.8, 0.9], 1),
        ([0.8, 0.8 - 1e-15], 0),
        ([0.8, 0.8 - 1e-9], 1),
        ([None, None], 0),
    ],
)
def test_argmin_error_returns_first_index_on_ties(errors, position):
    assert argmin_error(errors) == position


def test_tuning_requires_holdout_with_known_keys(spark, data):
    with pytest.raises(ValueError):
        fit(data.train, [Stage("movie_id", (0, 1))])
    with pytest.raises(DataCheckError, match="movie_id"):
        TuningSet(data.train, as_table(spark, [(1, 99, 3.0, WEEK_A)])).fit()


def test_backfit_matches_sequential_fit_after_one_pass_and_records_rmse(data):
    one_pass_model = fit(data.train, build_fixed_chain(penalty=3), holdout=data.test)
    assert_effects(backfit(data.train, passes=1).model, collect_effects(one_pass_model))
    model, history = backfit(data.train, passes=2)
    mse = avg((col("rating") - col("raw_prediction")) ** 2)
    final_rmse = model.predict(data.train).agg(sqrt(mse)).first()[0]
    rmse_by_pass = [row.train_rmse for row in sorted(history.collect())]
    assert rmse_by_pass == pytest.approx([one_pass_model.errors.train_rmse, final_rmse])
