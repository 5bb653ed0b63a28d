"""Tests that sketches, bootstrap intervals and iterative fits stay close to exact results."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from starcast.defaults import EFFECT_KEYS
from starcast.models.evaluation import compute_bootstrap_interval
from starcast.models.least_squares import fit_jointly
from starcast.plans import effects, evaluation, exploration
from starcast.plans.evaluation_sql import SCORED_VALIDATION
from starcast.plans.inputs_sql import TRAIN_CTE
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_small_table
from starcast.sources.versions import read_published
from tests.support import data_folder, run_sql


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, awkward_data):
    return awkward_data if request.param == "awkward" else data_folder("sf0.01")


def training_rows(data_dir: str) -> pd.DataFrame:
    """Return the training ratings with keys cast to strings and null keys replaced by 'null'."""
    key_exprs = ", ".join(
        f"coalesce({key}::VARCHAR, 'null') AS {key}" for key in EFFECT_KEYS
    )
    return run_sql(
        f"WITH {TRAIN_CTE} SELECT rating, {key_exprs} FROM train", data_dir
    ).to_pandas()


def test_cardinality_estimates_are_close_to_exact_counts(spark, data_dir):
    train_pdf = training_rows(data_dir)
    expected = {key: train_pdf[key].nunique() for key in EFFECT_KEYS}
    expected["user_movie"] = len(train_pdf.drop_duplicates(["user_id", "movie_id"]))
    estimates = exploration.approx_key_levels(spark, data_dir).collect()
    cardinalities = {row.key_name: row.n_levels for row in estimates}
    assert cardinalities == pytest.approx(expected, rel=0.02, abs=2)
    assert {row.n_rows for row in estimates} == {len(train_pdf)}


def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    scored_pdf = run_sql(SCORED_VALIDATION, data_dir).to_pandas()
    quantiles = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 3 * scored_pdf.rating.nunique()
    for rating, probability, n, estimate in quantiles:
        errors = (scored_pdf.prediction[scored_pdf.rating == rating] - rating).abs()
        assert n == len(errors)
        assert (errors < estimate - 1e-9).sum() <= (probability + 0.001) * n + 1
        assert (errors <= estimate + 1e-9).sum() >= (probability - 0.001) * n - 1


def test_bootstrap_interval_matches_normal_approximation(spark, data_dir):
    scored_pdf = run_sql(SCORED_VALIDATION, data_dir).to_pandas()
    squared_errors = (scored_pdf.rating - scored_pdf.prediction) ** 2
    rmse = squared_errors.mean() ** 0.5
    std_error = squared_errors.std() / (2 * rmse * len(squared_errors) ** 0.5)
    (interval,) = evaluation.rmse_confidence_interval(spark, data_dir).collect()
    assert (interval.n, interval.rmse) == (len(scored_pdf), pytest.approx(rmse))
    assert interval.rmse_low == pytest.approx(
        rmse - 1.96 * std_error, abs=0.7 * std_error
    )
    assert interval.rmse_high == pytest.approx(
        rmse + 1.96 * std_error, abs=0.7 * std_error
    )


def test_bootstrap_interval_is_null_for_empty_input(spark):
    empty_df = create_small_table(
        spark, [], "row_no BIGINT, rating DOUBLE, prediction DOUBLE"
    )
    assert compute_bootstrap_interval(empty_df, "row_no").collect() == [
        (0, None, None, None)
    ]


def test_joint_fit_minimizes_squared_error(setup, tmp_path):
    spark, data_dir = setup
    train_pdf = training_rows(data_dir)
    model = effects.joint_linear_model(spark, data_dir, str(tmp_path)).toPandas()
    model = model.fillna({"key_value": "null"}).set_index(["stage", "key_value"])
    fitted = model.effect["intercept", "null"]
    for key in EFFECT_KEYS:
        assert model.n[key].to_dict() == train_pdf[key].value_counts().to_dict()
        fitted += train_pdf[key].map(model.effect[key])
    sse = ((train_pdf.rating - fitted) ** 2).sum()

    design = pd.get_dummies(train_pdf[list(EFFECT_KEYS)]).to_numpy(float)
    coefficients = np.linalg.lstsq(
        design.T @ design, design.T @ train_pdf.rating, rcond=1e-10
    )[0]
    assert sse <= 1.0005 * ((train_pdf.rating - design @ coefficients) ** 2).sum()
    reported_rmse = max(
        read_published(spark, f"{tmp_path}/history").collect()
    ).train_rmse
    assert reported_rmse == pytest.approx((sse / len(train_pdf)) ** 0.5)


@pytest.mark.parametrize("slope", [0, 1])
def test_joint_fit_recovers_additive_ratings(spark, slope):
    rows = [(a, b, slope * (a - b / 2)) for a in range(4) for b in (a, a + 1, 0)]
    df = create_small_table(spark, rows, "a BIGINT, b BIGINT, rating DOUBLE")
    for row in fit_jointly(df, ["a", "b"]).model.predict(df).collect():
        assert row.raw_prediction == pytest.approx(row.rating, abs=1e-4)


@pytest.fixture(scope="module")
def chained_groups() -> pd.DataFrame:
    """Build five dense user-movie clusters linked only by six-user chains of extreme ratings."""
    rng, rows = np.random.default_rng(1), []
    for user in range(2000):
        movies = user // 400 * 10 + rng.choice(10, 8, replace=False)
        rows += [(user, movie, rng.choice([2.5, 3, 3.5])) for movie in movies]
    for cluster in range(4):
        chain = [
            10 * cluster,
            *range(100 + 5 * cluster, 105 + 5 * cluster),
            10 * cluster + 10,
        ]
        for user, (liked, disliked) in enumerate(pairwise(chain), 2000 + 6 * cluster):
            rows += [(user, liked, 5.0), (user, disliked, 1.0)]
    return pd.DataFrame(rows, columns=["user_id", "movie_id", "rating"])


def test_joint_fit_converges_on_weakly_connected_clusters(spark, chained_groups):
    keys = ["movie_id", "user_id"]
    ratings = chained_groups.rating
    df = materialize(spark.createDataFrame(chained_groups).coalesce(1))
    scored_pdf = fit_jointly(df, keys).model.predict(df).toPandas()
    design = pd.get_dummies(chained_groups[keys].astype(str)).to_numpy(float)
    coefficients = np.linalg.lstsq(design.T @ design, design.T @ ratings, rcond=1e-10)[
        0
    ]
    min_sse = ((ratings - design @ coefficients) ** 2).sum()
    assert (
        (scored_pdf.rating - scored_pdf.raw_prediction) ** 2
    ).sum() <= 1.0001 * min_sse
    with pytest.raises(RuntimeError, match="not converged"):
        fit_jointly(df, keys, max_steps=2)
