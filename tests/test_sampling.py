"""Tests for stratified sampling and holdout splits."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count, count_if, desc

from starcast.defaults import EFFECT_KEYS
from starcast.operators import sampling
from starcast.operators.binning import sketched_quartile_breaks
from starcast.operators.splitting import split_covered_holdout
from starcast.plans import splits
from starcast.sources.tables import read_table, create_small_table
from starcast.sources.versions import current_path, read_published
from tests.support import row_counts, read_rated


@pytest.mark.parametrize("fraction", [0.1, 0.5, 1])
@pytest.mark.parametrize("lot_bits", [2, 14, 60])
def test_sample_selects_smallest_random_keys_per_stratum(
    spark, monkeypatch, fraction, lot_bits
):
    monkeypatch.setattr(sampling, "_WORTH_STORING", 500)
    rng = random.Random(lot_bits)
    rows = [
        (rng.randint(1, 3), rng.getrandbits(lot_bits), rng.choice("abc"))
        for _ in range(900)
    ]
    rows.append((4, 0, "alone"))
    expected = Counter()
    for stratum in range(1, 5):
        sorted_rows = sorted(row for row in rows if row[0] == stratum)
        sample_size = sampling.quota(len(sorted_rows), fraction)
        expected.update((*row, i < sample_size) for i, row in enumerate(sorted_rows))
    df = create_small_table(spark, rows, "stratum INT, lot BIGINT, name STRING")
    assert row_counts(sampling.flag_sample(df, "stratum", "lot", fraction)) == expected


def test_quota_treats_fraction_as_exact_decimal():
    assert [sampling.quota(n, 0.07) for n in (0, 1, 100, 101)] == [0, 1, 7, 8]


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.range(6000).selectExpr(
        "id % 500 AS user_id", "id", "(id % 9 + 1) / 2 AS rating"
    )


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(ratings):
    sample = row_counts(sampling.stratified_sample(ratings))
    assert (
        row_counts(
            sampling.stratified_sample(ratings.orderBy(desc("id")).repartition(3))
        )
        == sample
    )
    assert row_counts(sampling.stratified_sample(ratings, seed=2)) != sample


def test_continuous_target_is_stratified_by_approx_quartiles(ratings):
    sample = sampling.stratified_sample(
        ratings, "id", find_breaks=sketched_quartile_breaks
    )
    strata = sample.groupBy("stratum").agg(count("*"), count_if("drawn")).collect()
    assert [n for _, n, _ in strata] == pytest.approx([1500] * 4, abs=10)
    assert all(n_sampled == math.ceil(n / 10) for _, n, n_sampled in strata)


def test_duplicate_rows_are_sampled_proportionally(spark, ratings):
    duplicates_df = spark.range(3000).selectExpr("-1L", "-1L", "3D")
    sample = sampling.stratified_sample(ratings.union(duplicates_df))
    assert 240 < sample.where("drawn AND id = -1").count() < 360


@pytest.mark.parametrize(
    ("stars", "fraction"), [([1, None], 0.1), ([1], 0), ([1], 1.5)]
)
def test_sample_rejects_null_target_or_invalid_fraction(spark, stars, fraction):
    df = create_small_table(spark, [(value,) for value in stars], "rating DOUBLE")
    with pytest.raises(ValueError):
        sampling.stratified_sample(df, fraction=fraction)


def test_coverage_is_checked_per_key_against_unsampled_rows_only(spark):
    unsampled = [(1, 1, 7, None), (2, 2, None, "Drama")]
    covered = [(1, 2, None, None), (2, 1, 7, "Drama")]
    uncovered = [
        (3, 1, 7, None),
        (3, 1, 7, None),
        (1, 3, 7, None),
        (1, 1, 0, None),
        (1, 1, 7, ""),
    ]
    sample = create_small_table(
        spark,
        [(*row, row not in unsampled) for row in unsampled + covered + uncovered],
        "movie_id BIGINT, user_id BIGINT, week BIGINT, genres STRING, drawn BOOLEAN",
    )
    split = split_covered_holdout(sample)
    assert row_counts(split.held_out.drop("drawn")) == Counter(covered)
    assert row_counts(split.rest.drop("drawn")) == Counter(unsampled + uncovered)


def assign_strata(ratings: pd.Series) -> pd.Series:
    breaks = np.unique(ratings.quantile([0, 0.25, 0.5, 0.75, 1]))
    return pd.cut(ratings, breaks, include_lowest=True, labels=False) + 1


def test_stratified_partition_preserves_rows_and_meets_quotas(setup):
    spark, data_dir = setup
    result = splits.stratified_partition(spark, data_dir)
    rated_df = read_table(spark, data_dir, "ratings").dropna(subset="rating")
    assert row_counts(result.drop("stratum", "picked")) == row_counts(rated_df)
    result_pdf = result.toPandas()
    assert (result_pdf.stratum == assign_strata(result_pdf.rating)).all()
    for _, stratum in result_pdf.groupby("stratum"):
        assert stratum.picked.sum() == math.ceil(len(stratum) / 10)


def test_covered_holdout_samples_half_and_holds_out_only_covered_rows(setup):
    spark, data_dir = setup
    rows = splits.covered_holdout(spark, data_dir).collect()
    assert len(rows) == len(read_rated(data_dir))
    seen = {key: {row[key] for row in rows if not row.drawn} for key in EFFECT_KEYS}
    for row in rows:
        assert row.held_out is (
            row.drawn and all(row[key] in seen[key] for key in EFFECT_KEYS)
        )
    is_sampled = pd.Series([row.drawn for row in rows])
    for _, stratum in is_sampled.groupby(
        assign_strata(pd.Series([row.rating for row in rows]))
    ):
        assert stratum.sum() == math.ceil(len(stratum) / 2)


def test_three_way_split_writes_one_partition_per_set(spark, small_data, tmp_path):
    splits.three_way_split(spark, small_data, str(tmp_path))
    sizes = {
        row.set_name: row
        for row in read_published(spark, f"{tmp_path}/sizes").collect()
    }
    sets_path = current_path(spark, f"{tmp_path}/sets")
    for name in ("train", "test", "validation"):
        assert (
            spark.read.parquet(f"{sets_path}/set_name={name}").count() == sizes[name].n
        )
    rated_pdf = read_rated(small_data)
    assert sum(row.n for row in sizes.values()) == len(rated_pdf)
    quotas = np.ceil(assign_strata(rated_pdf.rating).value_counts() / 10)
    assert sizes["validation"].n + sizes["validation"].n_returned == quotas.sum()


def test_approx_strata_are_near_quartiles_with_exact_sample_sizes(setup, tmp_path):
    spark, data_dir = setup
    strata = sorted(
        splits.approx_stratified_partition(spark, data_dir, str(tmp_path)).collect()
    )
    prices = pd.read_parquet(Path(data_dir, "lineitem.parquet")).l_extendedprice
    prices = prices[np.isfinite(prices)]
    breaks = [strata[0].lower_break, *(row.upper_break for row in strata)]
    assert (breaks[0], breaks[-1]) == (prices.min(), prices.max())
    for probability, quartile in zip((0.25, 0.5, 0.75), breaks[1:-1], strict=True):
        assert (prices < quartile).sum() <= (probability + 0.001) * len(prices) + 1
        assert (prices <= quartile).sum() >= (probability - 0.001) * len(prices) - 1

    output_pdf = read_published(spark, f"{tmp_path}/sets").toPandas()
    assert sorted(output_pdf.l_extendedprice) == sorted(prices)
    stratum_ids = (
        pd.cut(output_pdf.l_extendedprice, breaks, include_lowest=True, labels=False)
        + 1
    )
    for row in strata:
        set_names = output_pdf.set_name[stratum_ids == row.stratum]
        assert (row.n, row.n_picked) == (len(set_names), math.ceil(len(set_names) / 10))
        assert row.n_picked == (set_names == "holdout").sum()
