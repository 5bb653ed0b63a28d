"""Jobs that check key coverage: which rows a model trained on `ratings` can score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, posexplode

from starcast.defaults import EFFECT_KEYS
from starcast.operators.coverage import (
    flag_unseen_keys,
    build_coverage_funnel,
    is_covered,
    is_new,
)
from starcast.operators.prepare import union_with_source_label
from starcast.plans.inputs import RatingData
from starcast.sources.scratch import output_folder
from starcast.sources.tables import RATING_COLUMNS, read_table
from starcast.sources.versions import publish

_HOLDOUTS = ("test", "validation")


def covered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ratings whose movie, user, week and genres each occur in training."""
    data = RatingData(spark, data_dir)
    flagged_df = flag_unseen_keys(data.holdout("test"), data.known_values())
    return flagged_df.where(is_covered(EFFECT_KEYS)).select(
        "row_no", *RATING_COLUMNS, "genres", "week"
    )


def uncovered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ratings with key values unseen in training, with a flag for each key."""
    data = RatingData(spark, data_dir)
    flagged_df = flag_unseen_keys(data.holdout("test"), data.known_values())
    unseen_flags = [
        is_new(key).alias(f"new_{key.removesuffix('_id')}") for key in EFFECT_KEYS
    ]
    return flagged_df.where(~is_covered(EFFECT_KEYS)).select(
        "row_no", *RATING_COLUMNS, *unseen_flags
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test tables by column name, keeping duplicates and adding `origin`."""
    sources = {"train": "ratings", "test": "test_ratings"}
    tables = {
        origin: read_table(spark, data_dir, name).select(*RATING_COLUMNS)
        for origin, name in sources.items()
    }
    return union_with_source_label(tables, "origin")


def append_uncovered_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the training table with the uncovered holdout ratings appended."""
    data = RatingData(spark, data_dir)
    uncovered_df = (
        _flag_holdouts(data)
        .where(~is_covered(EFFECT_KEYS))
        .select(*RATING_COLUMNS, "holdout")
    )
    train_df = data.rated().select(*RATING_COLUMNS, lit("train").alias("origin"))
    return publish(
        train_df.union(uncovered_df), f"{output_folder(spark, output)}/training"
    )


def coverage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test and validation ratings dropped by each of four successive coverage checks."""
    flagged_df = _flag_holdouts(RatingData(spark, data_dir))
    funnels = {
        name: build_coverage_funnel(
            flagged_df.where(col("holdout") == name), EFFECT_KEYS
        )
        for name in _HOLDOUTS
    }
    return union_with_source_label(funnels, "holdout").select(
        "holdout", *funnels["test"].columns
    )


def completeness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that models with one to four effects can and cannot score.

    The counts depend only on key coverage, so no model is fitted.
    """
    data = RatingData(spark, data_dir)
    flagged_df = flag_unseen_keys(data.requests(), data.known_values())
    coverage_flags = array(
        *(is_covered(EFFECT_KEYS[:n]) for n in range(1, len(EFFECT_KEYS) + 1))
    )
    exploded_df = flagged_df.select(
        posexplode(coverage_flags).alias("index", "present")
    )
    n_effects = (col("index") + 1).alias("n_effects")
    return exploded_df.groupBy(n_effects, "present").agg(count("*").alias("n"))


def _flag_holdouts(data: RatingData) -> DataFrame:
    holdouts_df = union_with_source_label(
        {name: data.holdout(name) for name in _HOLDOUTS}, "holdout"
    )
    return flag_unseen_keys(holdouts_df, data.known_values())
