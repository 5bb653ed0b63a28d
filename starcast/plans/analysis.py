"""End-to-end analysis jobs that create their own train/test/validation split."""

from pyspark.sql import DataFrame, SparkSession

from starcast.plans.inputs import RatingData
from starcast.sources.scratch import output_folder
from starcast.sources.snapshot import save_snapshot
from starcast.workflows import compare_test_fractions, run_analysis, run_report


def full_analysis_from_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the text exports, compare the ten models and compute the final validation error."""
    data, output = RatingData(spark, data_dir), output_folder(spark, output)
    ratings, movies = (
        data.text_export(name, output) for name in ("rating_lines", "movie_lines")
    )
    return run_analysis(spark, ratings, movies, output)


def report_from_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a snapshot of the ratings and compute all report metrics from it."""
    output = output_folder(spark, output)
    save_snapshot(RatingData(spark, data_dir).enriched(), f"{output}/snapshot")
    return run_report(spark, f"{output}/snapshot", output)


def test_fraction_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model accuracy when holding out 50% versus 10% of the ratings for tuning."""
    return compare_test_fractions(RatingData(spark, data_dir).keyed())
