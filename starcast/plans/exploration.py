"""Jobs that prepare and profile the ratings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    timestamp_seconds,
    when,
)

from starcast.defaults import EFFECT_KEYS
from starcast.functions.calendar import utc_text
from starcast.operators.lookup import lookup
from starcast.operators.numbering import factorize, take_top_n
from starcast.operators.prepare import rated, with_catalogue, with_week
from starcast.operators.profile import (
    compare_distributions,
    estimate_cardinality,
    profile_columns,
    get_table_shapes,
)
from starcast.plans.inputs import RatingData
from starcast.sources.scratch import materialize
from starcast.sources.tables import read_table

_SPLIT_TABLES = {
    "train": "ratings",
    "test": "test_ratings",
    "validation": "validation_ratings",
}


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title and genres to each rating. Both are null for movies missing from the catalogue."""
    return RatingData(spark, data_dir).enriched()


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven-column analysis table: the rating columns plus title, genres and week."""
    return with_week(RatingData(spark, data_dir).enriched())


def pull_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the `rating` column. All other columns are pruned from the scan."""
    return read_table(spark, data_dir, "ratings").select("rating")


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a `rated_time` timestamp converted from the epoch seconds in `rated_at`."""
    ratings = read_table(spark, data_dir, "ratings")
    return ratings.withColumn("rated_time", timestamp_seconds("rated_at"))


def round_to_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each rating's time as a UTC string, and the nearest Sunday in epoch seconds."""
    ratings = read_table(spark, data_dir, "ratings")
    return with_week(ratings.withColumn("rated_utc", utc_text(col("rated_at"))))


def factorize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add contiguous user and movie codes in ID order, for tools that index by position."""
    code_columns = {"user_id": "user_code", "movie_id": "movie_code"}
    return factorize(read_table(spark, data_dir, "ratings"), code_columns)


def catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated movies missing from the catalogue and catalogue movies with no ratings.

    Distinct users are counted only for unlisted movies, so the remaining ratings are
    pre-aggregated to counts before the shuffle.
    """
    ratings = read_table(spark, data_dir, "ratings").select("movie_id", "user_id")
    catalogue = read_table(spark, data_dir, "movies").withColumn("listed", lit(True))
    rating_counts = ratings.groupBy("movie_id").agg(count("*").alias("n_rows"))
    gap_type = (
        when(isnull("listed"), "unlisted")
        .when(isnull("n_rows"), "unrated")
        .alias("gap")
    )
    joined = rating_counts.join(catalogue, "movie_id", "full").select(
        "movie_id", gap_type, "title", "n_rows"
    )
    gaps = materialize(joined.dropna(subset="gap"))

    unlisted_movies = gaps.where(col("gap") == "unlisted").select("movie_id", "gap")
    orphan_ratings = lookup(ratings, materialize(unlisted_movies), "movie_id").dropna(
        subset="gap"
    )
    user_counts = orphan_ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_users")
    )
    return gaps.join(user_counts, "movie_id", "left").fillna(0, ["n_rows", "n_users"])


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the catalogue and the three ratings tables."""
    table_names = ("movies", *_SPLIT_TABLES.values())
    return get_table_shapes(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the analysis table: data type, null count and distinct count."""
    return profile_columns(with_week(RatingData(spark, data_dir).enriched(reuse=True)))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Take the first `n` rows by user, movie, time and rating, then join them to the catalogue."""
    sort_order = [
        asc_nulls_last(name) for name in ("user_id", "movie_id", "rated_at", "rating")
    ]
    first_rows = materialize(
        take_top_n(read_table(spark, data_dir, "ratings"), sort_order, n)
    )
    return with_catalogue(first_rows, read_table(spark, data_dir, "movies"))


def approx_key_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each effect key and of the rated user-movie pairs."""
    keys = {
        **{key: [key] for key in EFFECT_KEYS},
        "user_movie": ["user_id", "movie_id"],
    }
    return estimate_cardinality(RatingData(spark, data_dir).keyed(), keys)


def rating_distribution_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rating distributions across the training, test and validation splits."""
    splits = {
        name: rated(read_table(spark, data_dir, table))
        for name, table in _SPLIT_TABLES.items()
    }
    return compare_distributions(splits, "rating")
