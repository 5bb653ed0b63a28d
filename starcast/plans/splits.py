"""Jobs that split a table into training and evaluation sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starcast.defaults import HOLDOUT_FRACTION, SEED
from starcast.functions.numeric import is_finite
from starcast.operators.binning import (
    assign_bin,
    count_by_bin,
    quartile_breaks,
    sketched_quartile_breaks,
)
from starcast.operators.prepare import rated, with_catalogue, with_week
from starcast.operators.sampling import (
    flag_sample,
    sample_key_from_hash,
    quota_column,
    stratified_sample,
)
from starcast.operators.sizing import fits_broadcast
from starcast.operators.splitting import (
    split_covered_holdout,
    split_ratings,
    write_split,
)
from starcast.plans.inputs import RatingData
from starcast.sources.scratch import output_folder, temporary_scratch
from starcast.sources.tables import RATING_COLUMNS, read_table
from starcast.sources.versions import publish


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartile strata of the ratings with their row counts and holdout quotas."""
    ratings = rated(read_table(spark, data_dir, "ratings"))
    strata = count_by_bin(ratings, "rating", quartile_breaks(ratings, "rating"))
    quota = quota_column(col("n"), HOLDOUT_FRACTION)
    return strata.withColumnRenamed("bin", "stratum").withColumn("quota", quota)


def stratified_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible random sample of exactly 10% of each rating stratum."""
    sample = stratified_sample(rated(read_table(spark, data_dir, "ratings")))
    return sample.withColumnRenamed("drawn", "picked")


def covered_holdout(
    spark: SparkSession, data_dir: str, fraction: float = 0.5
) -> DataFrame:
    """Sample `fraction` of the ratings and hold out those whose keys all occur in the remainder."""
    data = RatingData(spark, data_dir)
    sample = stratified_sample(rated(data.table("ratings")), fraction=fraction)
    enriched = with_week(with_catalogue(sample, data.genres(), reuse=True))
    split = split_covered_holdout(
        enriched.select(*RATING_COLUMNS, "genres", "week", "drawn")
    )
    holdout = split.held_out.withColumn("held_out", lit(True))
    return holdout.union(split.rest.withColumn("held_out", lit(False)))


def three_way_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the ratings into about 81% train, 9% test and 10% validation.

    Each set is a partition of `output`/sets. `output`/sizes reports the set sizes and how many
    sampled rows were moved back out of the holdouts. Titles are joined last, unless that would
    require an extra shuffle.
    """
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    titles = movies.drop("genres") if fits_broadcast(movies) else None
    with temporary_scratch():
        enriched = with_catalogue(
            rated(ratings), movies if titles is None else movies.drop("title")
        )
        split = split_ratings(with_week(enriched))
        return write_split(split, rated(ratings), output_folder(spark, output), titles)


def select_by_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the rating lines by the holdout index and write them as partitions of `output`/sets."""
    holdout_index = read_table(spark, data_dir, "holdout_index").distinct()
    holdout_labels = holdout_index.withColumn("set_name", lit("holdout"))
    lines = read_table(spark, data_dir, "rating_lines")
    labelled = lines.join(holdout_labels, "line_no", "left").fillna(
        {"set_name": "rest"}
    )
    return publish(
        labelled, f"{output_folder(spark, output)}/sets", partition_by=["set_name"]
    )


def approx_stratified_partition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out 10% of the line items per approximate price quartile, and return stratum counts.

    The sample key is hashed from each row's file position, so the wide rows are never shuffled.
    The holdout and the remaining rows are written as partitions of `output`/sets.
    """
    target_col = "l_extendedprice"
    line_items = read_table(spark, data_dir, "lineitem").where(
        is_finite(col(target_col))
    )
    breaks = sketched_quartile_breaks(line_items, target_col)
    sample_key = sample_key_from_hash(
        SEED, "_metadata.file_name", "_metadata.row_index", target_col
    )
    stratified = line_items.withColumns(
        {"_stratum": assign_bin(col(target_col), breaks), "_lot": sample_key}
    )
    set_name = when(col("drawn"), "holdout").otherwise("rest").alias("set_name")
    labelled = flag_sample(stratified, "_stratum", "_lot", HOLDOUT_FRACTION).select(
        *line_items.columns, set_name
    )
    published = publish(
        labelled, f"{output_folder(spark, output)}/sets", partition_by=["set_name"]
    )
    strata = count_by_bin(
        published, target_col, breaks, n_picked=col("set_name") == "holdout"
    )
    return strata.withColumnRenamed("bin", "stratum")
