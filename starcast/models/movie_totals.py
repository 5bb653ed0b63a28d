"""A movie model that is updated incrementally, without rereading the rating history.

It stores each movie's rating count and sum. These are additive as new ratings arrive, whereas
stored effects would all need recomputing whenever the global mean changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starcast.defaults import PENALTY
from starcast.functions.numeric import double, regularized_mean, snap_to_zero
from starcast.operators.prepare import rated
from starcast.sources.versions import (
    list_complete_versions,
    current_path,
    new_version,
    write_table,
)

TOTALS_SCHEMA = "movie_id BIGINT, n BIGINT, total DOUBLE"

_REFRESH = "refresh"


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate rated rows into a count `n` and a rating sum `total` per movie."""
    by_movie = rated(ratings).groupBy("movie_id")
    return by_movie.agg(count("*").alias("n"), F.sum("rating").alias("total"))


def add_totals(parts: DataFrame) -> DataFrame:
    """Merge partial counts and totals into one row per movie."""
    agg_exprs = [
        F.sum(name).alias(name) for name in parts.columns if name != "movie_id"
    ]
    return parts.groupBy("movie_id").agg(*agg_exprs)


def compute_effects_from_totals(
    totals: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Add each movie's `mean_rating` and regularized `effect`, and the global mean `mu`."""
    n, total = col("n"), col("total")
    mu = double(totals.agg(F.sum(total) / F.sum(n)).first()[0])
    effect = snap_to_zero(regularized_mean(total - n * mu, n, penalty))
    return totals.withColumns({"mean_rating": total / n, "effect": effect, "mu": mu})


def initialise_movie_model(
    ratings: DataFrame, model_dir: str, source: str = ""
) -> None:
    """Rebuild the model from a full rating history, optionally tagging the version with `source`."""
    totals = movie_totals(ratings).withColumn("n_new", lit(0).cast("long"))
    with new_version(ratings.sparkSession, model_dir, source) as path:
        totals.write.parquet(f"{path}/totals")


def is_built_from(spark: SparkSession, model_dir: str, source: str) -> bool:
    """Return whether the model's latest full rebuild is tagged with `source`."""
    rebuild_tags = [
        tag for _, tag, _ in list_complete_versions(spark, model_dir) if tag != _REFRESH
    ]
    return rebuild_tags[-1:] == [source]


def refresh_movie_model(events: DataFrame, model_dir: str) -> None:
    """Merge unprocessed rating events into the model, counting them in `n_new`.

    Each version is published together with a log of the events it ingested. This makes refreshes
    idempotent: an event is counted exactly once, even if it is redelivered in any batch.
    """
    spark = events.sparkSession
    new_events = (
        rated(events)
        .select("event_id", "movie_id", "rating")
        .dropDuplicates(["event_id"])
    )
    if event_paths := _list_event_records(spark, model_dir):
        processed_ids = spark.read.schema("event_id BIGINT").parquet(*event_paths)
        new_events = new_events.join(processed_ids, "event_id", "anti")
    current_totals = _read_current_totals(spark, model_dir)
    with new_version(spark, model_dir, _REFRESH) as path:
        batch_totals = movie_totals(
            write_table(new_events, f"{path}/events")
        ).withColumn("n_new", col("n"))
        add_totals(current_totals.union(batch_totals)).write.parquet(f"{path}/totals")


def load_movie_model(
    spark: SparkSession, model_dir: str, penalty: float = PENALTY
) -> DataFrame:
    """Load the current totals and add the effects derived from them."""
    return compute_effects_from_totals(_read_current_totals(spark, model_dir), penalty)


def _read_current_totals(spark: SparkSession, model_dir: str) -> DataFrame:
    reader = spark.read.schema(f"{TOTALS_SCHEMA}, n_new BIGINT")
    return reader.parquet(f"{current_path(spark, model_dir)}/totals")


def _list_event_records(spark: SparkSession, model_dir: str) -> list[str]:
    """List the event log paths of all refreshes since the latest full rebuild."""
    event_paths = []
    for version in list_complete_versions(spark, model_dir):
        event_paths = (
            [*event_paths, f"{version.path}/events"] if version.tag == _REFRESH else []
        )
    return event_paths
