"""Enrich ratings with the key columns that models are fitted on."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starcast.functions.calendar import nearest_week
from starcast.operators.layout import Layout, bucket_for_lookups


def rated(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null rating."""
    return df.where(col("rating").isNotNull())


def with_week(df: DataFrame, timestamp_col: str = "rated_at") -> DataFrame:
    """Add `week`, the Sunday nearest to the given column of epoch seconds."""
    return df.withColumn("week", nearest_week(col(timestamp_col)))


def with_catalogue(
    df: DataFrame, catalogue_df: DataFrame, *, reuse: bool = False
) -> DataFrame:
    """Left join the catalogue on `movie_id`, ignoring catalogue entries with a null ID."""
    return layout_with_catalogue(Layout(df), catalogue_df, reuse=reuse).rows


def layout_with_catalogue(
    layout: Layout, catalogue_df: DataFrame, *, reuse: bool = False
) -> Layout:
    """Join the catalogue as in `with_catalogue`, preserving the layout."""
    movies_df = catalogue_df.where(col("movie_id").isNotNull())
    return layout.lookup_all({"movie_id": movies_df}, reuse=reuse)


def prepare_for_scoring(df: DataFrame, catalogue_df: DataFrame) -> Layout:
    """Join the catalogue for scoring, bucketing large inputs so lookups do not reshuffle them."""
    return layout_with_catalogue(
        bucket_for_lookups(df, ["movie_id", "user_id"]), catalogue_df, reuse=True
    )


def append(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union the tables, appending a column with the name of each row's source table."""
    return append(df.withColumn(label_col, lit(name)) for name, df in tables.items())
