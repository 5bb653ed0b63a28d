"""Split ratings into train, test and validation sets for model evaluation.

The test set is used to tune penalties and the validation set for the final score. A sampled row is
held out only if each of its key values also occurs in the unsampled rows. Otherwise it is returned
to the training data, so no rating is dropped.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, concat_ws, count_if, lit, md5

from starcast.defaults import HOLDOUT_FRACTION, EFFECT_KEYS, SEED
from starcast.operators.checks import checksum, require_count_and_checksum
from starcast.operators.coverage import flag_unseen_in_sample, is_covered
from starcast.operators.prepare import union_with_source_label, with_catalogue
from starcast.operators.sampling import (
    sample_key_from_digest,
    flag_sample_by_quartile,
    sample_clustering_key,
)
from starcast.sources.scratch import materialize
from starcast.sources.tables import RATING_COLUMNS, bind_to_session, create_small_table
from starcast.sources.versions import new_version, publish, write_table


class HoldoutSplit(NamedTuple):
    """The result of one holdout split: unsampled, sampled but uncovered, and held-out rows."""

    undrawn: DataFrame
    returned: DataFrame
    held_out: DataFrame

    @property
    def rest(self) -> DataFrame:
        """All rows that are not held out."""
        return self.undrawn.union(self.returned)


class Split(NamedTuple):
    """The train, test and validation sets, plus the uncovered rows returned from each sample."""

    train: DataFrame
    test: DataFrame
    validation: DataFrame
    returned: dict[str, DataFrame]


def split_covered_holdout(
    df: DataFrame, keys: Sequence[str] = EFFECT_KEYS
) -> HoldoutSplit:
    """Split rows by their `drawn` flag and key coverage.

    Coverage is checked once, before any uncovered rows are returned to the training data.
    """
    flagged_df = flag_unseen_in_sample(df, keys)
    covered_col = is_covered(keys).alias("_covered")
    coverage_df = materialize(flagged_df.select(*df.columns, covered_col), "zstd")
    coverage_df = bind_to_session(df.sparkSession, coverage_df)
    return HoldoutSplit(
        undrawn=df.where("NOT drawn"),
        returned=coverage_df.where("NOT _covered").drop("_covered"),
        held_out=coverage_df.where("_covered").drop("_covered"),
    )


class RatingSplitter:
    """Samples a validation set from rated rows once, then test sets from the remainder.

    Sample keys come from MD5 digests of a rating's values, so other systems can reproduce the split.
    """

    def __init__(
        self,
        ratings_df: DataFrame,
        fraction: float = HOLDOUT_FRACTION,
        seed: int = SEED,
    ) -> None:
        self._columns = ratings_df.columns
        self._seed = seed
        sample_keys = {
            f"_{salt}_lot": sample_key_from_digest(self._digest(salt))
            for salt in ("validation", "test")
        }
        sort_key = sample_clustering_key(*sample_keys, fraction)
        keyed_df = materialize(
            ratings_df.withColumns(sample_keys).sortWithinPartitions(sort_key), "zstd"
        )
        self._validation = self._hold_out(keyed_df, "validation", fraction)

    def split(self, test_fraction: float = HOLDOUT_FRACTION) -> Split:
        """Sample a test set from the non-validation rows and use the remainder for training."""
        validation_split = self._validation
        test_split = self._hold_out(validation_split.rest, "test", test_fraction)
        return Split(
            train=test_split.rest.select(self._columns),
            test=test_split.held_out.select(self._columns),
            validation=validation_split.held_out.select(self._columns),
            returned={
                "test": test_split.returned.select(self._columns),
                "validation": validation_split.returned.select(self._columns),
            },
        )

    def _hold_out(self, df: DataFrame, salt: str, fraction: float) -> HoldoutSplit:
        tie_breakers = [self._digest(salt), col("genres")]
        flagged_df = flag_sample_by_quartile(
            df.drop("drawn"), "rating", f"_{salt}_lot", fraction, tie_breakers
        )
        # Drop the sample key: it is incompressible and not needed after sampling.
        return split_covered_holdout(flagged_df.drop(f"_{salt}_lot"))

    def _digest(self, salt: str) -> Column:
        """Return a salted MD5 digest of the rating's values.

        Each sample needs its own salt, or the second would reselect the rows the first returned.
        """
        half_stars = (col("rating") * 2).cast("long")
        hash_inputs = (
            lit(self._seed),
            lit(salt),
            "user_id",
            "movie_id",
            "rated_at",
            half_stars,
        )
        return md5(concat_ws(":", *hash_inputs))


def split_ratings(
    ratings_df: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> Split:
    """Hold out `fraction` for validation, and the same fraction of the remainder for testing."""
    return RatingSplitter(ratings_df, fraction, seed).split(fraction)


def write_split(
    split: Split, source_df: DataFrame, output: str, titles_df: DataFrame | None = None
) -> DataFrame:
    """Publish the sets as partitions of `output`/sets if their count and checksum match `source_df`.

    `titles_df` supplies movie titles if the rows were split without them. `output`/sizes reports each
    set's row count (`n`) and how many more rows were sampled for it but uncovered (`n_returned`).
    """
    spark = source_df.sparkSession
    sets = {"train": split.train, "test": split.test, "validation": split.validation}
    combined_df = union_with_source_label(sets, "set_name")
    if titles_df is not None:
        extra_columns = combined_df.drop(*RATING_COLUMNS).columns
        combined_df = with_catalogue(combined_df, titles_df).select(
            *RATING_COLUMNS, "title", *extra_columns
        )
    observation = Observation()
    count_exprs = [count_if(col("set_name") == name).alias(name) for name in sets]
    combined_df = combined_df.observe(
        observation, checksum(RATING_COLUMNS), *count_exprs
    )
    with new_version(spark, f"{output}/sets") as path:
        written_df = write_table(combined_df, path, partition_by=["set_name"])
        written_checksum, *row_counts = (
            observation.get[name] for name in ("checksum", *sets)
        )
        require_count_and_checksum(
            source_df.select(*RATING_COLUMNS),
            sum(row_counts),
            written_checksum,
            "The three sets",
        )
    returned_counts = dict(
        union_with_source_label(split.returned, "name")
        .groupBy("name")
        .count()
        .collect()
    )
    sizes = [
        (name, n, returned_counts.get(name, 0)) for name, n in zip(sets, row_counts)
    ]
    sizes_df = create_small_table(
        spark, sizes, "set_name STRING, n BIGINT, n_returned BIGINT"
    )
    publish(sizes_df.coalesce(1), f"{output}/sizes")
    return written_df
