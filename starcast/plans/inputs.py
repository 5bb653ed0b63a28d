"""Load the tables in a data directory and prepare them as job inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast.defaults import EFFECT_KEYS, PENALTY
from starcast.models.effects import EffectModel
from starcast.models.fitting import Chain, fit, build_fixed_chain
from starcast.models.tuning import TuningSet, tuning_set
from starcast.operators.coverage import TrainingData
from starcast.operators.layout import Layout, bucket_for_lookups
from starcast.operators.prepare import (
    layout_with_catalogue,
    prepare_for_scoring,
    rated,
    with_catalogue,
    with_week,
)
from starcast.sources.files import fingerprint
from starcast.sources.tables import read_table, table_path
from starcast.sources.text import write_lines
from starcast.sources.versions import new_version, path_if_current
from starcast.workflows import train

# Effect keys available without joining the catalogue.
_RATING_KEYS = ("movie_id", "user_id", "week")


@dataclass(frozen=True)
class RatingData:
    """Loader for a data directory: `ratings` (training), `test_ratings` (tuning) and other tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return table_path(self.folder, name)

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.folder, name)

    def text_export(self, name: str, output: str) -> str:
        """Return the path of a table's text export in `output`, writing it if missing or stale."""
        export_dir = f"{output}/{name}"
        source_fingerprint = fingerprint(self.spark, [self.path(name)])
        if path := path_if_current(self.spark, export_dir, source_fingerprint):
            return path
        with new_version(self.spark, export_dir, source_fingerprint) as path:
            write_lines(self.table(name), path)
        return path

    def genres(self) -> DataFrame:
        """Return the genres of each movie in the catalogue."""
        return self.table("movies").select("movie_id", "genres")

    def enriched(self, *, reuse: bool = False) -> DataFrame:
        """Return every row of `ratings` with its movie's title and genres."""
        return with_catalogue(self.table("ratings"), self.table("movies"), reuse=reuse)

    def rated(self, name: str = "ratings") -> DataFrame:
        """Return a table's rows that have a non-null rating, with `week` added."""
        return with_week(rated(self.table(name)))

    def keyed(self, name: str = "ratings", *, reuse: bool = False) -> DataFrame:
        """Return a table's rows that have a non-null rating, with `week` and `genres` added."""
        return with_catalogue(self.rated(name), self.genres(), reuse=reuse)

    def laid_out(self, *extra_columns: str) -> Layout:
        """Bucket the non-null training ratings for repeated lookups, keeping `extra_columns`."""
        return bucket_for_lookups(
            self.rated().select(*_RATING_KEYS, "rating", *extra_columns), _RATING_KEYS
        )

    def keyed_layout(self) -> Layout:
        """Return the non-null training ratings with week and genres, bucketed for lookups."""
        return layout_with_catalogue(self.laid_out(), self.genres(), reuse=True)

    def holdout(self, split: str) -> DataFrame:
        """Return the 'test' or 'validation' rows with all effect keys, ready for more lookups."""
        return self.keyed(f"{split}_ratings", reuse=True)

    def holdout_layout(self, split: str, *extra_columns: str) -> Layout:
        """Build a scoring layout from a holdout's effect keys, ratings and `extra_columns`."""
        ratings = self.rated(f"{split}_ratings").select(
            *extra_columns, *_RATING_KEYS, "rating"
        )
        return prepare_for_scoring(ratings, self.genres())

    def requests(self) -> DataFrame:
        """Return the scoring requests with all effect keys."""
        score_requests = with_week(self.table("score_requests"), "asked_for")
        return with_catalogue(score_requests, self.genres(), reuse=True)

    def known_values(self) -> TrainingData:
        """Return the training data used to check a row's coverage on all four effect keys."""
        return TrainingData(self.rated(), attributes=self.genres())

    def fit(self, chain: Chain) -> EffectModel:
        """Fit a chain of fixed-penalty stages on `ratings`, starting with the movie effect."""
        needs_genres = any(stage.key == "genres" for stage in chain)
        return fit(
            self.rated(), chain, attributes=self.genres() if needs_genres else None
        )

    def simple_model(self) -> EffectModel:
        """Fit the baseline model: movie and user effects with the default penalty."""
        return self.fit(build_fixed_chain(("movie_id", "user_id"), PENALTY))

    def tuning_set(self) -> TuningSet:
        """Return the training rows and the test rows whose keys were all seen in training."""
        return tuning_set(
            self.table("ratings"), self.table("test_ratings"), self.table("movies")
        )

    def stored_model(self, output: str) -> EffectModel:
        """Train the tuned model, save it under `output` and load it back."""
        return train(
            self.spark, *map(self.path, ("ratings", "test_ratings", "movies")), output
        )

    def scored_validation(
        self, columns: Sequence[str] = ("row_no", "genres")
    ) -> DataFrame:
        """Return `columns`, rating and the tuned model's prediction per covered validation row."""
        layout = self.holdout_layout(
            "validation", *(name for name in columns if name not in EFFECT_KEYS)
        )
        scored = self.tuning_set().fit().predict_covered(layout)
        return layout.deliver(scored.select(*columns, "rating", "prediction"))
