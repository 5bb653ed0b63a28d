"""The additive model: a rating is the global mean plus one effect for each of its keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starcast.defaults import RATING_BOUNDS
from starcast.functions.numeric import sum_columns, clamp, double, snap_to_zero
from starcast.operators.layout import Layout, as_layout
from starcast.operators.prepare import append
from starcast.sources.tables import create_small_table

# Errors are compared at this many decimals, so that floating-point noise cannot break a tie.
ERROR_DECIMALS = 12


class PenaltyTrial(NamedTuple):
    """A penalty and its unclamped RMSEs, which are None without a holdout set."""

    penalty: float
    train_rmse: float | None = None
    holdout_rmse: float | None = None


def argmin_error(errors: Sequence[float | None]) -> int:
    """Return the index of the first minimum error, ignoring None. Return 0 if all are None."""
    candidates = [
        (round(e, ERROR_DECIMALS), i) for i, e in enumerate(errors) if e is not None
    ]
    return min(candidates)[1] if candidates else 0


def effect_column(key: str) -> Column:
    """Return the effect column for `key` in scored rows; null for values unseen in training."""
    return col(f"{key}_effect")


def support_column(key: str) -> Column:
    """Return the training row count column for `key` in scored rows; null for unseen values."""
    return col(f"{key}_n")


@dataclass(frozen=True)
class FittedStage:
    """The effects of one key, as (key, effect, n) rows, and the penalties tried for them."""

    key: str
    effects: DataFrame
    trials: tuple[PenaltyTrial, ...]
    best: PenaltyTrial

    @classmethod
    def untuned(
        cls, key: str, effects: DataFrame, penalty: float = 0.0
    ) -> "FittedStage":
        """Create a stage with a fixed penalty."""
        return cls(key, effects, (PenaltyTrial(penalty),), PenaltyTrial(penalty))

    @property
    def at_grid_end(self) -> bool:
        """Whether the best penalty is the last in the grid, so extending the grid might help."""
        return self.best.penalty == self.trials[-1].penalty

    def tidied(self, tolerance: float = 1e-9) -> DataFrame:
        """Return the effects for display, with floating-point noise snapped to zero."""
        return self.effects.withColumn("effect", snap_to_zero(col("effect"), tolerance))

    def as_rows(self, tolerance: float = 1e-9) -> DataFrame:
        """Return the effects with key values cast to strings, so all stages share one schema."""
        return self.tidied(tolerance).select(
            lit(self.key).alias("stage"),
            col(self.key).cast("string").alias("key_value"),
            "effect",
            "n",
            double(self.best.penalty).alias("penalty"),
        )


@dataclass(frozen=True)
class EffectModel:
    """The mean `mu` and the stages fitted on top of it. `baseline` has the errors of `mu` alone."""

    mu: float | None
    n_train: int
    n_holdout: int = 0
    baseline: PenaltyTrial = PenaltyTrial(0.0)
    stages: tuple[FittedStage, ...] = ()
    bounds: tuple[float, float] = RATING_BOUNDS

    @property
    def errors(self) -> PenaltyTrial:
        """The training and holdout errors of the full model."""
        return self.stages[-1].best if self.stages else self.baseline

    def as_table(
        self, spark: SparkSession, mean_label: str = "mu", tolerance: float = 1e-9
    ) -> DataFrame:
        """Return the model as a table: one row for the mean, and one per stage and key value."""
        mean = create_small_table(
            spark,
            [(mean_label, None, self.mu, self.n_train, None)],
            "stage STRING, key_value STRING, effect DOUBLE, n BIGINT, penalty DOUBLE",
        )
        return append([mean, *(stage.as_rows(tolerance) for stage in self.stages)])

    def predict(
        self,
        rows: DataFrame | Layout,
        *,
        unseen_as_average: bool = False,
        reuse: bool = False,
    ) -> DataFrame:
        """Score rows that contain the model's key columns.

        Adds each key's `effect_column` and `support_column`, `n_unseen` (the number of key values
        unseen in training), `raw_prediction`, and `prediction`, clamped to the model's bounds.
        An unseen value makes both predictions null, unless `unseen_as_average` is set.
        `reuse` is passed to `lookup_all`. For `Layout` inputs, either collect derived results or
        deliver them through the layout.
        """
        options = {"unseen_as_average": unseen_as_average, "reuse": reuse}
        return self.predict_laid_out(as_layout(rows), **options).rows.drop("_block")

    def predict_laid_out(
        self, rows: Layout, *, unseen_as_average: bool = False, reuse: bool = False
    ) -> Layout:
        """Score rows like `predict`, preserving their layout."""
        keys = [stage.key for stage in self.stages]
        lookup_tables = {
            key: stage.effects.toDF(key, f"{key}_effect", f"{key}_n")
            for key, stage in zip(keys, self.stages)
        }
        terms = [effect_column(key) for key in keys]
        if unseen_as_average:
            terms = [coalesce(term, lit(0.0)) for term in terms]
        unseen_flags = [support_column(key).isNull().cast("int") for key in keys]
        return (
            rows.lookup_all(lookup_tables, reuse=reuse)
            .with_columns(
                {
                    "n_unseen": sum_columns([lit(0), *unseen_flags]),
                    "raw_prediction": sum_columns([double(self.mu), *terms]),
                }
            )
            .with_columns({"prediction": clamp(col("raw_prediction"), *self.bounds)})
        )

    def running_predictions(self) -> list[Column]:
        """Return unclamped prediction columns for scored rows: mean only, then after each stage."""
        return list(
            accumulate(
                (effect_column(s.key) for s in self.stages), initial=double(self.mu)
            )
        )

    def predict_covered(
        self, rows: DataFrame | Layout, *, reuse: bool = False
    ) -> DataFrame:
        """Score the rows whose key values were all seen in training, and drop the rest."""
        return self.predict(rows, reuse=reuse).where(col("n_unseen") == 0)
