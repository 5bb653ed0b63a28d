"""Detect data leakage from holdout ratings whose user-movie pair has already occurred.

A model has been trained or tuned on such a pair, so its error on that rating is optimistic.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, lit, struct, when

from starcast.errors import DataCheckError
from starcast.operators.layout import bucket_by_user_movie
from starcast.operators.lookup import lookup
from starcast.operators.prepare import append, union_with_source_label
from starcast.sources.scratch import temporary_scratch

CLEAN, REPEAT = "clean", "repeat"

_PAIR_KEYS = ("user_id", "movie_id")


def list_overlap_statuses(holdouts: Sequence[str]) -> list[tuple[str, str]]:
    """List every (holdout, status) combination that `with_overlap_status` can produce."""
    return [
        (holdout, status)
        for index, holdout in enumerate(holdouts)
        for status in (*_get_overlap_labels(holdouts[:index]), REPEAT, CLEAN)
    ]


def with_overlap_status(
    train_df: DataFrame, holdouts: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the holdouts, adding each row's `holdout` name and overlap `status`.

    Occurrences of a user-movie pair are ordered by split, training first, and then by `row_no`.
    The first is 'clean', and any other in the same split is a 'repeat'. In later splits the status
    names the split of the first occurrence, such as 'in_train'.
    """
    split_index = array_position(lit(list(holdouts)), col("holdout"))
    precedence = struct(split_index.alias("set"), "row_no")
    holdout_df = union_with_source_label(holdouts, "holdout").withColumns(
        {"pair": _pair_struct(), "claim": precedence}
    )
    train_pairs_df = train_df.select(
        *_PAIR_KEYS, expr("struct(0L AS set, 0L AS row_no) AS claim")
    )
    conflicts_df = _find_conflicting_pairs(
        train_pairs_df.union(holdout_df.select(*_PAIR_KEYS, "claim"))
    )
    overlap_label = get(
        lit(_get_overlap_labels(holdouts)), col("owner.set").cast("int")
    )
    status = (
        when(col("owner.set") < col("claim.set"), overlap_label)
        .when(col("owner") < col("claim"), REPEAT)
        .otherwise(CLEAN)
    )
    labeled_df = lookup(holdout_df, conflicts_df, "pair").withColumn("status", status)
    return labeled_df.drop("pair", "claim", "owner")


@temporary_scratch()
def require_disjoint(sets: Iterable[DataFrame]) -> None:
    """Raise `DataCheckError` if any user-movie pair occurs in more than one of the sets."""
    pair_dfs = (
        df.selectExpr(*_PAIR_KEYS, f"struct({index}) AS claim")
        for index, df in enumerate(sets)
    )
    if n_shared := _find_conflicting_pairs(append(pair_dfs)).count():
        raise DataCheckError(
            f"{n_shared} pairs of a user and a movie are in several sets"
        )


def _find_conflicting_pairs(pairs_df: DataFrame) -> DataFrame:
    """Materialize each `pair` that has differing `claim` values, with the minimum as `owner`."""
    layout = bucket_by_user_movie(pairs_df)
    min_max_df = layout.aggregate(
        _PAIR_KEYS, F.min("claim").alias("owner"), F.max("claim").alias("last")
    )
    return layout.store(
        min_max_df.where("owner != last").select(_pair_struct(), "owner")
    )


def _pair_struct() -> Column:
    return struct(*_PAIR_KEYS).alias("pair")


def _get_overlap_labels(holdouts: Iterable[str]) -> list[str]:
    return [f"in_{name}" for name in ("train", *holdouts)]
