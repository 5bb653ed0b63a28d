"""Stratified sampling without replacement, with exact quotas and without sorting the rows.

Each row gets a sample key (a seeded hash), and the smallest keys in each stratum are sampled.
There are only about four strata, so ranking within them would push all data through four tasks.
Instead, successively finer histograms find each stratum's cutoff key, and rows are compared to it.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    conv,
    count,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from starcast.defaults import HOLDOUT_FRACTION, SEED
from starcast.operators.binning import (
    assign_bin,
    weighted_quartile_breaks,
    quartile_breaks,
)
from starcast.operators.numbering import number_duplicates, repeat_rows
from starcast.sources.scratch import materialize

_SAMPLE_KEY_BITS = 60

# Each histogram resolves this many leading bits, so it has at most 4,096 buckets per stratum.
_BITS_PER_PASS = 12
_INITIAL_IGNORED_BITS = _SAMPLE_KEY_BITS - _BITS_PER_PASS

# Above this many candidate rows, materializing them is cheaper than rescanning the input.
_WORTH_STORING = 100_000


class _SampleKeyRange(NamedTuple):
    """A stratum's `n` rows with sample keys from `low` to `high`, of which `wanted` are sampled."""

    low: int
    high: int
    n: int
    wanted: int = 0

    @property
    def settled(self) -> bool:
        """Whether the range needs no further refinement."""
        return self.wanted == self.n or self.low == self.high


def sample_key_from_hash(seed: int, *id_cols: Column | str) -> Column:
    """Build a sample key by hashing the seed and the columns that identify the row."""
    return shiftrightunsigned(xxhash64(lit(seed), *id_cols), 64 - _SAMPLE_KEY_BITS)


def sample_key_from_digest(digest: Column) -> Column:
    """Build an order-preserving sample key from the leading digits of a hexadecimal digest."""
    return conv(substring(digest, 1, _SAMPLE_KEY_BITS // 4), 16, 10).cast("long")


def sample_clustering_key(
    first_key_col: str, second_key_col: str, fraction: float
) -> Column:
    """Build a sort key that clusters the rows of two successive samples in storage.

    Rows in or near the first sample sort first, by its key. The rest follow by the second key.
    """
    near_first_sample = col(first_key_col) < int(1.1 * fraction * 2**_SAMPLE_KEY_BITS)
    return when(
        near_first_sample, col(first_key_col) - 2**_SAMPLE_KEY_BITS
    ).otherwise(col(second_key_col))


def quota(n: int, fraction: float) -> int:
    """Return a stratum's sample size, `ceil(n * fraction)`, using exact decimal arithmetic."""
    return math.ceil(n * Decimal(str(fraction)))


def quota_column(n: Column, fraction: float) -> Column:
    """Compute `quota` for a column of stratum sizes."""
    return ceil(n * lit(Decimal(str(fraction)))).cast("long")


def stratified_sample(
    rows: DataFrame,
    target: str = "rating",
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    find_breaks: Callable[[DataFrame, str], list[float]] = quartile_breaks,
) -> DataFrame:
    """Add `stratum`, the target's quartile bin, and `drawn`, true for each stratum's sampled rows.

    The sample depends on the seed and row values, not on row order or partitioning. Duplicates get
    their own sample keys, so even heavily duplicated rows are sampled proportionally. For a
    continuous target, pass `sketched_quartile_breaks` as `find_breaks`.
    """
    if rows.where(col(target).isNull()).take(1):
        raise ValueError(
            f"Rows without {target} belong to no stratum; leave them out first"
        )
    stratum = assign_bin(col(target), find_breaks(rows, target)).alias("stratum")
    sample_key = sample_key_from_hash(seed, *rows.columns, "_copy").alias("_lot")
    keyed_df = materialize(
        number_duplicates(rows, "_copy").select(*rows.columns, stratum, sample_key)
    )
    return flag_sample(keyed_df, "stratum", "_lot", fraction).drop("_lot")


def flag_sample(
    rows: DataFrame,
    stratum_col: str,
    sample_key_col: str,
    fraction: float,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Add `drawn`, true for exactly the `quota` of rows with the smallest keys in each stratum.

    Ties are resolved by `tie_breakers` and then by all columns. The input is scanned several
    times, so it should be cheap to read.
    """
    initial_histograms = _build_histograms(
        rows.select(stratum_col, sample_key_col).toDF("stratum", "lot"),
        _INITIAL_IGNORED_BITS,
    )
    return _draw(
        rows, stratum_col, sample_key_col, fraction, tie_breakers, initial_histograms
    )


def flag_sample_by_quartile(
    rows: DataFrame,
    target: str,
    sample_key_col: str,
    fraction: float,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Flag rows as in `flag_sample`, by quartile of a low-cardinality target such as star ratings.

    One histogram per target value gives both the bins and their initial histograms, saving a scan.
    """
    histograms_by_value = _build_histograms(
        rows.select(target, sample_key_col).toDF("stratum", "lot"),
        _INITIAL_IGNORED_BITS,
    )
    breaks = weighted_quartile_breaks(
        {
            value: _total_row_count(key_ranges)
            for value, key_ranges in histograms_by_value.items()
        }
    )
    buckets = defaultdict(list)
    initial_histograms = defaultdict(list)
    for value, key_ranges in histograms_by_value.items():
        for key_range in key_ranges:
            buckets[
                max(bisect_left(breaks, value), 1),
                key_range.low >> _INITIAL_IGNORED_BITS,
            ].append(key_range)
    for (stratum, _), key_ranges in buckets.items():
        initial_histograms[stratum].append(
            _SampleKeyRange(
                min(key_ranges).low,
                max(key_range.high for key_range in key_ranges),
                _total_row_count(key_ranges),
            )
        )
    binned_df = rows.withColumn("_stratum", assign_bin(col(target), breaks))
    return _draw(
        binned_df,
        "_stratum",
        sample_key_col,
        fraction,
        tie_breakers,
        initial_histograms,
    ).drop("_stratum")


def _draw(
    rows: DataFrame,
    stratum_col: str,
    sample_key_col: str,
    fraction: float,
    tie_breakers: Sequence[Column],
    initial_histograms: dict[int, list[_SampleKeyRange]],
) -> DataFrame:
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The fraction to draw must be above 0 and at most 1, not {fraction}"
        )
    initial_ranges = {
        stratum: _find_range_containing(
            key_ranges, quota(_total_row_count(key_ranges), fraction)
        )
        for stratum, key_ranges in initial_histograms.items()
    }
    cutoff_ranges = _refine_cutoff_ranges(
        rows.select(stratum_col, sample_key_col).toDF("stratum", "lot"), initial_ranges
    )
    cutoff = _map_stratum_to_value(
        stratum_col,
        {stratum: key_range.high for stratum, key_range in cutoff_ranges.items()},
    )
    # The constant bound is logically redundant, but predicate pushdown can use it to skip data.
    max_cutoff = max(
        (key_range.high for key_range in cutoff_ranges.values()), default=0
    )
    flagged_df = rows.withColumn(
        "drawn", (col(sample_key_col) <= max_cutoff) & (col(sample_key_col) <= cutoff)
    )
    tie_quotas = {
        stratum: key_range.wanted
        for stratum, key_range in cutoff_ranges.items()
        if key_range.wanted < key_range.n
    }
    if not tie_quotas:
        return flagged_df
    is_tied = (
        col(stratum_col).isin(list(tie_quotas))
        & (col(sample_key_col) <= max_cutoff)
        & (col(sample_key_col) == cutoff)
    )
    return flagged_df.where(~is_tied).union(
        _break_ties(rows.where(is_tied), stratum_col, tie_quotas, tie_breakers)
    )


def _refine_cutoff_ranges(
    keys_df: DataFrame, cutoff_ranges: dict[int, _SampleKeyRange]
) -> dict[int, _SampleKeyRange]:
    """Narrow the key range containing each stratum's cutoff until the exact cutoff is known."""
    cutoff_ranges = dict(cutoff_ranges)
    while unresolved := {
        stratum: key_range
        for stratum, key_range in cutoff_ranges.items()
        if not key_range.settled
    }:
        predicates = [
            f"lot >= {key_range.low} AND lot <= {key_range.high} AND stratum = {stratum}"
            for stratum, key_range in unresolved.items()
        ]
        keys_df = keys_df.where(" OR ".join(predicates))
        if sum(key_range.n for key_range in unresolved.values()) > _WORTH_STORING:
            keys_df = materialize(keys_df)
        unresolved_bits = max(
            (key_range.low ^ key_range.high).bit_length()
            for key_range in unresolved.values()
        )
        for stratum, key_ranges in _build_histograms(
            keys_df, max(unresolved_bits - _BITS_PER_PASS, 0)
        ).items():
            cutoff_ranges[stratum] = _find_range_containing(
                key_ranges, cutoff_ranges[stratum].wanted
            )
    return cutoff_ranges


def _build_histograms(
    keys_df: DataFrame, ignored_bits: int
) -> dict[int, list[_SampleKeyRange]]:
    buckets = keys_df.groupBy("stratum", shiftright("lot", ignored_bits))
    bucket_stats = buckets.agg(F.min("lot"), F.max("lot"), count("*")).toArrow()
    histograms = defaultdict(list)
    for stratum, _, low, high, n in zip(*bucket_stats.to_pydict().values()):
        histograms[stratum].append(_SampleKeyRange(low, high, n))
    return histograms


def _total_row_count(key_ranges: list[_SampleKeyRange]) -> int:
    return sum(key_range.n for key_range in key_ranges)


def _find_range_containing(
    key_ranges: list[_SampleKeyRange], rank: int
) -> _SampleKeyRange:
    for key_range in sorted(key_ranges):
        if rank <= key_range.n:
            return key_range._replace(wanted=rank)
        rank -= key_range.n
    raise RuntimeError("The rows changed while they were being sampled")


def _break_ties(
    tied_df: DataFrame,
    stratum_col: str,
    tie_quotas: dict[int, int],
    tie_breakers: Sequence[Column],
) -> DataFrame:
    """Fill each stratum's remaining quota with the first of the rows tied at its cutoff.

    Tied rows are duplicates of one or a few distinct rows, and there may be very many. They are
    therefore deduplicated with counts, ranked, and then expanded again.
    """
    counts_df = materialize(
        tied_df.groupBy(tied_df.columns).agg(count("*").alias("_times"))
    )
    window = Window.partitionBy(stratum_col).orderBy(*tie_breakers, *tied_df.columns)
    ranked_df = counts_df.withColumn(
        "_ahead", F.sum("_times").over(window) - col("_times")
    )
    is_sampled = col("_ahead") + col("_copy") <= _map_stratum_to_value(
        stratum_col, tie_quotas
    )
    expanded_df = repeat_rows(ranked_df, "_times", "_copy")
    return materialize(expanded_df.select(*tied_df.columns, is_sampled.alias("drawn")))


def _map_stratum_to_value(stratum_col: str, values: dict[int, int]) -> Column:
    when_clauses = " ".join(
        f"WHEN {stratum} THEN {value}" for stratum, value in values.items()
    )
    return expr(
        f"CASE {stratum_col} {when_clauses} END" if when_clauses else "NULL"
    ).cast("long")
