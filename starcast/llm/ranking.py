"""Rank rows within a few very large groups, shuffling the full rows only once.

Each group is ordered by a content hash, stored in the `lot` column. Hashes are uniformly
distributed, so a hash closely predicts its row's position and therefore its target task. Each
task's starting offset is computed from hash counts alone, and then every row is shuffled once.

Identical rows have the same hash. For a hot key (a heavily duplicated row), a single copy is sent
to each task that is assigned some of its duplicates, and is replicated there.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from starcast.session import shuffle_partitions
from starcast.sources.scratch import materialize
from starcast.sources.tables import quoted, create_small_table

LOWEST_HASH = -(1 << 63)
HIGHEST_HASH = (1 << 63) - 1

_MIN_ROWS_PER_TASK = 64

# Number of leading hash bits used to estimate a row's position within its group.
_HASH_PREFIX_BITS = 20

_SPAN_SCHEMA = "group BIGINT, low BIGINT, high BIGINT, base BIGINT, spread BIGINT"
_TASK_COUNT_SCHEMA = "group BIGINT, lot BIGINT, task INT, copies BIGINT"


def content_hash(rows: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, for ordering rows independently of physical layout."""
    hash_inputs = []
    for field in rows.schema:
        col = F.col(quoted(field.name))
        dtype = field.dataType
        is_primitive = isinstance(dtype, AtomicType) and not isinstance(
            dtype, VariantType
        )
        hash_inputs += [col if is_primitive else to_json(array(col)), isnull(col)]
    return xxhash64(lit(0), *hash_inputs)


class Ranking:
    """Ranks a DataFrame with columns `row`, `group` and `lot` (the row's `content_hash`).

    Group keys must be integers, and few enough to collect to the driver: `counts` holds the size
    of each group. The input is scanned twice, or three times if it contains hot keys.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._tallies = materialize(
            rows.groupBy("group", "lot").agg(count("*").alias("copies"))
        )
        self.counts = dict(self._tallies.groupBy("group").sum("copies").collect())

    def ranked(self, groups: Sequence[int]) -> DataFrame:
        """Return each `row` with its `group` and its zero-based `rank` within that group.

        Rows are spread evenly across partitions, sorted in the order of `groups` and then by rank.
        """
        spark = self._rows.sparkSession
        group_sizes = [self.counts[group] for group in groups]
        rows_per_task = max(
            sum(group_sizes) // shuffle_partitions(spark) + 1, _MIN_ROWS_PER_TASK
        )
        hot_keys = self._tallies.where(F.col("copies") > rows_per_task // 4).collect()
        spans, hot_splits = self._lay_out(groups, hot_keys, rows_per_task)

        def broadcast_table(rows: Sequence, schema: str) -> DataFrame:
            return broadcast(create_small_table(spark, rows, schema))

        def with_task(rows: DataFrame) -> DataFrame:
            prefix_expr = f"shiftright(lot, {64 - _HASH_PREFIX_BITS}) + {1 << _HASH_PREFIX_BITS - 1}"
            task_expr = f"int((base + shiftright(({prefix_expr}) * spread, {_HASH_PREFIX_BITS})) DIV {rows_per_task})"
            joined_df = rows.join(broadcast_table(spans, _SPAN_SCHEMA), "group").where(
                "lot BETWEEN low AND high"
            )
            return joined_df.withColumn("task", expr(task_expr))

        task_sizes = Counter(
            dict(with_task(self._tallies).groupBy("task").sum("copies").collect())
        )
        for _, _, task, copies in hot_splits:
            task_sizes[task] += copies
        tasks = range(sum(group_sizes) // rows_per_task + 1)
        task_offsets = zip(
            tasks, accumulate((task_sizes[task] for task in tasks), initial=0)
        )
        group_offsets = zip(groups, accumulate(group_sizes, initial=0))

        assigned_df = with_task(self._rows).selectExpr(
            "group", "lot", "row", "task", "1L AS copies"
        )
        if hot_keys:
            hot_df = self._rows.join(
                broadcast_table(hot_splits, _TASK_COUNT_SCHEMA),
                ["group", "lot"],
                "semi",
            )
            deduped_df = hot_df.dropDuplicates(["group", "lot"])
            assigned_df = assigned_df.unionByName(
                deduped_df.join(
                    broadcast_table(hot_splits, _TASK_COUNT_SCHEMA), ["group", "lot"]
                )
            )
        # The lower 33 bits of this id are the row index within the partition.
        row_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        return (
            assigned_df.repartitionById(len(tasks), "task")
            .join(broadcast_table(group_offsets, "group BIGINT, start BIGINT"), "group")
            .sortWithinPartitions("start", "lot")
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .withColumn("within", row_index)
            .join(broadcast_table(task_offsets, "task INT, before BIGINT"), "task")
            .selectExpr("row", "group", "before + within - start AS rank")
        )

    def _lay_out(
        self, groups: Sequence[int], hot_keys: list, rows_per_task: int
    ) -> tuple[list, list]:
        """Return the hash ranges between hot keys, with offsets, and per-task hot key counts."""
        hot_keys_by_group = defaultdict(list)
        for group, row_hash, copies in sorted(hot_keys):
            hot_keys_by_group[group].append((row_hash, copies))
        spans, hot_splits, offset = [], [], 0
        for group in groups:
            low = LOWEST_HASH
            n_regular_rows = self.counts[group] - sum(
                copies for _, copies in hot_keys_by_group[group]
            )
            for row_hash, copies in hot_keys_by_group[group]:
                spans.append((group, low, row_hash - 1, offset, n_regular_rows))
                start = offset + (
                    (row_hash - LOWEST_HASH >> 64 - _HASH_PREFIX_BITS) * n_regular_rows
                    >> _HASH_PREFIX_BITS
                )
                for task in range(
                    start // rows_per_task, (start + copies - 1) // rows_per_task + 1
                ):
                    task_copies = min(start + copies, (task + 1) * rows_per_task) - max(
                        start, task * rows_per_task
                    )
                    hot_splits.append((group, row_hash, task, task_copies))
                low, offset = row_hash + 1, offset + copies
            spans.append((group, low, HIGHEST_HASH, offset, n_regular_rows))
            offset += n_regular_rows
        return [span for span in spans if span[1] <= span[2]], hot_splits
