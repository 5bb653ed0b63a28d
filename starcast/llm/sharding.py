"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a ring of 64-bit hashes. A row is assigned to the first node at
or after its key's hash, and overflows clockwise if that node's shard is full. All rows in the arc
before a node probe the same nodes, so assignments are planned from one count per arc and looked up
by each row's rank within its arc. The plan's size depends only on the number of nodes.
Rows are shuffled once, for ranking, which leaves each task with consecutive slots.
"""

import hashlib
import math
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, shiftright, struct, xxhash64

from starcast.llm.ranking import HIGHEST_HASH, LOWEST_HASH, Ranking, content_hash
from starcast.sources.tables import quoted, create_small_table
from starcast.sources.versions import publish

_CELL_SCHEMA = "cell BIGINT, start BIGINT, end BIGINT, arc INT"
_ASSIGNMENT_SCHEMA = (
    "group INT, low BIGINT, high BIGINT, shard INT, hops INT, first_slot BIGINT"
)


class VirtualNode(NamedTuple):
    """One of a shard's positions on the hash ring."""

    position: int
    shard: int
    replica: int


class ShardAssignment(NamedTuple):
    """Assigns an arc's rows with ranks in [`low`, `high`) to a shard, skipping `hops` nodes."""

    arc: int
    low: int
    high: int
    shard: int
    hops: int


def build_ring(n_shards: int, replicas: int) -> list[VirtualNode]:
    """Return the virtual nodes in clockwise order. Adding a shard does not move existing nodes."""

    def hash_node(shard: int, replica: int) -> int:
        digest = hashlib.sha256(f"{shard}/{replica}".encode()).digest()
        return int.from_bytes(digest[:8], "big", signed=True)

    return sorted(
        VirtualNode(hash_node(s, r), s, r)
        for s in range(n_shards)
        for r in range(replicas)
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    key: str = "doc_id",
    replicas: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add `shard`, `slot` (a gapless index within the shard) and `hops` (full nodes skipped).

    Total capacity is `1 + slack` times the row count, split evenly across shards. With no slack,
    shard sizes therefore differ by at most one; more slack means fewer rows overflow.

    Null keys are hashed like any other. A hash of all columns decides which rows of an arc
    overflow, so even a single hot key cannot overload a shard or task. Null, empty and long texts
    pass through unchanged. Duplicate rows each get a slot, and empty input gives empty output.
    All columns are preserved, except that existing `shard`, `slot` and `hops` are replaced.
    """
    if n_shards < 1 or replicas < 1 or slack < 0:
        raise ValueError(
            "Shards and replicas must be at least 1, and the slack at least 0"
        )
    spark = df.sparkSession
    ring = build_ring(n_shards, replicas)
    payload_df = df.drop("shard", "slot", "hops")
    shift = 64 - len(ring).bit_length()
    cells_df = create_small_table(spark, _iter_ring_cells(ring, shift), _CELL_SCHEMA)
    ranking = Ranking(
        df.select(
            struct(*map(quoted, payload_df.columns)).alias("row"),
            xxhash64(key).alias("position"),
            content_hash(payload_df).alias("lot"),
        )
        .withColumn("cell", shiftright("position", shift))
        .join(broadcast(cells_df), "cell")
        .where("position BETWEEN start AND end")
        .selectExpr("row", "arc AS group", "lot")
    )
    arc_counts = ranking.counts
    total_capacity = sum(arc_counts.values()) + math.ceil(
        sum(arc_counts.values()) * slack
    )
    capacities = [
        total_capacity // n_shards + (shard < total_capacity % n_shards)
        for shard in range(n_shards)
    ]
    # Keep each shard's arcs adjacent so that most tasks write to a single shard.
    assignments = sorted(
        plan_assignments(ring, arc_counts, capacities),
        key=lambda a: (ring[a.arc][1:], a.low),
    )
    return (
        ranking.ranked(
            list(dict.fromkeys(assignment.arc for assignment in assignments))
        )
        .join(
            broadcast(
                create_small_table(
                    spark, _with_first_slots(assignments), _ASSIGNMENT_SCHEMA
                )
            ),
            "group",
        )
        .where("rank >= low AND rank < high")
        .selectExpr("row.*", "shard", "first_slot + rank - low AS slot", "hops")
    )


def plan_assignments(
    ring: list[VirtualNode], arc_counts: Mapping[int, int], capacities: list[int]
) -> list[ShardAssignment]:
    """Assign each arc's rows to shards, probing clockwise one node at a time for spare capacity.

    Every arc tries its own node before any overflow is placed, so only a shard's excess moves.
    """
    loads, assignments = [0] * len(capacities), []
    pending = deque(
        (arc, 0, 0) for arc in sorted(arc_counts, key=lambda a: (ring[a].replica, a))
    )
    while pending:
        arc, n_assigned, hops = pending.popleft()
        shard = ring[(arc + hops) % len(ring)].shard
        n_rows = min(arc_counts[arc] - n_assigned, capacities[shard] - loads[shard])
        if n_rows:
            assignments.append(
                ShardAssignment(arc, n_assigned, n_assigned + n_rows, shard, hops)
            )
            loads[shard] += n_rows
        if n_assigned + n_rows < arc_counts[arc]:
            pending.append((arc, n_assigned + n_rows, hops + 1))
    return assignments


def write_shards(assigned_df: DataFrame, folder: str) -> DataFrame:
    """Publish the result of `assign_shards` partitioned by shard, and read it back.

    Rows are written unchanged without a shuffle, and each file holds consecutive slots in order.
    Empty shards have no partition directory, and empty input publishes an empty version.
    """
    return publish(
        assigned_df.sortWithinPartitions("shard", "slot"),
        folder,
        partition_by=["shard"],
    )


def _with_first_slots(assignments: list[ShardAssignment]) -> Iterator[tuple]:
    """Yield each assignment with its first slot, filling shards in the given order."""
    next_slot = Counter()
    for assignment in assignments:
        yield *assignment, next_slot[assignment.shard]
        next_slot[assignment.shard] += assignment.high - assignment.low


def _iter_ring_cells(
    ring: list[VirtualNode], shift: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each arc once per hash prefix it covers, so the prefix can be an equi-join key."""
    ends = [node.position for node in ring]
    for arc, (prev_end, end) in enumerate(
        zip([LOWEST_HASH - 1, *ends], [*ends, HIGHEST_HASH])
    ):
        for cell in range((prev_end + 1) >> shift, (end >> shift) + 1):
            yield cell, prev_end + 1, end, arc % len(ring)
