"""Prefix trie of conversations, for finding shared prefixes and the savings from deduplicating them.

1. Hash each turn's depth, role and text into a 128-bit key, to avoid shuffling the texts.
2. Split each conversation into bands with a bounded number of turns. Identical bands form one path.
3. Sort the paths and build a forest from each bounded run of them, as described in `forest`.
4. Repeat the sort and build on the paths left unresolved, until a single run remains.

Subtrees can span several bands. The deeper bands, which few conversations reach, are therefore built
in a preliminary pass. Each of their tries propagates its totals up through the bands of its member
with the smallest `conv_id`.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from starcast.llm.arrays import list_array
from starcast.llm.forest import Forest, Path, Tally
from starcast.llm.tasks import Batches, map_batches, sanitized_text
from starcast.operators.lookup import lookup
from starcast.operators.numbering import add_row_numbers
from starcast.operators.prepare import append
from starcast.session import shuffle_partitions
from starcast.sources.scratch import materialize

BAND_TURNS = 256
RUN_PATHS = 2048

# Each run leaves two paths unresolved, so shorter runs might not reduce the number of paths.
_MIN_RUN_PATHS = 8

_ROLLUP_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_TALLY_TYPE = "STRUCT<" + ", ".join(f"{name}: BIGINT" for name in Tally._fields) + ">"
_FOREST_SCHEMA = (
    f"node STRUCT<node_id: BINARY, depth: BIGINT, n_tokens: BIGINT, tally: {_TALLY_TYPE},"
    " parent_id: BINARY, parent_conv_id: BIGINT>,"
    " path STRUCT<top: BIGINT, keys: BINARY, lengths: ARRAY<INT>,"
    f" tallies: ARRAY<STRUCT<level: INT, tally: {_TALLY_TYPE}>>>"
)


class PrefixTrie(NamedTuple):
    """The trie's `nodes`, and `ends`, which maps each `conv_id` to the `node_id` of its last turn.

    Each node has a `node_id`, `parent_id` and `depth`. `n_convs` counts its members: the
    conversations that start with its prefix. `conv_id` and `parent_conv_id` are the smallest member
    ids of the node and of its parent. `n_tokens` is the length of its last turn in code points.
    `n_children` counts its children, and `n_leaves` counts the leaves of its subtree, which includes
    the node itself. `saved_tokens` is the saving from storing each node of that subtree once rather
    than once per member.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    members: DataFrame | None = None,
    *,
    band_turns: int = BAND_TURNS,
    run_paths: int = RUN_PATHS,
) -> PrefixTrie:
    """Build a prefix trie from rows with `conv_id`, `turn`, `role` and `text`.

    Each distinct prefix of (role, text) pairs is a node, and the root is the empty prefix. `members`
    may list additional `conv_id`s; those without turns end at the root. `band_turns` and `run_paths`
    are tuning parameters and do not affect the result.

    Null roles and texts are treated as empty, and long texts are compared in full. A null `turn`
    sorts first, ties are broken by role and then text, and a duplicate row counts as another turn.
    Rows with a null `conv_id` are dropped. Without conversations there are no nodes. Other columns
    are ignored.
    """
    if band_turns < 1 or run_paths < _MIN_RUN_PATHS:
        raise ValueError(
            f"A band must hold a turn, and a run at least {_MIN_RUN_PATHS} paths"
        )
    banded_turns = _assign_turns_to_bands(_normalize_turns(turns), band_turns)
    if members is not None:
        member_rows = members.selectExpr("bigint(conv_id)", "0L AS top").dropna()
        banded_turns = banded_turns.unionByName(member_rows, allowMissingColumns=True)
    bands = _build_bands(banded_turns, band_turns)

    is_full = F.size("lengths") == band_turns
    base_bands = bands.withColumns(dict.fromkeys(_ROLLUP_COLUMNS, lit(0).cast("long")))
    subtree_roots = _build_nodes(
        base_bands.where("top > 0"), band_turns, run_paths
    ).where("parent_id IS NULL")
    full_bands = _with_descendant_totals(
        bands.where(is_full), subtree_roots, band_turns
    )
    nodes = _build_nodes(
        base_bands.where(~is_full).unionByName(full_bands), band_turns, run_paths
    )
    ends = bands.where(~is_full).select("conv_id", "node_id")
    return PrefixTrie(nodes.where("depth = 0 OR parent_id IS NOT NULL"), ends)


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn, from the `turns` used to build the trie.

    The result stores each shared turn once, and with `ends` can reconstruct every conversation. The
    root has a null role and text. Nulls, ties and duplicates are handled as in `build_prefix_trie`.
    """
    # Include the input partition id in the sort key so that heavily duplicated rows do not cause skew.
    normalized = _normalize_turns(turns).withColumn("part", spark_partition_id())
    numbered = add_row_numbers(normalized, normalized.columns, "number")
    first_row_numbers = materialize(
        numbered.groupBy("conv_id").agg(F.min("number").alias("first"))
    )
    turns_by_depth = lookup(numbered, first_row_numbers, "conv_id").selectExpr(
        "conv_id", "number - first + 1 AS depth", "role", "text"
    )
    return nodes.join(turns_by_depth, ["conv_id", "depth"], "left").select(
        *nodes.columns, "role", "text"
    )


def hash_ends(ends: DataFrame) -> DataFrame:
    """Compute `ends_sha256` for each `node_id`: the SHA-256 of its ascending, comma-joined `conv_id`s.

    Sorting and serialising the ids is distributed across tasks. Only the hashing, which cannot be
    parallelised within a node, reads each node's segments sequentially.
    """

    def serialize_ids(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            runs = pc.run_end_encode(batch["node_id"])
            offsets = np.append(0, runs.run_ends)
            conv_ids = list_array(batch["conv_id"].cast(pa.string()), offsets)
            yield runs.values, batch["conv_id"].take(offsets[:-1]), pc.binary_join(
                conv_ids, ","
            )

    def iter_digests(batches: Batches) -> Iterator[tuple[bytes, str]]:
        segments = (row for batch in batches for row in batch.to_pylist())
        for node_id, node_segments in groupby(segments, itemgetter("node_id")):
            digest = hashlib.sha256(next(node_segments)["ids"].encode())
            for segment in node_segments:
                digest.update(f",{segment['ids']}".encode())
            yield node_id, digest.hexdigest()

    def hash_partition(batches: Batches) -> Iterator[tuple]:
        return (
            tuple(zip(*rows)) for rows in _batched(iter_digests(batches), RUN_PATHS)
        )

    schema = "node_id BINARY, first BIGINT, ids STRING"
    serialized = map_batches(ends.orderBy("node_id", "conv_id"), serialize_ids, schema)
    sorted_segments = serialized.repartition("node_id").sortWithinPartitions(
        "node_id", "first"
    )
    return map_batches(
        sorted_segments, hash_partition, "node_id BINARY, ends_sha256 STRING"
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        col("conv_id").cast("long"),
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        sanitized_text(),
    ).dropna(subset="conv_id")


def _assign_turns_to_bands(turns: DataFrame, band_turns: int) -> DataFrame:
    """Return each turn as a `step` struct that sorts within its band, with the band's start depth as `top`.

    Only long conversations and those with tied turns need row numbers, and only the latter shuffle
    their texts. If the last band is full, a row with a null `step` is added after it.
    """
    irregular_convs = materialize(
        turns.groupBy("conv_id", "turn")
        .count()
        .groupBy("conv_id")
        .agg(F.sum("count").alias("n_turns"), (F.max("count") > 1).alias("tied"))
        .where(f"tied OR n_turns >= {band_turns}")
    )
    hashed = lookup(turns, irregular_convs, "conv_id").selectExpr(
        "conv_id",
        "turn",
        "tied IS NULL AS regular",
        "if(tied, struct(role, text), NULL) AS tie",
        "spark_partition_id() AS part",
        "struct(xxhash64(0, role, text) high, xxhash64(1, role, text) low, length(text) n) AS said",
    )
    hashed = materialize(hashed)
    sort_keys = ["conv_id", "turn", "tie", "part"]
    numbered = add_row_numbers(hashed.where("NOT regular"), sort_keys, "number")
    first_row_numbers = materialize(
        numbered.groupBy("conv_id").agg(F.min("number").alias("first"))
    )
    irregular_turns = lookup(
        numbered.drop("tie"), first_row_numbers, "conv_id"
    ).selectExpr(
        "conv_id",
        f"(number - first) DIV {band_turns} * {band_turns} AS top",
        "struct(number, turn, said) AS step",
    )
    regular_turns = hashed.where("regular").selectExpr(
        "conv_id", "0L AS top", "struct(0L AS number, turn, said) AS step"
    )
    sentinel_rows = irregular_convs.selectExpr(
        "conv_id", f"n_turns DIV {band_turns} * {band_turns} AS top"
    )
    return regular_turns.unionByName(irregular_turns).unionByName(
        sentinel_rows, allowMissingColumns=True
    )


def _build_bands(banded_turns: DataFrame, band_turns: int) -> DataFrame:
    """Aggregate turns into one path per (`conv_id`, `top`), with `keys`, `lengths` and last `node_id`."""

    def build_hex_expr(high: str, low: str) -> str:
        return f"lpad(hex({high}), 16, '0') || lpad(hex({low}), 16, '0')"

    def build_keys_expr(half: str) -> str:
        return f"transform(steps, (step, i) -> xxhash64(top + i, step.said.{half})) AS {half}s"

    bands = materialize(
        banded_turns.groupBy("conv_id", "top")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .selectExpr(
            "conv_id",
            "top",
            "steps.said.n AS lengths",
            build_keys_expr("high"),
            build_keys_expr("low"),
        )
        .selectExpr(
            "conv_id",
            "top",
            "lengths",
            f"unhex(array_join(zip_with(highs, lows, (a, b) -> {build_hex_expr('a', 'b')}), '')) AS keys",
            "aggregate(highs, 0L, (a, b) -> a ^ b) AS high",
            "aggregate(lows, 0L, (a, b) -> a ^ b) AS low",
        )
    )
    cumulative_window = Window.partitionBy("conv_id").orderBy("top")
    prefix_hashes = bands.where(F.size("lengths") == band_turns).select(
        "conv_id",
        (col("top") + band_turns).alias("top"),
        *(
            bit_xor(half).over(cumulative_window).alias(f"top_{half}")
            for half in ("high", "low")
        ),
    )
    first_bands = bands.where("top = 0").selectExpr(
        "*", "0L AS top_high", "0L AS top_low"
    )
    deeper_bands = materialize(
        bands.where("top > 0").join(prefix_hashes, ["conv_id", "top"])
    )
    return first_bands.unionByName(deeper_bands).selectExpr(
        "conv_id",
        "top",
        f"concat(unhex({build_hex_expr('top_high', 'top_low')}), keys) AS keys",
        "lengths",
        f"unhex({build_hex_expr('top_high ^ high', 'top_low ^ low')}) AS node_id",
    )


def _with_descendant_totals(
    full_bands: DataFrame, subtree_roots: DataFrame, band_turns: int
) -> DataFrame:
    """Add to each full band the totals attributed to its conversation in all deeper bands."""
    join_keys = ["conv_id", "top"]
    next_band = subtree_roots.selectExpr(
        "conv_id", f"depth - {band_turns} AS top", *_ROLLUP_COLUMNS
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(desc("top"))
    running_sums = {
        name: F.sum(name).over(bottom_up_window)
        for name in ("n_leaves", "saved_tokens")
    }
    totals = (
        full_bands.select(join_keys)
        .join(next_band, join_keys, "left")
        .fillna(0)
        .withColumns(running_sums)
    )
    return full_bands.join(totals, join_keys)


def _build_nodes(bands: DataFrame, band_turns: int, run_paths: int) -> DataFrame:
    """Build the trie nodes for the given bands. The root of each trie has a null `parent_id`."""
    sums = (F.sum(name).alias(name) for name in _ROLLUP_COLUMNS)
    tally = struct(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"), *sums
    )
    end_tallies = array(struct(F.size("lengths").alias("level"), tally.alias("tally")))
    paths = materialize(
        bands.groupBy("top", "keys", "lengths").agg(end_tallies.alias("tallies"))
    )
    nodes_by_round, is_final_round = [], False
    while not is_final_round:
        n_runs = -(-paths.count() // run_paths)
        if is_final_round := n_runs <= 1:
            partitioned = paths.repartition(1)
        else:
            n_partitions = min(n_runs, shuffle_partitions(paths.sparkSession))
            partitioned = paths.repartitionByRange(n_partitions, "keys")
        forests = _build_run_forests(
            partitioned.sortWithinPartitions("keys"),
            band_turns,
            run_paths,
            is_final_round,
        )
        nodes_by_round.append(forests.where("node IS NOT NULL").select("node.*"))
        paths = forests.where("path IS NOT NULL").select("path.*")

    nodes = append(nodes_by_round)
    if len(nodes_by_round) > 1:
        has_unresolved_parent = expr("parent_id IS NOT NULL AND parent_conv_id IS NULL")
        parents = append(nodes_by_round[1:]).selectExpr(
            "node_id parent_id", "tally.conv_id parent_conv_id"
        )
        resolved = lookup(
            nodes.where(has_unresolved_parent).drop("parent_conv_id"),
            parents,
            "parent_id",
        )
        nodes = nodes.where(~has_unresolved_parent).unionByName(resolved)
    return nodes.select(
        "node_id", "parent_id", "depth", "parent_conv_id", "n_tokens", "tally.*"
    )


def _build_run_forests(
    sorted_paths: DataFrame, band_turns: int, run_paths: int, is_final_round: bool
) -> DataFrame:
    """Build and materialize a forest per run. Each row is a finalised `node` or a contracted `path`."""

    def build_forests(batches: Batches) -> Iterator[tuple]:
        paths = (Path.from_row(row) for batch in batches for row in batch.to_pylist())
        for run in _batched(paths, run_paths):
            forest = Forest(run, band_turns, is_final_round)
            for nodes in forest.closed_nodes():
                yield nodes, [None] * len(nodes)
            contracted = forest.contracted()
            yield [None] * len(contracted), contracted

    return materialize(map_batches(sorted_paths, build_forests, _FOREST_SCHEMA))


def _batched(items: Iterator, size: int) -> Iterator[list]:
    while batch := list(islice(items, size)):
        yield batch
