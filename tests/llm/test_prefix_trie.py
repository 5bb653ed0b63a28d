"""Test the prefix trie against brute-force prefix enumeration, using synthetic chat turns."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starcast.llm import jobs
from starcast.llm.forest import KEY_BYTES, Forest, Path, Tally
from starcast.llm.prefix_trie import build_prefix_trie, hash_ends, with_last_turns
from starcast.sources.tables import create_small_table
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import row_counts

COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)
EDGE_CASE_TURNS = [
    (1, None, None, None),
    (1, 0, "user", "x" * 200_000),
    (2, 5, "", ""),
    (2, 9, "user", "x" * 200_000),
    (3, 5, "", ""),
    (3, 9, "user", "x" * 199_999 + "y"),
    (4, 0, "user", "é🙂"),
    (4, 0, "assistant", "z"),
    (4, 0, "user", "é🙂"),
    (-(2**62), 1, "assistant", "z"),
    (-(2**62), 2, "user", "é🙂"),
    (10, 0, "assistan", "tz"),
    (9, 0, "assistan", "tz"),
    (None, 0, "user", "lost"),
]


def make_conversations_df(spark, turns):
    turns_df = create_small_table(
        spark, turns, "conv_id BIGINT, turn INT, role STRING, text STRING"
    )
    return turns_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "top", "tied", "step"], lit("extra"))
    )


def build_turn_sequences(turns, conv_ids=()) -> dict[int, tuple]:
    conversations = {conv_id: [] for conv_id in conv_ids}
    for conv_id, turn, role, text in turns:
        conversations.setdefault(conv_id, []).append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    conversations.pop(None, None)
    return {
        conv_id: tuple(turn[2:] for turn in sorted(conv_turns))
        for conv_id, conv_turns in conversations.items()
    }


def brute_force_trie_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, conv_turns in sorted(conversations.items()):
        for depth in range(len(conv_turns) + 1):
            ids_by_prefix[conv_turns[:depth]].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        n_leaves = sum(not child_counts[path] for path in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1])
            for path in subtree
            if path
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == prefix
        )
        parent_conv_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        stats = len(ids), child_counts[prefix], n_leaves, saved_tokens
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_conv_id,
                *stats,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return nodes


def as_path(conv_id: int, turns: tuple) -> Path:
    keys = (
        sha256(repr(indexed_turn).encode()).digest()[:KEY_BYTES]
        for indexed_turn in enumerate(turns)
    )
    terminal_stats = [(len(turns), Tally(conv_id, 1, 0, 0, 0))]
    return Path(
        0,
        bytes(KEY_BYTES) + b"".join(keys),
        [len(text) for _, text in turns],
        terminal_stats,
    )


@given(
    st.lists(
        st.lists(st.sampled_from(["", "a", "bb"]), max_size=5), min_size=1, max_size=30
    ),
    st.integers(1, 7),
)
def test_merged_contracted_forests_match_brute_force_for_any_run_size(texts, run_size):
    conversations = {
        conv_id: tuple(("user", text) for text in conv_texts)
        for conv_id, conv_texts in enumerate(texts)
    }
    paths, nodes, contracted_paths = (
        sorted(as_path(*entry) for entry in conversations.items()),
        [],
        [],
    )
    for start in range(0, len(paths), run_size):
        forest = Forest(paths[start : start + run_size], band_turns=99, whole=False)
        nodes += sum(forest.closed_nodes(), [])
        contracted_paths += forest.contracted()
    nodes += sum(Forest(contracted_paths, band_turns=99, whole=True).closed_nodes(), [])
    min_conv_ids = {node.node_id: node.tally.conv_id for node in nodes}
    assert all(
        node.parent_conv_id in (None, min_conv_ids.get(node.parent_id))
        for node in nodes
    )
    actual = [
        (n.tally.conv_id, n.depth, min_conv_ids.get(n.parent_id), *n.tally[1:])
        for n in nodes
    ]
    assert Counter(actual) == Counter(
        node[:-1] for node in brute_force_trie_nodes(conversations)
    )


@pytest.mark.parametrize("turns", [EDGE_CASE_TURNS, []], ids=["odd", "empty"])
def test_trie_handles_edge_case_turns_and_empty_conversations(spark, turns):
    conv_ids = [1, 77, 8, 8, None] if turns else []
    conv_ids_df = create_small_table(spark, zip(conv_ids), "conv_id BIGINT")
    nodes_df = jobs.build_trie_nodes(make_conversations_df(spark, turns), conv_ids_df)
    assert row_counts(nodes_df) == Counter(
        brute_force_trie_nodes(build_turn_sequences(turns, conv_ids))
    )


def test_small_bands_and_runs_handle_skewed_prefixes_duplicates_and_long_conversations(
    shuffling,
):
    rng = random.Random(0)
    texts = [
        rng.choices(["hi", "yes", "no way"], [6, 2, 1], k=n % 10) for n in range(150)
    ]
    texts += [["hi", "yes", "hi"]] * 70 + [["hi"] * 400, ["hi"] * 390 + ["bye"]]
    rng.shuffle(texts)
    turns = [
        (c, 3 * n, "user", text)
        for c, conv_texts in enumerate(texts)
        for n, text in enumerate(conv_texts)
    ]
    turns_df = make_conversations_df(shuffling, turns)
    conv_ids_df = shuffling.range(len(texts)).toDF("conv_id")
    nodes_df, terminals_df = build_prefix_trie(
        turns_df, conv_ids_df, band_turns=3, run_paths=32
    )
    expected = brute_force_trie_nodes(build_turn_sequences(turns, range(len(texts))))
    assert row_counts(nodes_df.select(*COLUMNS)) == Counter(
        node[:-1] for node in expected
    )
    depths_df = terminals_df.join(
        nodes_df.select("node_id", "depth"), "node_id"
    ).select("conv_id", "depth")
    assert row_counts(depths_df) == Counter(enumerate(map(len, texts)))


@pytest.mark.parametrize("turns", [EDGE_CASE_TURNS, []], ids=["odd", "empty"])
def test_conversations_can_be_reconstructed_from_nodes(spark, turns):
    turns_df = make_conversations_df(spark, turns)
    nodes_df, terminals_df = build_prefix_trie(turns_df)
    nodes_with_turns = with_last_turns(nodes_df, turns_df).collect()
    nodes_by_id = {bytes(node.node_id): node for node in nodes_with_turns}

    def reconstruct_turns(node_id: bytes) -> tuple:
        node = nodes_by_id[bytes(node_id)]
        return (
            (*reconstruct_turns(node.parent_id), (node.role, node.text))
            if node.depth
            else ()
        )

    assert {
        row.conv_id: reconstruct_turns(row.node_id) for row in terminals_df.collect()
    } == build_turn_sequences(turns)
    assert len(nodes_with_turns) == len(
        brute_force_trie_nodes(build_turn_sequences(turns))
    )
    assert all((node.text is None) == (node.depth == 0) for node in nodes_with_turns)


def test_conversation_ids_are_hashed_in_sorted_order_across_partitions(spark):
    terminals_df = spark.range(-40_000, 40_000).selectExpr(
        "X'01' AS node_id", "-id AS conv_id"
    )
    sorted_ids_csv = ",".join(map(str, range(-39_999, 40_001)))
    assert (
        hash_ends(terminals_df).first().ends_sha256
        == sha256(sorted_ids_csv.encode()).hexdigest()
    )
