"""Test dominance reduction and best-fit packing against brute force, and sequence round trips."""

import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.errors import DataCheckError
from starcast.llm import jobs
from starcast.llm.bin_packing import (
    BinPattern,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from starcast.llm.packing import assemble_sequences, pack_pieces, read_sequences
from starcast.sources.tables import create_small_table
from tests.llm.corpus import documents, reference_token_ids, read_text_rows
from tests.support import row_counts

CAPACITY = 30
ITEMS = st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=9)


@cache
def fewest_bins(items: tuple[int, ...], room: int = 0) -> int:
    bin_counts = (
        fewest_bins(
            items[:i] + items[i + 1 :], (room if item <= room else CAPACITY) - item
        )
        + (item > room)
        for i, item in enumerate(items)
    )
    return min(bin_counts, default=0)


def expand_plan(plan: list[BinPattern]) -> list[list[int]]:
    return [
        [length for length, n in content for _ in range(n)]
        for content, count in plan
        for _ in range(count)
    ]


def expected_pieces(rows) -> Counter:
    pieces = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(jobs.BYTE_TOKENIZER, [t for _, t in rows])
    ):
        starts = [0, *range(len(ids) % 1024 + 1, len(ids) + 1, 1024)]
        for index, piece in enumerate(np.split(np.array([*ids, 2], "<u4"), starts[1:])):
            pieces[doc_id, index, starts[index], len(piece), zlib.crc32(piece)] += 1
    return pieces


@settings(max_examples=500, deadline=None)
@given(ITEMS)
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_patterns, remaining_counts = reduce_by_dominance(Counter(items), CAPACITY)
    bins = expand_plan(fixed_patterns)
    assert all(sum(content) <= CAPACITY for content in bins)
    assert sum(map(Counter, bins), remaining_counts) == Counter(items)
    remaining_items = tuple(sorted(remaining_counts.elements()))
    assert len(bins) + fewest_bins(remaining_items) == fewest_bins(tuple(sorted(items)))


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed_patterns, remaining_counts = reduce_by_dominance(
        Counter([29, 22, 8, 14, 10, 5]), CAPACITY
    )
    assert expand_plan(fixed_patterns) == [[29], [22, 8], [14, 10, 5]]
    assert not remaining_counts


@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_batched_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    assert sorted(
        map(sum, expand_plan(best_fit_decreasing(Counter(items), CAPACITY)))
    ) == sorted(loads)


def test_plan_size_is_bounded_for_large_item_counts():
    histogram = {length: 10**12 // (length + 200) for length in range(1, 1025)}
    plan = plan_bins(histogram, 1024)
    assert len(plan) < 5000
    assert sum(count * n for content, count in plan for _, n in content) == sum(
        histogram.values()
    )


def test_assembled_sequences_preserve_all_pieces(shuffling, rows):
    packed_df = pack_pieces(
        jobs.build_training_pieces(documents(shuffling, rows)), 1024
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert Counter(
        (*piece[:4], zlib.crc32(piece.ids)) for piece in pieces
    ) == expected_pieces(rows)
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert all(len(ids) <= 4 * 1024 for ids in sequences.values())
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_stored_sequences_are_contiguous_and_contain_all_tokens(
    shuffling, rows, tmp_path
):
    manifest = jobs.store_sequences(documents(shuffling, rows), str(tmp_path)).collect()
    assert Counter(piece[:5] for piece in manifest) == expected_pieces(rows)
    sequences = read_sequences(shuffling, str(tmp_path)).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    stored_pieces = Counter()
    for sequence_id, ids, pieces in sequences:
        assert len(ids) <= 4 * 1024
        next_offset = 0
        for doc_id, piece, start, length, offset in pieces:
            assert offset == next_offset
            next_offset += length
            checksum = zlib.crc32(ids[4 * offset : 4 * next_offset])
            stored_pieces[
                doc_id, piece, start, length, checksum, sequence_id, offset
            ] += 1
        assert 4 * next_offset == len(ids)
    assert stored_pieces == Counter(map(tuple, manifest))
    assert not list(tmp_path.glob("v*/kind=loose"))


def test_duplicate_pieces_do_not_cause_partition_skew(spark):
    pieces_df = spark.range(3000).selectExpr("if(id < 1000, 0, id) AS name")
    packed_df = pack_pieces(pieces_df.selectExpr("name", "name % 5 + 3 AS length"), 10)
    assert (
        max(row_counts(packed_df.selectExpr("spark_partition_id()")).values())
        < 1.3 * 3000 / 8
    )
    assert packed_df.select("sequence_id", "offset").distinct().count() == 3000


def test_packing_preserves_extra_columns_and_is_independent_of_partitioning(spark):
    pieces_df = spark.range(300).selectExpr(
        "id AS lot", "id % 9 + 1 AS length", "0 rank", "0 offset"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == ["lot", "length", "rank", "sequence_id", "offset"]
    assert row_counts(packed_df) == row_counts(
        pack_pieces(pieces_df.repartition(3), 10)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(DataCheckError):
        pack_pieces(create_small_table(spark, [(5,), (length,)], "length INT"), 10)


def test_job_sequence_count_is_near_lower_bound(spark, corpus_data):
    pieces = jobs.pack_documents(spark, corpus_data).collect()
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(
        read_text_rows(corpus_data)
    )
    lower_bound = math.ceil(sum(piece.length for piece in pieces) / 1024)
    assert len({piece.sequence_id for piece in pieces}) <= 1.005 * lower_bound
