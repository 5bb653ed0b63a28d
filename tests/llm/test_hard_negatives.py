"""Test Hilbert keys, score bounds and hard negative mining against brute-force enumeration."""

import math
from collections import Counter
from itertools import product
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starcast.errors import DataCheckError
from starcast.llm import hard_negatives, jobs
from starcast.llm.hilbert import hilbert_keys
from starcast.llm.vector_blocks import (
    inner_products,
    compute_score_bounds,
    write_vector_blocks,
)
from starcast.sources.tables import create_small_table
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import row_counts

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0], 1),
    (0, [1.0, 0.0], 1),
    (-50, [-0.3, 0.9, 0.1], 2),
    (100, [], 2),
    (150, [1.0, None], 1),
    (200, [1.0, 1.0], 77),
    (1, [100 / 256, 0.0], 1),
    (2, [95 / 256], 2),
    (3, [96 / 256], 2),
    (4, [50 / 256, 0.0], 3),
    (5, [49.9 / 256, 0.0], 3),
    (6, [-1.0, 0.0], 1),
    (7, [-0.7, 0.0], 2),
    (8, [0.3, math.nan], 2),
    (9, [0.3, -math.inf], 2),
    (10, None, 2),
    (11, [0.3, 0.0], None),
    (None, [0.3, 0.0], 2),
    (12, [0.0, 0.0], 1),
    (13, [0.001, 0.5], 3),
    (13, [0.001, 0.5], 3),
    (14, [2.0**40 + 1 / 256, 0.0], 1),
    (15, [2.0**39 + 1 / 256, 0.0], 2),
    (16, [2.0**39, 0.0], 2),
]


def make_embeddings_df(spark, rows):
    df = create_small_table(
        spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
    )
    extra_columns = {*CONFLICTING_COLUMNS, "block", "shelf", "vector"} - {"label"}
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def brute_force_triples(rows, anchor_stride: int) -> Counter:
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label, *(vector or ()))
        and all(map(math.isfinite, vector))
    ]
    triples = Counter()
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(map(mul, anchor_vector, vector)), i, label)
            for i, vector, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        negatives = [(score, i) for score, i, label in scored if label != anchor_label]
        for positive_score, positive_id, _ in [
            r for r in scored if r[2] == anchor_label and r[1] != anchor_id
        ][:5]:
            candidates = [
                (score, i)
                for score, i in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            for rank, (score, negative_id) in enumerate(candidates[:3], start=1):
                triples[
                    anchor_id, positive_id, rank, negative_id, positive_score, score
                ] += 1
    return triples


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 8), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_keys_are_unique_and_consecutive_cells_are_adjacent(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_score_bounds_match_min_and_max_over_bounding_box_corners():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 9, (20, 4))
    zone_min, zone_max = np.sort(rng.integers(-9, 9, (2, 1, 4)), axis=0)
    scores = vectors @ np.array(list(product(*zip(zone_min[0], zone_max[0])))).T
    lower_bounds, upper_bounds = compute_score_bounds(vectors, zone_min, zone_max)
    assert (lower_bounds[:, 0] == scores.min(axis=1)).all() and (
        upper_bounds[:, 0] == scores.max(axis=1)
    ).all()


def test_scores_are_exact_and_overflow_raises(spark, tmp_path):
    large_vector = np.array([[2**29 + 1, 1]])
    assert inner_products(large_vector, large_vector).item() == (2**29 + 1) ** 2 + 1
    with pytest.raises(OverflowError):
        inner_products(large_vector << 4, large_vector << 4)
    with pytest.raises(DataCheckError):
        write_vector_blocks(make_embeddings_df(spark, [(1, [1e30], 1)]), str(tmp_path))


@pytest.mark.parametrize("rows", [EDGE_CASE_VECTORS, []], ids=["odd", "empty"])
def test_mining_handles_edge_case_vectors_and_score_range_boundaries(spark, rows):
    assert row_counts(
        jobs.mine_training_triples(make_embeddings_df(spark, rows))
    ) == brute_force_triples(rows, 50)


def test_mining_handles_skew_from_duplicate_vectors(shuffling, tmp_path, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_ANCHORS_PER_LOT", 30)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (900, 20)) / 256
    vectors[::3] = vectors[0]
    rows = list(
        zip(rng.permutation(900).tolist(), vectors.tolist(), [0, 0, 1, 2, 3] * 180)
    )
    blocks_df = write_vector_blocks(
        make_embeddings_df(shuffling, rows), str(tmp_path), block_rows=7
    )
    assert max(row_counts(blocks_df.select("shelf")).values()) < 2 * 900 / 7 / 8
    triples_df = hard_negatives.mine_hard_negatives(
        blocks_df, lambda vec_id: vec_id % 9 == 0
    )
    assert row_counts(triples_df) == brute_force_triples(rows, 9)


def test_zone_maps_prune_most_blocks_of_clustered_vectors(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(2)
    block_counts = []
    original_plan_reads = hard_negatives.plan_reads

    def spy_plan_reads(*args):
        plan_df = original_plan_reads(*args)
        block_counts.append(plan_df.agg(F.sum("n_blocks")).first()[0])
        return plan_df

    monkeypatch.setattr(hard_negatives, "plan_reads", spy_plan_reads)
    centroids = rng.choice([-0.35, 0.35], (20, 8))
    vectors = centroids[rng.integers(20, size=4000)] + rng.normal(0, 0.03, (4000, 8))
    rows = list(zip(range(4000), vectors.tolist(), rng.integers(2, size=4000).tolist()))
    blocks_df = write_vector_blocks(
        make_embeddings_df(spark, rows), str(tmp_path), block_rows=32
    )
    triples_df = hard_negatives.mine_hard_negatives(
        blocks_df, lambda vec_id: vec_id % 50 == 0
    )
    assert row_counts(triples_df) == brute_force_triples(rows, 50)
    assert len(block_counts) == 2 and max(block_counts) < 0.35 * 80 * blocks_df.count()
