"""Test the blocked matrix product and connected components against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import jaccard, jobs, jobs_sql
from starcast.llm.arrays import lengths_to_offsets
from starcast.llm.components import connected_components
from starcast.llm.incidence import Rows, count_overlaps
from starcast.llm.jaccard import drop_near_duplicates, jaccard_join
from starcast.llm.stripes import (
    ColumnFrequencies,
    split_into_shuffle_blocks,
    build_deduplicated_batches,
)
from tests.llm.corpus import documents, ngrams, generate_text, split_words
from tests.support import assert_same_table, row_counts, run_sql


def brute_force_clusters(
    rows, shingle_size: int = 5, threshold: Fraction = Fraction(3, 4)
) -> Counter:
    shingle_sets = [set(ngrams(split_words(text), shingle_size)) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            link_counts.update((i, j))
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    ids = [doc_id for doc_id, _ in rows]
    return Counter(
        (
            ids[i],
            len(shingle_sets[i]),
            min({ids[j] for j in members} - {None}, default=None),
            link_counts[i],
        )
        for i, members in enumerate(components)
    )


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Generate many exact and near duplicates, sliding windows, and texts sharing a long prefix."""
    rng = random.Random(0)
    base_words = split_words(generate_text("base", 90))
    chain_words = split_words(generate_text("chain", 260))
    texts = [generate_text("copied", 20)] * 1100
    for _ in range(150):
        words = base_words[: rng.randint(60, 90)]
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["so", "to"])
        texts.append(" ".join(words))
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 200, 8)]
    texts += [
        f"{generate_text('copied', 20)} {generate_text(n, n % 9)}" for n in range(40)
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g h i j",
        "a b",
        "A  b",
        "a b c",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_pages(n_pages: int, paragraphs: int) -> list[tuple[int, str]]:
    """Generate pages of 12 paragraphs each, sampled from a shared pool."""
    rng = random.Random(0)
    pool = [generate_text(f"paragraph {n}", 40) for n in range(paragraphs)]
    return [(n, "\n".join(rng.sample(pool, 12))) for n in range(n_pages)]


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of tile rows passed to each `jaccard._multiply` call."""
    tile_row_counts = []
    original_multiply = jaccard._multiply

    def spy_multiply(matrix, tiles, bound):
        tile_row_counts.append(tiles.count())
        return original_multiply(matrix, tiles, bound)

    monkeypatch.setattr(jaccard, "_multiply", spy_multiply)
    return tile_row_counts


@pytest.mark.parametrize("density", [0.002, 0.3])
def test_overlap_counts_match_matrix_product_for_sparse_and_dense_input(density):
    left, right = (
        np.random.default_rng(n).random((n, 9000)) < density for n in (300, 400)
    )

    def to_sparse_rows(matrix: np.ndarray) -> Rows:
        return Rows(
            np.arange(len(matrix)),
            matrix.nonzero()[1],
            lengths_to_offsets(matrix.sum(axis=1)),
        )

    assert (
        count_overlaps(to_sparse_rows(left), to_sparse_rows(right))
        == left.astype("f4") @ right.T
    ).all()


def test_connected_components_separates_path_and_star_graphs(spark):
    endpoint_exprs = (
        "xxhash64(id) AS one",
        "xxhash64(if(id < 200, id + 1, 999)) AS other",
    )
    edges_df = spark.range(500).where("id != 200").selectExpr(*endpoint_exprs)
    assert sorted(
        row_counts(connected_components(edges_df).select("label")).values()
    ) == [201, 300]


def test_edge_case_rows_match_brute_force(spark, rows):
    assert row_counts(jaccard_join(documents(spark, rows))) == brute_force_clusters(
        rows
    )


@pytest.mark.parametrize(
    ("size", "threshold", "block_rows"),
    [(5, Fraction(3, 4), 16), (2, Fraction(3, 5), 768)],
)
def test_counts_each_link_exactly_once(shuffling, size, threshold, block_rows):
    rows = make_near_duplicate_rows()
    options = {
        "shingle_words": size,
        "threshold": float(threshold),
        "block_rows": block_rows,
    }
    joined_df = jaccard_join(documents(shuffling, rows), **options)
    assert row_counts(joined_df) == brute_force_clusters(rows, size, threshold)


def test_skipping_link_counts_gives_same_components_with_fewer_tiles(spark, tile_rows):
    rows = make_near_duplicate_rows()
    rows += [(5000 + n, f"{generate_text('crowd', 60)} {n}") for n in range(600)]
    # These pairs share the large cluster's text but match only each other, so the first pass
    # rarely finds them.
    rows += [
        (6000 + n, f"{generate_text('crowd', 60)} {generate_text(n // 2, 17)} x{n}")
        for n in range(12)
    ]
    joined_df = jaccard_join(documents(spark, rows), count_links=False, block_rows=3)
    assert row_counts(joined_df) == Counter(
        row[:3] for row in brute_force_clusters(rows)
    )
    assert len(tile_rows) == 2 and tile_rows[1] > 0 and sum(tile_rows) < 600 * 200 / 10


def test_pages_with_shared_paragraphs_match_brute_force(spark):
    rows = make_pages(500, paragraphs=17)
    assert row_counts(
        jaccard_join(documents(spark, rows), block_rows=64)
    ) == brute_force_clusters(rows)


def test_tile_rows_scale_linearly_for_pages_with_shared_paragraphs(spark, tile_rows):
    for n_pages in (2000, 8000):
        rows = make_pages(n_pages, paragraphs=1000)
        rows += [(n_pages + n, f"{text} Fin.") for n, text in rows[::100]]
        joined_rows = jaccard_join(documents(spark, rows), count_links=False).collect()
        assert all(row.component_id == row.doc_id % n_pages for row in joined_rows)
    assert tile_rows[1] < 4.5 * tile_rows[0] and tile_rows[1] < 8000


def test_shuffle_size_stays_bounded_as_bucket_count_grows():
    texts = pa.array([generate_text(seed, 700) for seed in range(800)])
    (batch,) = build_deduplicated_batches([texts], 5)
    empty_frequencies = ColumnFrequencies(*np.zeros((2, 0), np.int64))
    for n_buckets in (8, 63, 2000):
        *_, payloads = split_into_shuffle_blocks(batch, 0, empty_frequencies, n_buckets)
        assert sum(map(len, payloads)) < 7.1 * len(batch.columns)


def test_join_matches_brute_force_with_thousands_of_stripes(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_ENTRIES_PER_STRIPE", 15)
    rows = make_near_duplicate_rows()
    assert row_counts(jaccard_join(documents(spark, rows))) == brute_force_clusters(
        rows
    )


def test_deduplication_keeps_one_row_per_component(spark, rows):
    duplicates = [
        (2**62, "ONE"),
        (7, generate_text(1, 80)),
        (None, generate_text(1, 80)),
    ]
    expected = list((Counter(rows) - Counter(duplicates)).elements())
    assert row_counts(drop_near_duplicates(documents(spark, rows))) == row_counts(
        documents(spark, expected)
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_job_matches_reference_sql(spark, corpus_data, count_links):
    query = jobs_sql.JACCARD_LINKS if count_links else jobs_sql.JACCARD_COMPONENTS
    result_df = jobs.find_jaccard_components(spark, corpus_data, count_links)
    assert_same_table(result_df.toArrow(), run_sql(query, corpus_data))
