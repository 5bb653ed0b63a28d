"""Test the prefix-filtered contamination join against a brute-force search."""

import random
from collections import Counter, defaultdict

import pytest

from starcast.llm import jobs, jobs_sql
from starcast.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from starcast.sources.tables import create_small_table
from tests.llm.corpus import documents, ngrams, generate_text, split_words
from tests.support import assert_same_table, row_counts, run_sql

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id BIGINT, text STRING"
ITEMS = [
    (10, generate_text(1, 80)[100:260].replace(" ", " - ")),
    (9, generate_text(1, 80)[150:400]),
    (9, generate_text(2, 70)[:90]),
    (None, generate_text(3, 60)),
    (1, "One!"),
    (2, "la la"),
    (3, "la " * 20),
    (4, None),
    (5, "..."),
    (6, "menu home menu home"),
]


def reference_contamination(rows, items, window: int = 13) -> list[tuple]:
    """Return (doc ID, word count, matched word count, item IDs, contaminated) for each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in ngrams(split_words(text, WORD_PATTERN), window):
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                item_ids,
                0 < len(words) <= 20 * len(matched_positions),
            )
        )
    return results


def spark_contamination(
    spark, rows, items, rule: ContaminationRule = ContaminationRule()
) -> Counter:
    benchmark_df = create_small_table(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(documents(spark, rows), benchmark_df, rule)
    return Counter(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in result_df.collect()
    )


@pytest.mark.parametrize("items", [ITEMS, []], ids=["odd_items", "no_items"])
def test_contamination_matches_brute_force(shuffling, rows, items):
    assert spark_contamination(shuffling, rows, items) == Counter(
        reference_contamination(rows, items)
    )


@pytest.mark.parametrize("window", [2, 6])
def test_ignores_out_of_order_shingles(spark, window):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 30)))) for i in range(200)]
    items = [(i, " ".join(rng.choices("abc", k=rng.randint(4, 9)))) for i in range(15)]
    assert spark_contamination(
        spark, rows, items, ContaminationRule(window)
    ) == Counter(reference_contamination(rows, items, window))


def test_partial_containment_detects_edited_items(spark):
    rng, expected = random.Random(0), Counter()
    items = [split_words(generate_text(n, 22), WORD_PATTERN) for n in range(6)]
    edited_items = [
        [w if rng.random() < 0.92 else "x" for w in items[n % 6]] for n in range(150)
    ]
    for n, words in enumerate(edited_items):
        n_aligned = sum(
            a == b for a, b in zip(ngrams(words, 3), ngrams(items[n % 6], 3))
        )
        expected[
            (
                (n, 24, 22, (str(n % 6),), True)
                if n_aligned >= 14
                else (n, 24, 0, (), False)
            )
        ] += 1
    rows = [(n, " ".join(["y", *words, "z"])) for n, words in enumerate(edited_items)]
    rule = ContaminationRule(window=50, containment_percent=70)
    assert (
        spark_contamination(spark, rows, list(enumerate(map(" ".join, items))), rule)
        == expected
    )


def test_drops_only_documents_with_at_least_five_percent_overlap(shuffling, rows):
    rows = rows and [*rows, (20, "one" + " x" * 19), (21, "one" + " x" * 20)]
    clean_df = drop_contaminated(
        documents(shuffling, rows), create_small_table(shuffling, ITEMS, ITEM_SCHEMA)
    )
    expected = [
        row
        for row, result in zip(rows, reference_contamination(rows, ITEMS))
        if not result[-1]
    ]
    assert row_counts(clean_df) == row_counts(documents(shuffling, expected))


def test_job_matches_reference_sql(spark, corpus_data):
    expected = run_sql(jobs_sql.BENCHMARK_OVERLAP, corpus_data)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        jobs.measure_benchmark_overlap(spark, corpus_data).toArrow(), expected
    )
