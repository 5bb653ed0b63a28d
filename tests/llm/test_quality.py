"""Test the additive model on known functions and the quality classifier on held-out labels."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from starcast.llm import jobs
from starcast.llm.additive import AdditiveModel, fit_additive
from starcast.llm.quality import FEATURES, QualityModel, fit_quality
from starcast.llm.samples import sample_labelled
from starcast.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ngrams,
    exact_log_odds,
    read_text_rows,
    split_words,
)
from tests.support import row_counts


def reference_features(text: str | None) -> list[float]:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(ngrams(words, 3))
    char_counts = Counter("".join(words))
    repeated_positions = {
        i + j
        for i, w in enumerate(ngrams(words, 3))
        if trigram_counts[w] > 1
        for j in range(3)
    }
    char_classes = {
        "letters": lambda char: char.islower() or not char.isascii(),
        "capitals": str.isupper,
        "digits": str.isdigit,
        "symbols": "#*$%&|<>".count,
        "stops": ".,;:".count,
        "exclamations": "!?".count,
        "other": bool,
    }
    class_counts = Counter()
    for char, n in char_counts.items():
        class_counts[
            next(name for name, predicate in char_classes.items() if predicate(char))
        ] += n
    ratios = {
        **{name: (class_counts[name], char_counts.total()) for name in char_classes},
        "word_length": (char_counts.total(), len(words)),
        "short_words": (sum(len(word.encode()) <= 3 for word in words), len(words)),
        "distinct_words": (len(set(words)), len(words)),
        "repeat_words": (len(repeated_positions), len(words)),
        "stutters": (sum(prev == curr for prev, curr in pairwise(words)), len(words)),
        "repeated_lines": (len(lines) - len(set(lines)), len(lines)),
        "words_per_line": (len(words), len(lines)),
        "words": (len(words), 1),
    }
    return [
        numerator / max(denominator, 1)
        for numerator, denominator in map(ratios.get, FEATURES)
    ]


def test_scores_match_reference_implementation(spark, corpus_data):
    model = jobs.quality_model(spark, corpus_data)
    rows = EDGE_CASE_ROWS + read_text_rows(corpus_data)[:300]
    (intercept, edges, tables), expected = model.tables, []
    for _, text in rows:
        features = reference_features(text)
        bins = [
            sum(edge < value for edge in feature_edges)
            for feature_edges, value in zip(edges, features)
        ]
        contributions = (
            table[tuple(bins[index] for index in term)]
            for term, table in tables.items()
        )
        expected.append(1 / (1 + math.exp(-intercept - sum(contributions))))
    scored = model.score(documents(spark, rows)).collect()
    assert [row.score for row in scored] == pytest.approx(expected)


def test_quality_threshold_is_inclusive(spark):
    model = QualityModel(
        AdditiveModel(exact_log_odds(0.7), [np.zeros(0)] * len(FEATURES), {})
    )
    docs = documents(spark, [(1, "Anything.")])
    assert model.score(docs).first().score == 0.7
    assert model.keep_good(docs, 0.7).count() == 1
    assert (
        jobs.with_predictions(model.score(docs), jobs.QUALITY_FOLD).first().predicted
        == 1
    )


def test_fit_learns_nonlinear_effect_and_pairwise_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = (
        (np.abs(features[:, 0]) > 0.7) | (features[:, 1] * features[:, 3] > 0)
    ).astype(int)
    main_effects_model, interaction_model = (
        fit_additive(features[:4000], labels[:4000], pairs=n) for n in (0, 1)
    )
    assert list(interaction_model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert (
        np.mean((main_effects_model.predict(features[4000:]) > 0.5) == labels[4000:])
        < 0.7
    )
    assert (
        np.mean((interaction_model.predict(features[4000:]) > 0.5) == labels[4000:])
        > 0.95
    )


@pytest.mark.parametrize(("labels", "score"), [([], 1), ([1, 1], 1), ([0, 0], 0)])
def test_empty_or_single_class_labels_produce_constant_predictions(labels, score):
    model = fit_additive(np.eye(2)[: len(labels)], np.array(labels))
    assert model.predict(np.eye(2)) == pytest.approx(score, abs=0.01)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels_df = spark.range(500).selectExpr("id AS doc_id", "1 AS x")
    sample = row_counts(sample_labelled(docs, labels_df, "x", 10))
    assert sample.total() == 10
    assert sample == row_counts(
        sample_labelled(docs.repartition(3), labels_df.repartition(2), "x", 10)
    )


def test_duplicate_labels_do_not_change_sample(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels_df = spark.range(500).selectExpr("id AS doc_id", "1 AS x")
    duplicated_df = spark.range(20 * 500).selectExpr("id % 500 AS doc_id", "1 AS x")
    expected, actual = (
        row_counts(sample_labelled(docs, df, "x", 10))
        for df in (labels_df, duplicated_df)
    )
    assert actual == expected


def test_score_depends_only_on_text(shuffling, rows):
    labels = [(10, 0), (9, 0), (4, 0), (110, 1), (120, 1)]
    labels += [(7, 1), (7, 1), (3, None), (None, 1), (55, 0)]
    docs = documents(shuffling, rows)
    model = fit_quality(
        docs, create_small_table(shuffling, labels, "doc_id BIGINT, quality INT")
    )
    scored = model.score(docs).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row.score <= 1 for row in scored)
    texts = [text or "" for _, text in rows]
    assert len({(text, row.score) for text, row in zip(texts, scored)}) == len(
        set(texts)
    )
    expected = Counter(
        tuple(doc) for doc, row in zip(docs.collect(), scored) if row.score >= 0.7
    )
    assert row_counts(model.keep_good(docs, 0.7)) == expected


def test_job_predicts_held_out_labels(spark, corpus_data):
    labels = pd.read_parquet(f"{corpus_data}/labels.parquet")
    held_out = (
        jobs.quality_scores(spark, corpus_data)
        .where("held_out")
        .toPandas()
        .merge(labels)
    )
    assert len(held_out) > 80
    assert (held_out.predicted == held_out.quality).mean() > 0.98
