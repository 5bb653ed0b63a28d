"""Test the CRF against brute-force enumeration and line labeling against reference counts."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from starcast.llm import jobs
from starcast.llm.crf import UNKNOWN, ChainModel
from starcast.llm.line_labels import (
    PRIOR_MODEL,
    _extract_line_features,
    _weak_labels,
    _to_feature_matrix,
    fit_line_model,
    label_lines,
)
from starcast.llm.signals import split_lines
from starcast.llm.words import WordSpans
from tests.llm.corpus import (
    documents,
    ngrams,
    generate_text,
    read_text_rows,
    split_words,
)


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(ngrams(words, 3))
    repeated_positions = {
        i + j
        for i, w in enumerate(ngrams(words, 3))
        if trigram_counts[w] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(9, 3))
    offsets = np.array([0, 1, 1, 9])
    decoded = model.decode(features, offsets)
    for start, end in pairwise(offsets):
        scores = features[start:end] @ model.weights
        best_path = max(
            product((0, 1), repeat=end - start),
            key=lambda path: scores @ path
            + sum(map(model.transitions.item, pairwise(path))),
        )
        assert tuple(decoded[start:end]) == best_path


@pytest.mark.parametrize("seed", range(10))
def test_likelihood_gradient_and_hessian_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(12, 3))
    weak_labels = rng.choice([0, 1, UNKNOWN, UNKNOWN], 12)
    offsets, expected = np.array([0, 1, 1, 9, 12]), 0
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        transition_counts = [
            np.bincount(2 * path[:-1] + path[1:], minlength=4) for path in paths
        ]
        path_features = np.hstack([paths @ features[start:end], transition_counts])
        weights = np.exp(path_features @ np.append(*model))
        matches_labels = (
            (paths == weak_labels[start:end]) | (weak_labels[start:end] == UNKNOWN)
        ).all(axis=1)
        for sign, w in ((1, weights * matches_labels), (-1, weights)):
            mean = w @ path_features / w.sum()
            cov = np.cov(path_features.T, aweights=w, bias=True)
            expected += sign * np.array([np.log(w.sum()), *mean, *cov.ravel()])
    assert model.derivatives(features, weak_labels, offsets) == pytest.approx(
        expected, abs=1e-10
    )


def test_fit_on_full_sequences_converges_within_ten_passes(corpus_data):
    texts = pa.array(
        [
            *dict(read_text_rows(corpus_data)).values(),
            generate_text(0, 90_000, per_line=3),
        ]
    )
    lines = split_lines(texts, WordSpans(texts))
    gradients = []
    features, _ = _extract_line_features(lines)

    def run_pass(compute_derivatives):
        derivatives = compute_derivatives(
            _to_feature_matrix(features), _weak_labels(features), lines.offsets
        )
        gradients.append(derivatives[1 : len(PRIOR_MODEL.weights) + 1])
        return derivatives

    model = PRIOR_MODEL.refine_over(run_pass)
    assert len(gradients) <= 10
    regularized_gradient = gradients[-1] - 10 * (model.weights - PRIOR_MODEL.weights)
    assert np.abs(regularized_gradient).max() < 0.01 * np.abs(gradients[0]).max()


def test_fit_learns_feature_and_transition_weights():
    rng = np.random.default_rng(0)
    true_labels = np.cumsum(rng.random(4000) < 0.08) % 2
    features = np.column_stack([np.ones(4000), true_labels + rng.normal(0, 0.7, 4000)])
    weak_labels = np.where(rng.random(4000) < 0.3, UNKNOWN, true_labels)
    offsets = np.arange(0, 2001, 20)
    initial_model = ChainModel(np.zeros(2), np.zeros((2, 2)))
    model = initial_model.refine(features[:2000], weak_labels[:2000], offsets)
    assert np.mean((features[2000:, 1] > 0.5) == true_labels[2000:]) < 0.8
    assert np.mean(model.decode(features[2000:], offsets) == true_labels[2000:]) > 0.85


def test_fit_uses_each_distinct_text_once(shuffling):
    texts = [
        f"{generate_text(seed, 20 + seed % 30)}\n| PAGE | {seed} |"
        for seed in range(5000)
    ]
    texts.append("\n".join(texts[:50]))
    rows = [
        *enumerate(texts[100:] + texts[:1] * 2500),
        *((None, text) for text in texts[:100]),
    ]
    model = fit_line_model(documents(shuffling, rows))
    lines = split_lines(pa.array(texts), WordSpans(pa.array(texts)))
    features, _ = _extract_line_features(lines)
    expected = PRIOR_MODEL.refine(
        _to_feature_matrix(features), _weak_labels(features), lines.offsets
    )
    assert model.weights == pytest.approx(expected.weights)
    assert model.transitions == pytest.approx(expected.transitions)


def test_ambiguous_line_gets_label_of_adjacent_lines(spark):
    article = f"{generate_text(1, 60)}\nNews\n{generate_text(2, 60)}"
    menu = "| HOME | SHOP |\nNews\n| HELP | JOBS |\nAll rights reserved."
    rows = [
        (1, f"{article}\n{menu}"),
        (2, " | ".join(split_words(article)) + "\n" + generate_text(3, 20)),
    ]
    page, listing = sorted(label_lines(documents(spark, rows), PRIOR_MODEL).collect())
    assert page.content == article
    assert page.line_is_content[-5:] == [True, False, False, False, False]
    assert page.kept and not listing.kept and not listing.base_failed


def test_content_share_threshold_is_inclusive(spark):
    article = generate_text(1, 70)
    n_chars = sum(map(len, split_words(article)))
    rows = [(delta, f"{article}\n{'|' * (n_chars + delta)}") for delta in (-1, 0, 1)]
    results = sorted(label_lines(documents(spark, rows), PRIOR_MODEL).collect())
    assert [row.content_share for row in results] == [
        n_chars / (2 * n_chars + n) for n in (-1, 0, 1)
    ]
    assert [row.kept for row in results] == [True, True, False]


def test_metrics_match_brute_force(shuffling, rows):
    docs = documents(shuffling, rows)
    results = label_lines(docs, fit_line_model(docs)).collect()
    assert Counter(row[:7] for row in results) == Counter(
        (i, *reference_base_metrics(t)) for i, t in rows
    )
    assert all(row.kept != row.base_failed for row in results)
    for (_, text), row in zip(rows, results):
        line_sizes = filter(
            None,
            (sum(map(len, split_words(line))) for line in (text or "").split("\n")),
        )
        content_chars = sum(
            size * label
            for size, label in zip(line_sizes, row.line_is_content, strict=True)
        )
        assert row.content_share == content_chars / max(row.word_chars, 1)


def test_job_keeps_high_quality_and_drops_low_quality_documents(spark, corpus_data):
    labels = pd.read_parquet(f"{corpus_data}/labels.parquet")
    results = jobs.label_content_lines(spark, corpus_data).toPandas().merge(labels)
    keep_rates = results[~results.base_failed].groupby("quality").kept.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
