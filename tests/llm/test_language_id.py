"""Test the network against reference loops and finite differences, and check held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from starcast.errors import DataCheckError
from starcast.llm import jobs
from starcast.llm.byte_network import STRIDE, KERNEL_WIDTHS, WINDOW, ByteNetwork
from starcast.llm.language_id import LanguageIdentifier, fit_language_identifier
from starcast.sources.tables import create_small_table
from tests.llm.corpus import documents, generate_text
from tests.support import row_counts

# Synthetic languages: two use the same letters in opposite order, and the third is a rare class.
TEXT_GENERATORS = {
    "fwd": lambda seed, n_words: generate_text(seed, n_words).lower(),
    "rev": lambda seed, n_words: generate_text(seed, n_words).lower()[::-1],
    "grk": lambda seed, n_words: generate_text(seed, n_words).translate(
        str.maketrans("aeiou", "αειου")
    ),
}
LABELLED_ROWS = [
    (n, TEXT_GENERATORS[lang](n, 200), lang)
    for n, lang in enumerate(["fwd", "rev"] * 20 + ["grk"])
]


def make_labelled_df(spark, rows):
    return create_small_table(spark, rows, "doc_id BIGINT, text STRING, lang STRING")


def reference_probabilities(network: ByteNetwork, window: bytes) -> list[float]:
    activations = []
    filters_per_width = len(network.filter_bias) // len(KERNEL_WIDTHS)
    for filter_index, bias in enumerate(network.filter_bias):
        kernel = network.filters[:, filter_index].reshape(max(KERNEL_WIDTHS), -1)[
            : KERNEL_WIDTHS[filter_index // filters_per_width]
        ]
        responses = (
            sum(
                float(weights @ network.embedding[byte])
                for weights, byte in zip(kernel, window[start:])
            )
            for start in range(STRIDE)
        )
        activations.append(max(max(responses) + bias, 0))
    exp_logits = [
        math.exp(logit) for logit in activations @ network.output + network.output_bias
    ]
    return [value / sum(exp_logits) for value in exp_logits]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    invalid_rows = [(90, None, "xx"), (91, "12 + 3", "xx"), (92, "no label", None)]
    return fit_language_identifier(
        make_labelled_df(spark, LABELLED_ROWS + LABELLED_ROWS[:1] * 30 + invalid_rows)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(*(w.astype(float) for w in ByteNetwork.untrained(3, 2, rng)))
    windows = rng.integers(256, size=(6, WINDOW), dtype=np.uint8)
    labels = np.arange(6) % 3

    def compute_loss(model: ByteNetwork) -> float:
        return -model.log_probabilities(windows)[np.arange(6), labels].mean()

    for name, weights, gradient in zip(
        network._fields, network, network.gradient(windows, labels)
    ):
        perturbation = (
            1e-7 * rng.normal(size=weights.shape) * (name != "filters" or weights != 0)
        )
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + delta}))
            for delta in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4, abs=0
        )


def test_score_matches_weighted_average_of_window_probabilities(spark, identifier):
    text = (
        f"{TEXT_GENERATORS['fwd']('a', 14)} 1234567 {TEXT_GENERATORS['rev']('b', 12)}"
    )
    data, votes = text.encode(), np.zeros(3)
    for start in range(0, len(data), STRIDE):
        window = data[start : start + WINDOW]
        n_letters = sum(byte >= 0x80 or chr(byte).isalpha() for byte in window[:STRIDE])
        padded = window.ljust(WINDOW, b"\xff")
        votes += n_letters * np.array(
            reference_probabilities(identifier.network, padded)
        )
    predictions_df = identifier.identify(
        documents(spark, [(0, "x"), (1, text), (2, "y")]).coalesce(1)
    )
    _, language, score = predictions_df.collect()[1]
    assert language == identifier.languages[votes.argmax()]
    assert score == pytest.approx(votes.max() / votes.sum(), rel=1e-4)


def test_learns_byte_order_and_rare_language_case_insensitively(spark, identifier):
    assert identifier.languages == ("fwd", "grk", "rev")
    expected_languages = [*TEXT_GENERATORS] * 10
    rows = [
        (n, TEXT_GENERATORS[lang](f"new {n}", 15).upper())
        for n, lang in enumerate(expected_languages)
    ]
    predictions = identifier.identify(documents(spark, rows)).collect()
    assert [row.lang_pred for row in sorted(predictions)] == expected_languages


def test_prediction_uses_full_text(spark, identifier):
    text = TEXT_GENERATORS["fwd"](1, 100_000) + TEXT_GENERATORS["rev"](2, 150_000)
    prediction = identifier.identify(documents(spark, [(1, text)])).first()
    assert (prediction.lang_pred, prediction.score) == (
        "rev",
        pytest.approx(0.6, abs=0.01),
    )


def test_returns_prediction_for_every_edge_case_row(spark, identifier, rows):
    rows = [*rows, (12, "1 + 2 = 3 🙂"), (13, "漢")] if rows else []
    predictions = identifier.identify(documents(spark, rows)).collect()
    expected = Counter(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.lang_pred != "und") for row in predictions) == expected
    )
    assert all(0 < row.score <= 1 or row[1:] == ("und", 0) for row in predictions)


def test_ties_resolve_to_first_language(spark, identifier):
    zero_network = ByteNetwork(*map(np.zeros_like, identifier.network))
    predictions_df = LanguageIdentifier(identifier.languages, zero_network).identify(
        documents(spark, [(1, "a")])
    )
    assert predictions_df.first()[1:] == ("fwd", pytest.approx(1 / 3))


def test_predicts_undetermined_without_training_labels(spark, rows):
    docs_df = documents(spark, rows)
    predictions_df = fit_language_identifier(docs_df).identify(docs_df).drop("doc_id")
    assert row_counts(predictions_df) == Counter({("und", 0.0): len(rows)})


def test_raises_when_sample_size_is_below_language_count(spark):
    with pytest.raises(DataCheckError):
        fit_language_identifier(make_labelled_df(spark, LABELLED_ROWS), sample_size=2)


def test_predicts_held_out_languages_without_label_leakage(
    spark, corpus_data, tmp_path
):
    masked_lang = when(jobs.held_out(jobs.IDENTIFIER_FOLD), "xx").otherwise(col("lang"))
    docs_df = jobs.read_documents(spark, corpus_data).withColumn("lang", masked_lang)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = jobs.predict_document_languages(spark, str(tmp_path)).toPandas()
    predictions = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{corpus_data}/documents.parquet")
    )
    assert "xx" not in set(predictions.lang_pred)
    assert (predictions.lang_pred == predictions.lang).mean() > 0.98
