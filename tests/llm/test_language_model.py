"""Test the context-mixing model's validity and accuracy, and check word counts by brute force."""

import base64
import math
import random
import string
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor
from dataclasses import replace
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm import jobs, language_model
from starcast.llm.arrays import delta_encode, delta_decode
from starcast.llm.contexts import (
    END_MARKER,
    HISTORY_BYTES,
    ORDERS,
    NIBBLE_VALUES,
    ContextTable,
    gram_keys,
    node_logits,
    segment_grams,
)
from starcast.llm.language_model import fit_context_mixing
from starcast.llm.mixer import EQUAL_WEIGHTS, Mixer
from starcast.session import local_session
from tests.llm.corpus import documents, generate_text, split_words

# Weights that favour higher-order contexts, for testing the mixer in isolation.
HIGH_ORDER_WEIGHTS = np.array([[(0.0, 0.1, 0.45, 0.45), (0.0, 0.1, 0.4, 0.6)]] * 2)


def compute_byte_keys(texts: list[str | bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys for every byte of the unsegmented texts, and each text's start offset."""
    raw_texts = pa.array([text or "" for text in texts], pa.binary()).to_pylist()
    grams, offsets = segment_grams(
        pa.array([HISTORY_BYTES * END_MARKER + text + END_MARKER for text in raw_texts])
    )
    keys, indices = gram_keys(grams)
    return keys[indices], offsets


def compute_context_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    keys, key_counts = np.unique(compute_byte_keys(texts)[0], return_counts=True)
    contexts, context_indices = np.unique(keys // NIBBLE_VALUES, return_inverse=True)
    return contexts, np.bincount(
        NIBBLE_VALUES * context_indices + keys % NIBBLE_VALUES,
        key_counts,
        NIBBLE_VALUES * len(contexts),
    )


def build_logit_table(texts: list[str | None]) -> ContextTable:
    contexts, counts = compute_context_counts(texts)
    return ContextTable(contexts, node_logits(counts))


def extract_bit_contexts(text: str) -> list[tuple[int, list[tuple], int]]:
    """Return (nibble index, context per order, bit value) for each bit of the text."""
    data = b"\xff" * 5 + text.encode() + b"\xff"
    return [
        (
            bit_index // 4,
            [
                (data[offset - order : offset], bits[:bit_index])
                for order in (1, 2, 3, 5)
            ],
            int(value),
        )
        for offset, bits in (
            (offset, f"{data[offset]:08b}") for offset in range(5, len(data))
        )
        for bit_index, value in enumerate(bits)
    ]


def clip(value: float, limit: float) -> float:
    return max(-limit, min(limit, value))


def bit_counts(train_texts: list[str]) -> dict[tuple, list[float]]:
    counts = defaultdict(lambda: [0.15, 0.15])
    for _, contexts, value in (
        sample for text in train_texts for sample in extract_bit_contexts(text)
    ):
        for context in contexts:
            counts[context][value] += 1
    return counts


def leave_one_out_inputs(
    train_texts: list[str],
) -> dict[tuple[int, int], list[list[float]]]:
    """Return the leave-one-out log-odds of each training bit, grouped by nibble and gate."""
    counts = bit_counts(train_texts)
    inputs_by_gate = defaultdict(list)
    for nibble, contexts, value in (
        sample for text in train_texts for sample in extract_bit_contexts(text)
    ):
        odds = (
            (counts[context][value] - 1) / counts[context][1 - value]
            for context in contexts
        )
        inputs = [clip(round(12 * math.log(ratio)), 127) / 12 for ratio in odds]
        inputs_by_gate[nibble, int(abs(inputs[-1]) >= 1.5)].append(inputs)
    return inputs_by_gate


def reference_log10_prob(train_texts: list[str], text: str, first: np.ndarray) -> float:
    counts, weights = bit_counts(train_texts), {
        (nibble, "map"): [0, 0] for nibble in (0, 1)
    }
    weights |= {
        (nibble, gate): first[nibble, gate].tolist()
        for nibble in (0, 1)
        for gate in (0, 1)
    }
    log10_prob, pending_updates = 0.0, Counter()
    for n_bits, (nibble, contexts, value) in enumerate(
        extract_bit_contexts(text), start=1
    ):
        odds = (
            counts[context][value] / counts[context][1 - value] for context in contexts
        )
        inputs = [clip(round(12 * math.log(ratio)), 127) / 12 for ratio in odds]
        gate = abs(inputs[-1]) >= 1.5
        mixed_logit = sum(
            weight * x for weight, x in zip(weights[nibble, gate], inputs)
        )
        clipped_logits = [clip(mixed_logit, 1), clip(mixed_logit, 3)]
        calibrated_logit = mixed_logit + sum(
            weight * logit
            for weight, logit in zip(weights[nibble, "map"], clipped_logits)
        )
        probability = 1 / (1 + math.exp(-clip(calibrated_logit, 20)))
        log10_prob += math.log10(probability)
        for group, learning_rate, features in (
            (gate, 0.003, inputs),
            ("map", 0.0005, clipped_logits),
        ):
            for index, x in enumerate(features):
                pending_updates[nibble, group, index] += (
                    learning_rate * (1 - probability) * x
                )
        while pending_updates and n_bits % (8 * 256) == 0:
            (nibble, group, index), delta = pending_updates.popitem()
            weights[nibble, group][index] += clip(delta, 0.1)
    return log10_prob


def random_text(alphabet: str, length: int) -> str:
    # Synthetic random text, so few high-order contexts repeat.
    return "".join(random.Random(length).choices(alphabet, k=length))


def code_lengths(
    table: ContextTable, *texts: str | bytes, first=HIGH_ORDER_WEIGHTS
) -> np.ndarray:
    (keys, offsets), mixer = compute_byte_keys(list(texts)), Mixer(len(texts), first)
    paths = table.paths(keys.ravel(), table.find(keys.ravel())).reshape(keys.shape)
    mixer.code(paths, np.arange(len(keys)), offsets)
    return mixer.nats


def score_noise_in_a_small_heap() -> list[float]:
    # Synthetic random bytes, so high-order contexts almost never repeat.
    text = base64.b64encode(random.Random(0).randbytes(3 << 20)).decode()
    with local_session(2, {"spark.driver.memory": "1800m"}) as spark:
        docs_df = documents(spark, [(1, "hello world"), (2, text)])
        return [
            row.bits_per_byte
            for row in sorted(fit_context_mixing(docs_df).score(docs_df).collect())
        ]


@pytest.fixture(scope="module")
def table() -> ContextTable:
    return build_logit_table([generate_text(seed, 300) for seed in range(30)])


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 999), min_size=1).map(sorted)
)
def test_delta_encoding_round_trips(numbers):
    assert delta_decode(delta_encode(np.array(numbers, np.uint64))).tolist() == numbers


def test_untrained_model_uses_eight_bits_per_byte_and_end_marker():
    bits = code_lengths(build_logit_table([]), "", "é", "a" * 700) / math.log(2)
    assert bits == pytest.approx([8, 24, 5608], rel=1e-5)


def test_text_probabilities_sum_to_at_most_one():
    table = build_logit_table(["", "a", "b", "ab", "ba", "cd"] * 200)
    short_texts = [b"", *(bytes([a]) for a in range(255))]
    short_texts += [bytes([a, b]) for a in b"abcd" for b in range(255)]
    assert 0.99 < np.exp(-code_lengths(table, *short_texts)).sum() <= 1 + 1e-4


def test_in_distribution_text_has_shortest_code_length(table):
    text = generate_text("unseen", 300)
    original_nats, reversed_nats, uppercase_nats = code_lengths(
        table, text, text[::-1], text.upper()
    )
    assert original_nats < 0.6 * min(reversed_nats, uppercase_nats)


def test_mixer_adapts_within_but_not_across_texts(table):
    reversed_text = generate_text("unseen", 300)[::-1]
    single_nats, doubled_nats, rerun_nats = code_lengths(
        table, reversed_text, reversed_text * 2, reversed_text
    )
    assert doubled_nats - single_nats < 0.97 * single_nats
    assert (
        single_nats
        == rerun_nats
        == pytest.approx(code_lengths(table, reversed_text)[0], rel=1e-6)
    )


@pytest.mark.parametrize("start", [0, 64, 128, 192])
def test_mixer_learns_from_any_offset_in_a_step(table, start):
    # The training texts contain no digits, so digit padding does not update the mixer weights.
    reversed_text = generate_text("unseen", 300)[::-1].encode()
    padding = b"0" * 256
    step_bytes = padding[:start] + reversed_text[:56] + padding[start + 56 :]
    nats = code_lengths(
        table,
        step_bytes,
        step_bytes + reversed_text[:255],
        padding,
        padding + reversed_text[:255],
    )
    assert nats[1] - nats[0] < 0.999 * (nats[3] - nats[2])


def test_distributed_context_counts_match_local_counts(shuffling, rows):
    actual = (
        fit_context_mixing(documents(shuffling, rows))
        .contexts.toArrow()
        .sort_by("context")
    )
    contexts, counts = compute_context_counts([text for _, text in rows])
    assert actual["context"].to_pylist() == contexts.tolist()
    assert b"".join(actual["logits"].to_pylist()) == node_logits(counts).tobytes()


def test_counts_over_a_million_contexts_without_collisions(spark):
    text = random_text(string.ascii_letters, 400_000)
    data = b"\xff" * 5 + text.encode() + b"\xff"
    expected = Counter()
    for order in ORDERS:
        expected.update(data[i - order : i] for i in range(5, len(data)))
        expected.update(
            (data[i - order : i], data[i] >> 4) for i in range(5, len(data))
        )
    actual = fit_context_mixing(documents(spark, [(1, text)])).contexts.toArrow()
    assert len(actual) > 1 << 20
    assert sorted(actual["n"].to_pylist()) == sorted(expected.values())


def test_unseen_contexts_give_uniform_probabilities(spark):
    model = fit_context_mixing(
        documents(spark, [(1, random_text(string.ascii_letters, 100_000))])
    )
    digits = random_text(string.digits, 1010)
    short_row, long_row = sorted(
        model.score(documents(spark, [(1, digits[:10]), (2, digits)])).collect()
    )
    extra_bits = (
        short_row.log10_probability - long_row.log10_probability
    ) / math.log10(2)
    assert extra_bits == pytest.approx(8 * 1000, rel=1e-6)


@pytest.mark.parametrize("head", [0, 2000])
def test_joining_tail_contexts_preserves_scores(shuffling, rows, head):
    model = fit_context_mixing(documents(shuffling, rows[::2]))
    scored = model.score(documents(shuffling, rows), head_contexts=head).collect()
    full_table = build_logit_table([text for _, text in rows[::2]])
    lengths = (
        code_lengths(full_table, text or "", first=model.first_weights)
        for _, text in rows
    )
    expected = [-nats[0] / math.log(10) for nats in lengths]
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert sorted(row.log10_probability for row in scored) == pytest.approx(
        sorted(expected)
    )


@pytest.mark.parametrize(("head", "steps"), [(1 << 21, 1024), (500, 1)])
def test_scores_match_bitwise_reference_regardless_of_segmentation(spark, head, steps):
    train_texts = [generate_text(seed, 150) for seed in range(8)]
    texts = [
        "",
        "é",
        train_texts[0],
        generate_text("new", 200),
        generate_text("new", 200)[::-1],
    ]
    texts += ["an do " * 42 + "orel"[:size] for size in (2, 3, 4)]
    model = fit_context_mixing(documents(spark, list(enumerate(train_texts))))
    docs_df = documents(spark, list(enumerate(texts))).coalesce(2)
    scored = sorted(
        model.score(docs_df, head_contexts=head, segment_steps=steps).collect()
    )
    expected = [
        reference_log10_prob(train_texts, text, model.first_weights) for text in texts
    ]
    assert [row.log10_probability for row in scored] == pytest.approx(
        expected, rel=1e-5
    )


def test_initial_weights_are_local_minimum_of_leave_one_out_loss(spark, shuffling):
    texts = [
        *(generate_text(seed, 150) for seed in (0, 0, 1, 2, 3, 4)),
        "",
        None,
        "é" * 40,
    ]
    broadcast_weights, shuffle_weights = (
        fit_context_mixing(documents(session, list(enumerate(texts)))).first_weights
        for session in (spark, shuffling)
    )
    inputs = leave_one_out_inputs([text or "" for text in texts])
    inputs = {gate: np.array(rows) for gate, rows in inputs.items()}

    def compute_loss(weights: np.ndarray) -> float:
        nats = sum(
            np.log1p(np.exp(-x @ weights[gate])).sum() for gate, x in inputs.items()
        )
        return nats + 5 * np.sum((weights - 0.25) ** 2)

    perturbations = [
        size * axis.reshape(2, 2, 4) for axis in np.eye(16) for size in (-0.04, 0.04)
    ]
    assert shuffle_weights == pytest.approx(broadcast_weights, abs=2e-4)
    assert compute_loss(shuffle_weights) < min(
        compute_loss(shuffle_weights + delta) for delta in perturbations
    )


def test_learned_initial_weights_beat_baselines_on_unseen_single_step_texts(spark):
    model = fit_context_mixing(
        documents(spark, [(n, generate_text(n, 300)) for n in range(30)])
    )
    short_docs_df = documents(
        spark, [(n, generate_text(f"unseen {n}", 100)[:200]) for n in range(40)]
    )
    learned_score, high_order_score, equal_weight_score = (
        sum(
            row.log10_probability
            for row in replace(model, first_weights=w).score(short_docs_df).collect()
        )
        for w in (model.first_weights, HIGH_ORDER_WEIGHTS, EQUAL_WEIGHTS)
    )
    assert learned_score > max(high_order_score, equal_weight_score)


def test_empty_training_set_gives_equal_initial_weights(spark):
    assert (fit_context_mixing(documents(spark, [])).first_weights == 0.25).all()


def test_deduplicates_key_lookups_within_a_batch(spark, monkeypatch):
    request_sizes = []
    original_map_buckets = language_model.map_buckets

    def spy_map_buckets(buckets, requests_df, *args):
        request_sizes.append(requests_df.selectExpr("sum(length(keys))").first()[0])
        return original_map_buckets(buckets, requests_df, *args)

    monkeypatch.setattr(language_model, "map_buckets", spy_map_buckets)
    rows = [(n, generate_text(n % 5, 300)) for n in range(500)]
    model = fit_context_mixing(documents(spark, rows[:5]))
    for input_rows in (rows[:5], rows):
        model.score(documents(spark, input_rows).coalesce(1), head_contexts=0)
    assert request_sizes[0] == request_sizes[1] > 0


def test_scores_high_entropy_texts_across_multiple_batches(spark):
    rows = [(n, random_text(string.ascii_letters, 200_000 + n)) for n in range(3)]
    model = fit_context_mixing(documents(spark, [(0, rows[0][1][:5000])]))
    scored = sorted(
        model.score(documents(spark, rows).coalesce(1), head_contexts=100).collect()
    )
    full_table = build_logit_table([rows[0][1][:5000]])
    texts = (text for _, text in rows)
    expected = code_lengths(full_table, *texts, first=model.first_weights)
    assert [row.log10_probability for row in scored] == pytest.approx(
        -expected / math.log(10)
    )


def test_fits_and_scores_four_megabytes_of_noise_with_small_heap():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        greeting_bits_per_byte, noise_bits_per_byte = pool.submit(
            score_noise_in_a_small_heap
        ).result()
    assert 0 < greeting_bits_per_byte < 8 and 0 < noise_bits_per_byte < 3


def test_every_row_is_scored_and_word_counts_match_brute_force(
    shuffling, rows, tmp_path
):
    documents(shuffling, rows).write.parquet(f"{tmp_path}/documents.parquet")
    scored = jobs.compute_language_scores(shuffling, str(tmp_path)).collect()
    held_out_flags = [
        i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows
    ]
    tokens_by_doc = [[*split_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for is_held_out, tokens in zip(held_out_flags, tokens_by_doc)
        if not is_held_out
        for token in tokens
    )
    total, expected = counts.total(), Counter()
    for (doc_id, _), is_held_out, tokens in zip(rows, held_out_flags, tokens_by_doc):
        base_score = math.fsum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )
        expected[
            doc_id,
            is_held_out,
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            round(base_score, 4),
        ] += 1
    assert Counter((*row[:5], round(row.base_score, 4)) for row in scored) == expected
    assert all(-math.inf < row.score < 0 for row in scored)


def test_held_out_documents_have_low_bits_per_byte(spark, corpus_data):
    scored = jobs.compute_language_scores(spark, corpus_data).toPandas()
    assert scored[scored.held_out].bits_per_byte.median() < 2.5
