"""Online logistic mixing, vectorised across texts.

Each context order in `contexts` predicts a logit for every bit. The mixer computes their weighted
sum using a weight set selected by a gate. An adaptive map then calibrates the sum according to how
reliable logits of that magnitude have been. Both are updated online while a text is scored, using
only bytes already coded, and are reset for every text.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm.contexts import LOGIT_SCALE, ORDERS

# Texts are coded in batches of _LANES, STEP_BYTES bytes at a time. After each step the mixer is
# updated from all predictions in that step.
_LANES = 16
STEP_BYTES = 256

# Uniform weights of an untrained mixer, indexed by (nibble, gate, order).
EQUAL_WEIGHTS = np.full((2, 2, len(ORDERS)), 1 / len(ORDERS))

_CONFIDENCE_THRESHOLD = 1.5
_MIXER_RATE = 0.003
_MAP_RATE = 0.0005
_LONGEST_MOVE = 0.1
_MAX_LOGIT = 20.0

# The calibration map is piecewise linear, and learns a slope change at each of these logit magnitudes.
_KNOTS = (1.0, 3.0)


class Mixer:
    """Per-text mixer state for a batch of texts.

    `nats` holds each text's code length so far: the negative log-likelihood of its coded bytes.
    """

    def __init__(self, texts: int, first_weights: np.ndarray) -> None:
        self.nats = np.zeros(texts)
        self._weights = np.tile(np.float32(first_weights), (texts, 1, 1, 1))
        self._bends = np.zeros((texts, 2, 1, len(_KNOTS)), np.float32)

    def code(
        self, path_logits: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Score the next segment of each text and update the mixer state.

        `offsets` splits `codes` into segments. Each code indexes one byte's `path_logits`, laid out
        by nibble and order. Every segment but a text's last must be a multiple of `STEP_BYTES` long.
        """
        sort_idx = np.argsort(-np.diff(offsets))
        starts = offsets[sort_idx]
        lengths = np.diff(offsets)[sort_idx]
        weights = self._weights[sort_idx]
        knot_weights = self._bends[sort_idx]
        nats = self.nats[sort_idx]
        windows = sliding_window_view(np.pad(codes, (0, STEP_BYTES)), STEP_BYTES)
        for position in range(0, lengths[0], STEP_BYTES):
            remaining = (lengths[lengths > position] - position).tolist()
            for first_lane in range(0, len(remaining), _LANES):
                lanes = slice(first_lane, min(first_lane + _LANES, len(remaining)))
                step_logits = path_logits.take(
                    windows[starts[lanes] + position], axis=0
                )
                nats[lanes] += _score_and_update(
                    step_logits, remaining[lanes], weights[lanes], knot_weights[lanes]
                )
        self._weights[sort_idx], self._bends[sort_idx], self.nats[sort_idx] = (
            weights,
            knot_weights,
            nats,
        )


def is_confident(quantized_logits: np.ndarray) -> np.ndarray:
    """Compute the gate: whether the highest-order context's logits reach the confidence threshold."""
    return np.abs(quantized_logits) >= round(_CONFIDENCE_THRESHOLD * LOGIT_SCALE)


def _score_and_update(
    path_logits: np.ndarray,
    remaining: list[int],
    weights: np.ndarray,
    knot_weights: np.ndarray,
) -> np.ndarray:
    """Return each text's code length for one step, and update `weights` and `knot_weights` in place.

    If a text has less than a full step of bytes `remaining`, its window overlaps the next text.
    Those extra bytes are excluded from its code length.
    """
    # Quantised logits of the observed bits, indexed by (text, nibble, order, bit).
    quantized_logits = path_logits.transpose(0, 2, 3, 1).copy().view(np.int8)
    inputs = quantized_logits.astype(np.float32)
    gate = is_confident(quantized_logits[:, :, -1]).astype(np.float32)
    by_gate = np.empty((2, *gate.shape), np.float32)
    np.matmul(weights / -LOGIT_SCALE, inputs, out=by_gate.transpose(1, 2, 0, 3))
    neg_logits = by_gate[1] - by_gate[0]
    neg_logits *= gate
    neg_logits += by_gate[0]
    hinges = np.empty((len(_KNOTS), *neg_logits.shape), np.float32)
    for knot, hinge in zip(_KNOTS, hinges):
        neg_logits.clip(-knot, knot, out=hinge)
    hinges = hinges.transpose(1, 2, 0, 3)
    neg_logits += (knot_weights @ hinges)[:, :, 0]
    odds_against = np.exp(
        neg_logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=neg_logits), out=neg_logits
    )
    inverse_probs = 1 + odds_against

    error = np.divide(odds_against, inverse_probs, out=neg_logits)
    np.subtract(error, np.multiply(error, gate, out=by_gate[1]), out=by_gate[0])
    gradients = by_gate.transpose(1, 2, 0, 3) @ inputs.swapaxes(2, 3)
    weights += (_MIXER_RATE / LOGIT_SCALE * gradients).clip(
        -_LONGEST_MOVE, _LONGEST_MOVE
    )
    gradients = (hinges @ error[..., None]).swapaxes(2, 3)
    knot_weights -= (_MAP_RATE * gradients).clip(-_LONGEST_MOVE, _LONGEST_MOVE)
    for text_idx, n_bytes in enumerate(remaining):
        if n_bytes < STEP_BYTES:
            inverse_probs[text_idx, :, 4 * n_bytes :] = 1
    # Multiplying four inverse probabilities cannot overflow, and needs one logarithm instead of four.
    return np.log(inverse_probs.reshape(len(remaining), 4, -1).prod(axis=1)).sum(axis=1)
