"""A convolutional network that classifies fixed-length windows of bytes.

The layers are a byte embedding, convolutions of several widths, global max pooling, ReLU and a
softmax output. All kernels are zero-padded to the same width and stored as columns of one matrix,
so each position needs a single matrix multiplication per batch.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

KERNEL_WIDTHS = (1, 2, 3, 5)
WINDOW = 64

# Windows overlap so that each filter is applied exactly once at every position in the text.
STRIDE = WINDOW - max(KERNEL_WIDTHS) + 1

# Pads a window past the end of the text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_CHANNELS = 8

# Small enough for a batch's activations to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512

_TRAIN_BATCH_SIZE = 96
_MIN_TRAIN_STEPS = 200
_LEARNING_RATE = 0.02
_MOMENTUM, _VARIANCE_MEMORY = 0.9, 0.99

# Fraction of training windows truncated to mimic the partial window at the end of a text.
_TRUNCATION_RATE = 0.3


class ByteNetwork(NamedTuple):
    """The network's weights, or the gradients with respect to them."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, filters: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        """Create a randomly initialised network with `filters` filters per kernel width."""
        mask = _kernel_mask(filters * len(KERNEL_WIDTHS))
        weights = (
            rng.normal(0, 0.5, (256, _CHANNELS)),
            rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.05, (mask.shape[1], n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural-log class probabilities for each row of `WINDOW` bytes."""
        pooled = np.full(
            (len(windows), len(self.filter_bias)), -np.inf, self.filters.dtype
        )
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch_pooled = pooled[start : start + _INFERENCE_BATCH_SIZE]
            for patches in self._patches(
                windows[start : start + _INFERENCE_BATCH_SIZE]
            ):
                np.maximum(batch_pooled, patches @ self.filters, out=batch_pooled)
        return self._classify(np.maximum(pooled + self.filter_bias, 0))

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        patches = self._patches(windows).reshape(STRIDE * len(windows), -1)
        conv_out = (patches @ self.filters).reshape(STRIDE, len(windows), -1)
        max_indices = conv_out.argmax(axis=0)[None]
        hidden = np.maximum(
            np.take_along_axis(conv_out, max_indices, 0)[0] + self.filter_bias, 0
        )
        grad_logits = np.exp(self._classify(hidden))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_hidden = grad_logits @ self.output.T * (hidden > 0)
        grad_conv = np.zeros_like(conv_out)
        np.put_along_axis(grad_conv, max_indices, grad_hidden[None], 0)
        grad_conv = grad_conv.reshape(len(patches), -1)
        grad_patches = (grad_conv @ self.filters.T).reshape(-1, _CHANNELS)
        byte_ids = (
            sliding_window_view(windows, max(KERNEL_WIDTHS), axis=1)
            .swapaxes(0, 1)
            .ravel()
        )
        return ByteNetwork(
            np.column_stack(
                [np.bincount(byte_ids, channel, 256) for channel in grad_patches.T]
            ),
            patches.T @ grad_conv * _kernel_mask(len(self.filter_bias)),
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return zero-copy embedding patches for the widest kernel, by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_CHANNELS
        ]
        return patches.swapaxes(0, 1)

    def _classify(self, hidden: np.ndarray) -> np.ndarray:
        return log_softmax(hidden @ self.output + self.output_bias)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    *,
    filters: int,
    epochs: float,
    seed: int = 0
) -> ByteNetwork:
    """Train with Adam. Windows must be sorted by label, and labels must be consecutive from 0.

    Classes are sampled uniformly so that class imbalance does not bias the network.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = ByteNetwork.untrained(len(class_counts), filters, rng)
    means, variances = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    steps = max(round(epochs * len(windows) / _TRAIN_BATCH_SIZE), _MIN_TRAIN_STEPS)
    for step in range(1, steps + 1):
        targets = rng.integers(len(class_counts), size=_TRAIN_BATCH_SIZE)
        batch = windows[
            np.searchsorted(labels, targets) + rng.integers(class_counts[targets])
        ]
        lengths = rng.integers(
            1, round(WINDOW / _TRUNCATION_RATE), size=(_TRAIN_BATCH_SIZE, 1)
        )
        batch[np.arange(WINDOW) >= lengths] = PADDING
        bias_correction = (1 - _VARIANCE_MEMORY**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = _LEARNING_RATE * (1 - step / (steps + 1)) * bias_correction
        grads = network.gradient(batch, targets)
        for weights, grad, mean, variance in zip(network, grads, means, variances):
            mean += (1 - _MOMENTUM) * (grad - mean)
            variance += (1 - _VARIANCE_MEMORY) * (grad**2 - variance)
            weights -= step_size * mean / (np.sqrt(variance) + 1e-8)
    return network


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-softmax over each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _kernel_mask(n_filters: int) -> np.ndarray:
    """Return a mask of the filter matrix entries that lie within each kernel's width."""
    widths = np.repeat(KERNEL_WIDTHS, n_filters // len(KERNEL_WIDTHS))
    return np.arange(max(KERNEL_WIDTHS) * _CHANNELS)[:, None] < widths * _CHANNELS
