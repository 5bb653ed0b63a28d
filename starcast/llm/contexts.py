"""Context hashing and count-based bit prediction for a byte-level language model.

A text is encoded as its UTF-8 bytes plus an end marker. For each model order, the bytes preceding a
nibble form a context, which has a unique hash and training counts for the 16 possible next values.
Those counts predict each of the four bits in turn; an unseen context gives even odds.

* A segment is a slice of a text, prefixed with the preceding `HISTORY_BYTES` bytes.
* A gram is a byte and its highest-order context, packed into a little-endian integer.
* A key is a context hash followed by a four-bit nibble value.
* A path is a key's prediction: the log-odds of its four bits, packed one per byte into an integer.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    run_start_mask,
    eight_byte_windows,
    lengths_to_offsets,
    string_buffers,
)

ORDERS = (1, 2, 3, 5)
HISTORY_BYTES = max(ORDERS)
NIBBLE_VALUES = 16
HASH_BITS = 48
_TAG_BITS = 16

# Terminates a text and pads the context before its first byte. Never occurs in valid UTF-8.
END_MARKER = b"\xff"

# Log-odds are quantized to one byte, in steps of 1 / LOGIT_SCALE.
LOGIT_SCALE = 12
_PSEUDO_COUNT = 0.15

# The odd multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# A context's bit decisions form a binary tree with nodes 1 to 15. Indexed by nibble value and bit,
# these tables give the node that predicts the bit and its sign (+1 for a one, -1 for a zero).
_PATH_NODES = (NIBBLE_VALUES + np.arange(NIBBLE_VALUES))[:, None] >> np.arange(4, 0, -1)
_PATH_SIGNS = (
    (np.arange(NIBBLE_VALUES)[:, None] >> np.arange(3, -1, -1) & 1) * 2 - 1
).astype(np.int8)


def split_segments(
    texts: pa.Array, segment_size: int
) -> Iterator[tuple[np.ndarray, int, pa.Array]]:
    """Split texts into segments, yielding (text indices, segment index, segments).

    Texts that fit in one segment are yielded as a single batch. Longer texts follow, one segment
    at a time.
    """
    padded = pc.binary_join_element_wise(
        HISTORY_BYTES * END_MARKER, texts.cast(pa.binary()), END_MARKER, b""
    )
    data, offsets = string_buffers(padded)
    fits = np.diff(offsets) <= HISTORY_BYTES + segment_size
    if fits.any():
        yield np.flatnonzero(fits), 0, padded.filter(fits)
    for text_idx in np.flatnonzero(~fits):
        text_bytes = data[offsets[text_idx] : offsets[text_idx + 1]]
        for segment_idx, start in enumerate(
            range(0, len(text_bytes) - HISTORY_BYTES, segment_size)
        ):
            yield text_idx[None], segment_idx, pa.array(
                [text_bytes[start : start + HISTORY_BYTES + segment_size].tobytes()]
            )


def segment_grams(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the gram for every byte and end marker, and each segment's offset into the grams."""
    data, offsets = string_buffers(segments)
    is_complete = np.ones(len(data), bool)
    is_complete[(offsets[1:, None] + np.arange(-HISTORY_BYTES, 0)).ravel()] = False
    grams = (eight_byte_windows(data) & (1 << 8 * (HISTORY_BYTES + 1)) - 1)[is_complete]
    return grams.view(np.int64), offsets - HISTORY_BYTES * np.arange(len(offsets))


def rank_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique grams and the index of each input gram among them.

    A gram has spare bits for a tag, so plain value sorts suffice. Each block is sorted with
    positions as tags, then the unique grams of all blocks are sorted with block indices as tags.
    """
    block_starts = range(0, len(grams), 1 << _TAG_BITS)
    block_uniques = []
    inverse = np.empty(len(grams), np.int32)
    for block_idx, start in enumerate(block_starts):
        block = grams[start : start + (1 << _TAG_BITS)].view(np.uint64)
        tagged = np.sort(block << _TAG_BITS | np.arange(len(block), dtype=np.uint64))
        is_run_start = run_start_mask(sorted_grams := tagged >> _TAG_BITS)
        inverse[start:][tagged.view(np.int64) & (1 << _TAG_BITS) - 1] = (
            is_run_start.cumsum() - 1
        )
        block_uniques.append(
            sorted_grams.compress(is_run_start) << _TAG_BITS | block_idx
        )
    tagged = np.concatenate(block_uniques)
    tagged.sort()
    is_run_start = run_start_mask(sorted_grams := tagged >> _TAG_BITS)
    ranks = is_run_start.cumsum(dtype=np.int32).take(
        np.argsort(tagged.astype(np.uint16), kind="stable")
    )
    for block, uniques in zip(np.split(inverse, block_starts[1:]), block_uniques):
        block[:], ranks = ranks.take(block) - 1, ranks[len(uniques) :]
    return sorted_grams[is_run_start].view(np.int64), inverse


def gram_keys(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys for the grams, and indices into those keys by (gram, nibble, order).

    If the grams are sorted, those with the same lower-order context are adjacent and share keys.
    """
    keys = []
    key_indices = np.empty((2, len(ORDERS), len(grams)), np.int32)
    n_keys = 0
    for order_idx, order in enumerate(ORDERS):
        truncated = grams >> 8 * (HISTORY_BYTES - order)
        is_run_start = run_start_mask(truncated)
        truncated = truncated[is_run_start]
        inverse = np.cumsum(is_run_start) - 1
        high = truncated >> 8 * order + 4
        low = truncated >> 8 * order & 15
        contexts = (truncated & (1 << 8 * order) - 1) << 8 | order << 5
        keys += [
            _hash_contexts(contexts) << 4 | high,
            _hash_contexts(contexts | NIBBLE_VALUES | high) << 4 | low,
        ]
        key_indices[:, order_idx] = n_keys + inverse, n_keys + len(truncated) + inverse
        n_keys += 2 * len(truncated)
    return np.concatenate(keys), key_indices.transpose(2, 0, 1)


def node_logits(counts: np.ndarray) -> np.ndarray:
    """Convert 16 counts per context to the int8 log-odds of a one bit at each tree node."""
    level_counts = counts.reshape(-1, NIBBLE_VALUES).astype(np.float64)
    logits = np.zeros(level_counts.shape)
    while (n_nodes := level_counts.shape[1] // 2) > 0:
        zeros = level_counts[:, 0::2]
        ones = level_counts[:, 1::2]
        logits[:, n_nodes : 2 * n_nodes] = np.log(
            (ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)
        )
        level_counts = zeros + ones
    return _quantize_logits(logits).ravel()


def leave_one_out_paths(
    counts: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the path for each observed (row, value) pair, with its own count reduced by one."""
    tree = np.hstack([np.zeros_like(counts), counts])
    for node in range(NIBBLE_VALUES - 1, 0, -1):
        tree[:, node] = tree[:, 2 * node] + tree[:, 2 * node + 1]
    child_indices = (2 * _PATH_NODES + (_PATH_SIGNS > 0))[
        values
    ] + 2 * NIBBLE_VALUES * rows[:, None]
    odds = (tree.take(child_indices) - 1 + _PSEUDO_COUNT) / (
        tree.take(child_indices ^ 1) + _PSEUDO_COUNT
    )
    return _quantize_logits(np.log(odds)).view(np.int32).ravel()


def decode_contexts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each context's order, nibble index and (highest order only) lower-order hashes."""
    contexts = _unhash_contexts(hashes)
    lower_order_hashes = [
        _hash_contexts(
            contexts >> 8 * (HISTORY_BYTES - order + 1) << 8
            | order << 5
            | contexts & 31
        )
        for order in ORDERS[:-1]
    ]
    return contexts >> 5 & 7, contexts >> 4 & 1, np.column_stack(lower_order_hashes)


class ContextTable:
    """A hash table mapping contexts to their `node_logits`, sized to the number of contexts."""

    def __init__(self, contexts: np.ndarray, logits: np.ndarray) -> None:
        rows = np.argsort(contexts)
        # A sentinel row terminates every probe and holds even odds for unseen contexts.
        self._hashes = np.append(contexts[rows], 1 << HASH_BITS)
        self._logits = np.append(
            logits.reshape(-1, NIBBLE_VALUES)[rows], np.zeros(NIBBLE_VALUES, np.int8)
        )
        # The slots cover only the observed hash range, which may be one bucket of a larger table.
        self._least = self._hashes[0]
        hash_range = int(np.ptp(contexts)) if len(rows) else 0
        self._shift = max(hash_range.bit_length() - len(rows).bit_length() - 1, 0)
        slots = self._hashes[:-1] - self._least >> self._shift
        self._starts = lengths_to_offsets(np.bincount(slots)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key's context, or -1 if it is not in the table."""
        hashes = keys >> 4
        rows = self._starts.take(
            hashes - self._least >> self._shift, mode="clip"
        ).astype(np.int64)
        pending = np.flatnonzero(self._hashes.take(rows) < hashes)
        while len(pending):
            rows[pending] += 1
            pending = pending[self._hashes.take(rows[pending]) < hashes[pending]]
        return np.where(self._hashes.take(rows) == hashes, rows, -1)

    def paths(self, keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the path for each key, given its row index from `find`."""
        nodes = _PATH_NODES.take(keys & 15, axis=0)
        nodes += NIBBLE_VALUES * rows[:, None]
        return (
            (self._logits.take(nodes) * _PATH_SIGNS.take(keys & 15, axis=0))
            .view(np.uint32)
            .ravel()
        )


def _quantize_logits(logits: np.ndarray) -> np.ndarray:
    return np.rint(logits * LOGIT_SCALE).clip(-127, 127).astype(np.int8)


def _hash_contexts(contexts: np.ndarray) -> np.ndarray:
    """Hash contexts without collisions: each fits in `HASH_BITS`, and the hash is bijective."""
    mixed = contexts.astype(np.uint64)
    for multiplier in _HASH_MULTIPLIERS:
        mixed ^= mixed >> HASH_BITS // 2
        mixed *= multiplier
        mixed &= (1 << HASH_BITS) - 1
    return mixed.view(np.int64)


def _unhash_contexts(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes.astype(np.uint64)
    for multiplier in reversed(_HASH_MULTIPLIERS):
        mixed *= pow(multiplier, -1, 1 << HASH_BITS)
        mixed &= (1 << HASH_BITS) - 1
        mixed ^= mixed >> HASH_BITS // 2
    return mixed.view(np.int64)
