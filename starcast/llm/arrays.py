"""Helpers for ragged arrays stored as flat values and offsets, Arrow's string and list layout.

Run `i` is the slice `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each run."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of runs totalling at most `limit` elements. An oversized run gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map bytes through a lookup table of 256 single-byte values."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array with no nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per run."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array with no nulls."""
    return np.asarray(lists.flatten()), lengths_to_offsets(
        np.asarray(lists.value_lengths())
    )


def to_padded_matrix(
    lists: pa.Array, fill_value: float, min_width: int = 0
) -> np.ndarray:
    """Convert a list array with no nulls to a padded matrix of at least `min_width` columns."""
    values, offsets = flatten_lists(lists)
    lengths = np.diff(offsets)
    matrix = np.full(
        (len(lists), lengths.max(initial=min_width)), fill_value, values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order. Sorting is faster than hashing here."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def equal_run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    return [
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(run_start_mask(values)), len(values)])
    ]


def delta_encode(values: np.ndarray) -> bytes:
    """Encode one or more ascending 64-bit integers as the first value plus minimal-width deltas."""
    deltas = np.diff(values.astype("<u8"), prepend=np.uint64(0))
    width = max((int(deltas[1:].max(initial=0)).bit_length() + 7) // 8, 1)
    delta_bytes = deltas.view(np.uint8).reshape(-1, 8)
    return bytes([width]) + delta_bytes[0].tobytes() + delta_bytes[1:, :width].tobytes()


def delta_decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `delta_encode` into unsigned integers."""
    width = encoded[0]
    windows = eight_byte_windows(np.frombuffer(encoded, np.uint8))
    return np.append(windows[1], windows[9::width] & (1 << 8 * width) - 1).cumsum()
