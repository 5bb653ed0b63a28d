"""Word tokenisation for chunks of texts, and hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import (
    binary_array,
    eight_byte_windows,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    string_buffers,
    mix64,
    translate,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Terms(NamedTuple):
    """Dictionary-encoded texts: each is a run of codes indexing the distinct byte strings."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def dictionary_encode_terms(strings: pa.Array, offsets: np.ndarray) -> Terms:
    """Dictionary-encode the strings, so that equal strings share a code."""
    encoded = strings.dictionary_encode()
    return Terms(encoded.dictionary, np.asarray(encoded.indices), offsets)


class WordSpans:
    """The word spans between separator bytes in each text, indexed across all texts.

    `starts` and `lengths` locate words in the byte buffer `data`; `bounds` holds the byte offsets of
    the texts. `offsets` holds their word offsets, and `text` maps each word to its text index.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        self.data, self.bounds = string_buffers(texts)
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        self._inside = translate(self.data, is_word_byte)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(self._inside & ~continues_word[1:]) + 1 - self.starts
        )
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        self.text = offsets_to_run_ids(self.offsets)

    def terms(self) -> Terms:
        """Return all words as dictionary-encoded terms."""
        strings = binary_array(
            self.data[self._inside], lengths_to_offsets(self.lengths)
        )
        return dictionary_encode_terms(strings, self.offsets)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices`, as bytes."""
        lengths = self.lengths[indices]
        return binary_array(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def remaining(self) -> np.ndarray:
        """Count the words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, summing the hashes of its 8-byte lanes."""
        windows = eight_byte_windows(self.data)

        def hash_lanes(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            content = windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(mix64(content) + remaining_bytes.view(np.uint64))

        hashes = hash_lanes(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_lanes = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_lanes)
        byte_offsets = 8 * concat_ranges(np.ones_like(extra_lanes), extra_lanes)
        extra_hashes = hash_lanes(
            self.starts[word_idx] + byte_offsets, self.lengths[word_idx] - byte_offsets
        )
        np.add.at(hashes, word_idx, extra_hashes)
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of every `size`-word shingle in each text.

        A non-empty text with fewer than `size` words produces a single shingle of all its words.
        """
        word_hashes = self.hashes()
        remaining = self.remaining()
        sums = word_hashes.copy()
        for shift, factor in enumerate(mix64(np.arange(1, size)) | 1, start=1):
            sums[:-shift] += word_hashes[shift:] * factor * (remaining[:-shift] > shift)
        is_shingle_start = remaining >= size
        is_shingle_start[self.offsets[:-1][self.counts > 0]] = True
        shingle_starts = np.flatnonzero(is_shingle_start)
        return shingle_starts, mix64(sums[shingle_starts])
