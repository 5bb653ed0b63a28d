"""Surface statistics of texts or lines, used as quality signals."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import (
    run_start_mask,
    offsets_to_run_ids,
    mix64,
    sum_runs,
    translate,
)
from starcast.llm.words import WHITE_SPACE, WordSpans

# Byte values per character class. A non-ASCII character is counted once, by its leading byte.
_CHAR_CLASSES = {
    "other": bytes(range(256)),
    "letters": bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]),
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>",
    "stops": b".,;:",
    "exclamations": b"!?",
    "uncounted": WHITE_SPACE + bytes(range(0x80, 0xC0)),
}
_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_CHAR_CLASSES.values()):
    _BYTE_TO_CLASS[list(_members)] = _number

_REPEAT_WINDOW = 3


class Lines(NamedTuple):
    """Non-blank lines, each flagged if it duplicates an earlier line of the same text."""

    strings: pa.Array
    offsets: np.ndarray
    repeated: np.ndarray


def split_lines(texts: pa.Array, words: WordSpans) -> Lines:
    """Split texts on line feeds, using their whitespace-delimited `words` to drop blank lines."""
    lines = WordSpans(texts, b"\n")
    word_offsets = np.searchsorted(
        words.starts, np.append(lines.starts, len(lines.data))
    )
    has_words = np.diff(word_offsets) > 0
    terms = lines.terms()
    codes = terms.codes[has_words]
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[
        np.unique(lines.text[has_words] << 32 | codes, return_index=True)[1]
    ] = False
    offsets = np.searchsorted(np.flatnonzero(has_words), lines.offsets)
    return Lines(terms.distinct.take(codes).view(pa.string()), offsets, is_duplicate)


def count_characters(words: WordSpans) -> dict[str, np.ndarray]:
    """Count the code points in each text's words by character class, with the total as `all`."""
    bin_ids = offsets_to_run_ids(words.bounds) * len(_CHAR_CLASSES) + translate(
        words.data, _BYTE_TO_CLASS
    )
    histogram = np.bincount(
        bin_ids, minlength=len(words.counts) * len(_CHAR_CLASSES)
    ).reshape(-1, len(_CHAR_CLASSES))
    counts = {
        name: column
        for name, column in zip(_CHAR_CLASSES, histogram.T)
        if name != "uncounted"
    }
    return counts | {"all": sum(counts.values())}


def count_repeat_words(words: WordSpans) -> np.ndarray:
    """Count the words in each text that are covered by a trigram repeated within that text."""
    shingle_starts, hashes = words.shingles(_REPEAT_WINDOW)
    _, shingle_ids, counts = np.unique(
        _scope_hashes_to_text(hashes, words.text[shingle_starts]),
        return_inverse=True,
        return_counts=True,
    )
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[
        shingle_starts[counts[shingle_ids] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return sum_runs(is_covered, words.offsets)


def count_stutters(words: WordSpans) -> np.ndarray:
    """Count the words in each text that repeat the preceding word."""
    return sum_runs(
        ~run_start_mask(_scope_hashes_to_text(words.hashes(), words.text)),
        words.offsets,
    )


def count_distinct_words(words: WordSpans) -> np.ndarray:
    """Count the distinct words in each text."""
    keys = _scope_hashes_to_text(words.hashes(), words.text)
    order = np.argsort(keys)
    return np.bincount(
        words.text[order[run_start_mask(keys[order])]], minlength=len(words.counts)
    )


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, treating 0 / 0 as 0."""
    return numerator / np.maximum(denominator, 1)


def _scope_hashes_to_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that they only match within the same text."""
    return hashes + mix64(text_indices)
