"""Byte-pair encoding that runs merges once per distinct pre-token.

A tokenizer first splits text into pre-tokens, and merges never cross those boundaries. Vectorizing
the split over a whole chunk and caching each pre-token's ids matches the `tokenizers` library's
output at a fraction of the cost. Only unambiguous boundaries are used: around apostrophes, special
tokens and rare characters, adjacent pre-tokens are left together for the library to split.
"""

import json
import os
import string
import unicodedata
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starcast.llm.arrays import binary_array, string_buffers, sum_runs, translate
from starcast.llm.tasks import broadcast_with_code
from starcast.llm.words import WHITE_SPACE, Terms, dictionary_encode_terms

TOKEN_ID_DTYPE = np.dtype("<u4")

# Normalizer and pre-tokenizer configs of the two families with known split rules: one leaves text
# unchanged, the other lowercases and drops whitespace. Any other tokenizer is given whole texts.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_NON_NORMALIZING_CONFIG = (None, {**_BYTE_LEVEL_CONFIG, "use_regex": True})
_NORMALIZING_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL_CONFIG, "use_regex": False},
        ],
    },
)

_LETTER, _DIGIT, _MARK, _APOSTROPHE, _SPACE, _MAYBE_SPACE, _OTHER = range(7)

# For each character class, the following classes that start a new pre-token in both families.
_SPLIT_BOUNDARIES = {
    _LETTER: (_DIGIT, _MARK, _APOSTROPHE, _SPACE),
    _DIGIT: (_LETTER, _MARK, _APOSTROPHE, _SPACE),
    _MARK: (_LETTER, _DIGIT, _SPACE),
    _APOSTROPHE: (_DIGIT, _SPACE),
    _OTHER: (_SPACE,),
}

# Limits for each worker's pre-token cache: number of entries, and key length in bytes.
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_LENGTH = 40


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast an `Encoder` built from a `tokenizers` JSON file, which only the driver needs."""
    return broadcast_with_code(spark, Encoder(Path(path).read_text(encoding="utf-8")))


class Encoder:
    """Produces the same ids as `tokenizers` without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(tokenizer_json)
        family = config["normalizer"], config["pre_tokenizer"]
        added_tokens = config["added_tokens"]
        self._known = family in (_NON_NORMALIZING_CONFIG, _NORMALIZING_CONFIG) and all(
            map(_is_context_independent, added_tokens)
        )
        self._folds = self._known and family == _NORMALIZING_CONFIG
        self._kind_of = _build_char_class_table(
            "".join(token["content"] for token in added_tokens)
        )
        self._cuts = np.zeros((16, 16), bool)
        for prev_class, next_classes in _SPLIT_BOUNDARIES.items():
            self._cuts[prev_class, next_classes] = self._known
        self._cuts[_DIGIT, _DIGIT] = self._folds
        self._alphabet = _build_byte_alphabet()
        self._remembered: dict[bytes, bytes] = {}

    def pre_tokens(self, texts: pa.Array) -> Terms:
        """Split texts into strings whose concatenated token ids equal those of the full texts."""
        data, bounds = string_buffers(texts)
        char_classes = self._kinds(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = translate(
            char_classes[:-1] * 16 + char_classes[1:], self._cuts
        )
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        terms = dictionary_encode_terms(
            binary_array(data, split_offsets), np.searchsorted(split_offsets, bounds)
        )
        if not self._folds:
            return terms
        trimmed = pc.ascii_ltrim_whitespace(terms.distinct.view(pa.string()))
        lowercased = pc.if_else(
            self._are_words(trimmed), pc.utf8_lower(trimmed), trimmed
        )
        normalized = dictionary_encode_terms(
            lowercased.view(pa.binary()), terms.offsets
        )
        return normalized._replace(codes=normalized.codes[terms.codes])

    def pieces(self, pre_tokens: pa.Array) -> list[bytes]:
        """Encode each string produced by `pre_tokens` as packed 32-bit token ids."""
        data, bounds = string_buffers(pre_tokens)
        byte_level_text = self._alphabet[data].tobytes().decode("utf-16-le")
        raw = data.tobytes()
        apply_bpe = self._library.model.tokenize
        encode = self._library.encode
        bounds, encoded = bounds.tolist(), []
        for start, end, is_word in zip(
            bounds, bounds[1:], self._are_words(pre_tokens).tolist()
        ):
            if is_word:
                ids = [token.id for token in apply_bpe(byte_level_text[start:end])]
            else:
                ids = encode(raw[start:end].decode(), add_special_tokens=False).ids
            encoded.append(array("I", ids).tobytes())
        return encoded

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text offsets."""
        terms = self.pre_tokens(texts)
        encoded = [*self._recall(terms.distinct), array("I", [end_id]).tobytes()]
        codes = np.insert(terms.codes, terms.offsets[1:], len(encoded) - 1)
        data, bounds = string_buffers(pa.array(encoded, pa.large_binary()).take(codes))
        offsets = (
            bounds[terms.offsets + np.arange(len(terms.offsets))]
            // TOKEN_ID_DTYPE.itemsize
        )
        return data.view(np.uint32).astype(TOKEN_ID_DTYPE, copy=False), offsets

    def _recall(self, pre_tokens: pa.Array) -> list[bytes]:
        """Call `pieces` through a cache, evicting newest entries first as they tend to be rare."""
        cache = self._remembered
        keys = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(cache.get, keys))
        misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            misses, self.pieces(pre_tokens.take(pa.array(misses, pa.int64())))
        ):
            encoded[index] = ids
            if len(keys[index]) <= _MAX_CACHE_KEY_LENGTH:
                cache[keys[index]] = ids
        if len(cache) > _MAX_CACHE_ENTRIES:
            for _ in range(len(cache) - _MAX_CACHE_ENTRIES * 3 // 4):
                cache.popitem()
        return encoded

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each UTF-8 byte belongs to."""
        char_classes = translate(data, self._kind_of[:256])
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        char_classes[non_ascii] = np.repeat(
            self._kind_of.take(code_points, mode="clip"), widths
        )
        return char_classes

    def _are_words(self, strings: pa.Array) -> np.ndarray:
        """Flag strings of letters with an optional leading space; each is exactly one pre-token."""
        data, bounds = string_buffers(strings)
        letter_bytes = sum_runs(self._kinds(data) == _LETTER, bounds)
        has_leading_space = np.asarray(pc.starts_with(strings, " "))
        return (
            (letter_bytes > 0)
            & (letter_bytes + has_leading_space == np.diff(bounds))
            & self._known
        )


def _is_context_independent(token: dict) -> bool:
    """Return whether an added token is matched regardless of the surrounding text."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(map(token.get, options)) and not any(
        map(str.isspace, token["content"])
    )


def _build_char_class_table(reserved: str) -> np.ndarray:
    """Classify each 16-bit code point, so that letters are never split from `reserved` symbols."""

    def classify(char: str) -> int:
        if char.isspace() or unicodedata.category(char) == "Cf":
            return _SPACE if char in WHITE_SPACE.decode() else _MAYBE_SPACE
        if _is_stable_letter(char) and _is_stable_letter(char.lower()):
            return _LETTER
        if char in reserved or char not in string.digits + string.punctuation:
            return _OTHER
        return _DIGIT if char.isdigit() else _APOSTROPHE if char == "'" else _MARK

    return np.array(
        [classify(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )


def _is_stable_letter(char: str) -> bool:
    """Check for a letter in both Unicode 3.2 and current that NFC neither alters nor composes."""
    return (
        len(char) == 1
        and char.isalpha()
        and unicodedata.ucd_3_2_0.category(char).startswith("L")
        and unicodedata.is_normalized("NFC", char)
        and not "ᄀ" <= char <= "ᇿ"
    )


def _build_byte_alphabet() -> np.ndarray:
    """Build the byte-to-Unicode table: visible bytes map to themselves, the rest from U+0100 up."""
    alphabet = np.arange(256, dtype="<u2")
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    alphabet[remapped_bytes] = 256 + np.arange(len(remapped_bytes))
    return alphabet
