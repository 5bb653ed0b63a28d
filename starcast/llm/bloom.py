"""A size-bounded Bloom filter, built with Spark and probed on executors."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_WORDS_PER_KEY = 8
_MAX_WORDS = 1 << 22

# A key's low bits select a 64-bit word; the 6-bit fields at these offsets select three bits to set.
_HASH_SHIFTS = (40, 46, 52)


class BloomFilter(NamedTuple):
    """Bloom filter capped at 32 MB. Exceeding its capacity only raises the false positive rate."""

    words: np.ndarray

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return indices of signed 64-bit hashes that may be present, with no false negatives."""
        words = self.words[hashes & len(self.words) - 1]
        indices = np.flatnonzero(words)
        for shift in _HASH_SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices


def build_bloom_filter(df: DataFrame, key: str) -> BloomFilter:
    """Build a Bloom filter from a column of 64-bit hashes."""
    n_words = min(1 << (_WORDS_PER_KEY * df.count()).bit_length(), _MAX_WORDS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in _HASH_SHIFTS
    )
    nonzero_words = (
        df.groupBy(expr(f"{key} & {n_words - 1}"))
        .agg(expr(f"bit_or({mask})"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return BloomFilter(words)
