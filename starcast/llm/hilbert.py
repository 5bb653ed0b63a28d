"""N-dimensional Hilbert curve encoding (Skilling, "Programming the Hilbert curve", 2004).

The curve visits every cell of a grid and always moves to an adjacent cell, so points with nearby
Hilbert indices are also close in space.
"""

import numpy as np

MAX_BITS = 8


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return each row's Hilbert index as big-endian bytes, for coordinates below `2 ** bits`."""
    axes = np.array(coords.T, np.uint8, order="C")
    levels = range(bits - 1, 0, -1)
    # From coarse to fine, invert or swap the lower bits to match the enclosing cell's orientation.
    for level in levels:
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            level_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= low_mask * level_bit | swap_mask
            axis ^= swap_mask
    # Interleaving the bits level by level now gives the Gray code of the Hilbert index.
    bits_by_level = axes.T[:, None, :] >> np.array([*levels, 0], np.uint8)[:, None] & 1
    gray_code = bits_by_level.reshape(len(coords), bits * len(axes))
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)
