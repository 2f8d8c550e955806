"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits_per_dim: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, with ``bits_per_dim`` bits per coordinate (63 total at most).

    Cells with consecutive indices are adjacent in the grid.
    """
    axes = np.array(cells.T, np.int64)
    if len(axes) * bits_per_dim > 63:
        raise ValueError("a key has at most 63 bits")
    for bit in range(bits_per_dim - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits_per_dim - 1, -1, -1):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each output bit is the previous one XOR the next input bit.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys
