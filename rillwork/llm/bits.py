"""Fixed-width bit packing of non-negative integers, least significant bit first."""

import numpy as np

# A value must fit in a single 64-bit read starting at the byte that contains its first bit.
MAX_WIDTH = 56
# Trailing padding keeps the 64-bit read of the last value in bounds.
PADDING = np.zeros(8, np.uint8)

_CHUNK_SIZE = 1 << 15


def min_bit_width(n_values: int) -> int:
    """Return the number of bits needed to represent ``n_values`` distinct values (at least 1)."""
    return max(1, (n_values - 1).bit_length())


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack ``values`` into a byte array at ``width`` bits each, followed by ``PADDING``."""
    if not 0 <= width <= MAX_WIDTH:
        raise ValueError(f"the width must be from 0 to {MAX_WIDTH} bits, not {width}")
    if len(values) and not 0 <= int(values.min()) <= int(values.max()) < 1 << width:
        raise ValueError(f"a value doesn't fit into {width} bits")
    dtype = np.min_scalar_type((1 << width) - 1).newbyteorder("<")
    packed_chunks = []
    for start in range(0, len(values), _CHUNK_SIZE):
        chunk = values[start : start + _CHUNK_SIZE].astype(dtype)
        bit_matrix = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(
            len(chunk), -1
        )
        packed_chunks.append(np.packbits(bit_matrix[:, :width], bitorder="little"))
    return np.concatenate([*packed_chunks, PADDING])


def take(packed: np.ndarray, width: int, positions: np.ndarray) -> np.ndarray:
    """Return the values at ``positions`` without unpacking the rest of the array."""
    unaligned_words = np.ndarray(len(packed) - 7, "<i8", packed, strides=(1,))
    bit_offsets = positions * width
    return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << width) - 1)
