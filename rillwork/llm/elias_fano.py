"""Elias-Fano encoding of a non-decreasing sequence, with vectorized random access and successor search.

The low bits of the values are bit-packed. The high bits are unary-coded: value ``i`` sets bit
``high + i``, so the n-th zero terminates the bucket of values whose high part is n. Cumulative counts of ones and zeros
before each 64-bit word support select queries (finding the n-th one or zero). Queries decode only the values they need.
"""

from collections.abc import Mapping

import numpy as np

from rillwork.llm import bits, ragged

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)
# Lookup table: entry 8 * byte + n is the position of that byte's n-th set bit.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).ravel()


def encode(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """Encode ``values``, which must be non-empty, as a dict of arrays with keys prefixed by ``name``."""
    count, max_value = len(values), int(values[-1])
    low_width = max(0, (max_value // count).bit_length() - 1)
    unary = np.zeros(((max_value >> low_width) + count) // 64 * 64 + 64, bool)
    unary[(values >> low_width) + np.arange(count)] = True
    high_bits = np.packbits(unary, bitorder="little").view("<u8")
    ones = ragged.lengths_to_bounds(np.bitwise_count(high_bits))[:-1]
    return {
        f"{name}.shape": np.array([count, max_value, low_width]),
        f"{name}.low": bits.pack(values & ((1 << low_width) - 1), low_width),
        f"{name}.high": high_bits,
        f"{name}.ones": ones.astype(np.uint32),
        f"{name}.zeros": (64 * np.arange(len(high_bits)) - ones).astype(np.uint32),
    }


class EliasFano:
    """A view of the sequence that :func:`encode` stored under ``name``."""

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str):
        self._count, self._last, self._low_width = arrays[f"{name}.shape"].tolist()
        self._low = arrays[f"{name}.low"]
        self._high = arrays[f"{name}.high"]
        self._ones = arrays[f"{name}.ones"]
        self._zeros = arrays[f"{name}.zeros"]

    def __len__(self) -> int:
        return self._count

    def take(self, positions: np.ndarray) -> np.ndarray:
        high_bits = self._select(positions, ones=True) - positions
        return high_bits << self._low_width | bits.take(
            self._low, self._low_width, positions
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target (``len(self)`` if none) and an exact-match mask."""
        buckets = np.minimum(targets, self._last) >> self._low_width
        target_low = targets - (buckets << self._low_width)
        is_run_start = ragged.run_start_mask(buckets)
        buckets = buckets[is_run_start]
        inverse_indices = np.cumsum(is_run_start) - 1
        end = (self._select(buckets, ones=False) - buckets)[inverse_indices]
        start = np.where(
            buckets > 0,
            self._select(np.maximum(buckets - 1, 0), ones=False) - buckets + 1,
            0,
        )[inverse_indices]
        is_exact_match = np.zeros(len(targets), bool)
        active_indices = np.flatnonzero(start < end)
        while len(active_indices):
            lower = start[active_indices]
            upper = end[active_indices]
            middle = (lower + upper) >> 1
            diff = (
                bits.take(self._low, self._low_width, middle)
                - target_low[active_indices]
            )
            is_exact_match[active_indices[diff == 0]] = True
            start[active_indices] = lower = np.where(diff < 0, middle + 1, lower)
            end[active_indices] = upper = np.where(diff < 0, upper, middle)
            active_indices = active_indices[lower < upper]
        return start, is_exact_match

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions in the high bits of the ones (or zeros, if ``ones`` is false) with the given ranks."""
        cumulative_counts = self._ones if ones else self._zeros
        word_indices = (
            np.searchsorted(cumulative_counts, ranks.astype(np.uint32), "right") - 1
        )
        words = self._high[word_indices] if ones else ~self._high[word_indices]
        local_ranks = (ranks - cumulative_counts[word_indices]).view(np.uint64)
        byte_prefix_sums = (
            np.bitwise_count(words.view(np.uint8)).view("<u8") * _BYTE_LSB_MASK
        )
        shift = (
            np.bitwise_count(
                ((local_ranks * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - byte_prefix_sums)
                & _BYTE_MSB_MASK
            )
            << 3
        )
        local_ranks -= (byte_prefix_sums << 8 >> shift) & 0xFF
        return (
            (word_indices << 6)
            + shift
            + _SET_BIT_POSITIONS[
                (((words >> shift) & 0xFF) << 3 | local_ranks).view(np.int64)
            ]
        )
