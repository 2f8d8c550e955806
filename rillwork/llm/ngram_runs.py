"""Serialize n-grams for a shuffle. All of a batch's n-grams for one shard are packed into one row, called a *run*.

A run stores a table of non-negative integers as varints in column-major order. The table's first row is sorted
ascending and is delta-encoded. All runs of a batch are encoded together, so the Python overhead doesn't grow with the
number of shards.
"""

import numpy as np
import pyarrow as pa

from rillwork.llm import ragged

RUN_SCHEMA = "shard int, run binary"


def argsort_by_shard(shard_ids: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort a table's columns by shard, which is their order in the encoded runs."""
    return np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )


def encode(table: np.ndarray, shard_ids: np.ndarray) -> dict[str, pa.Array]:
    """Encode ``table`` as one ``shard`` and ``run`` pair per distinct shard. ``shard_ids`` has one id per column."""
    sort_order = argsort_by_shard(shard_ids)
    table = table.take(sort_order, axis=1)
    shard_ids = shard_ids[sort_order]
    is_run_start = ragged.run_start_mask(shard_ids)
    table[0] = np.where(is_run_start, table[0], np.diff(table[0], prepend=0))
    data, byte_bounds = _encode_varints(table.T.ravel())
    run_bounds = np.append(np.flatnonzero(is_run_start), len(shard_ids)) * len(table)
    runs = ragged.to_binary(data, byte_bounds[run_bounds]).cast(pa.binary())
    return {"shard": pa.array(shard_ids[is_run_start], pa.int32()), "run": runs}


def decode(runs: pa.Array, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``runs`` into one horizontally stacked table, and return it with each run's column bounds."""
    data, byte_bounds = ragged.from_binary(runs)
    values, last_byte_offsets = _decode_varints(data)
    table = np.ascontiguousarray(values.reshape(-1, n_rows).T)
    bounds = np.searchsorted(last_byte_offsets, byte_bounds) // n_rows
    prefix_sums = ragged.lengths_to_bounds(table[0])
    table[0] = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    return table, bounds


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as unsigned LEB128 varints, and return the bytes with each value's byte bounds."""
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max()).bit_length(), 7):
        lengths += values >= 1 << bits
    bounds = ragged.lengths_to_bounds(lengths)
    data = np.empty(bounds[-1], np.uint8)
    offsets = bounds[:-1]
    while len(offsets):
        has_more = values > 127
        data[offsets] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        offsets = offsets[pending] + 1
        values = values[pending] >> 7
    return data, bounds


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints, and return the values with the offset of each value's last byte."""
    last_byte_offsets = np.flatnonzero(data < 128)
    values = data[last_byte_offsets].astype(np.int64)
    lookback = 1
    # Index -1 wraps around to the final byte, which is safe because its continuation bit is never set.
    pending = np.flatnonzero(data[last_byte_offsets - lookback] > 127)
    while len(pending):
        offsets = last_byte_offsets[pending] - lookback
        values[pending] = values[pending] << 7 | data[offsets] & 127
        pending = pending[data[offsets - 1] > 127]
        lookback = lookback + 1
    return values, last_byte_offsets
