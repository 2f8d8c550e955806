"""Suppress intermediate table updates by buffering them per key and emitting only the latest."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, unix_micros, when

from rillwork.functions.times import to_micros
from rillwork.operators.clock import PARTITION_COL
from rillwork.operators.records import merge, filter_not_null
from rillwork.operators.slicing import (
    GROUP_START_COL,
    SLICE_COL,
    slice_long_groups,
    sorted_by_group,
)

# Times in this module are epoch microseconds. This sentinel is earlier than any stream time or due time.
_NO_DUE_TIME = -(2**62)


def to_buffer_entries(
    updates: DataFrame, key: str, value_cols: Sequence[str], time_limit: timedelta
) -> DataFrame:
    """Convert each update from ``with_stream_time`` to a buffer entry due ``time_limit`` after its timestamp."""
    return updates.select(
        PARTITION_COL,
        key,
        col("seq").alias("first_seq"),
        col("seq").alias("last_seq"),
        struct(*value_cols).alias("value"),
        lit(1).cast("bigint").alias("update_count"),
        (unix_micros("record_ts") + to_micros(time_limit)).alias("due"),
        coalesce(unix_micros("clock"), lit(_NO_DUE_TIME)).alias("arrival"),
    )


def coalesce_entries(
    entries: DataFrame, key: str, time_limit: timedelta, stream_times: DataFrame
) -> DataFrame:
    """Merge each entry into the one still buffered when it arrived, and flag due entries as ``released``.

    ``entries`` is the output of :func:`to_buffer_entries` plus any earlier unreleased results. It is read
    more than once. ``stream_times`` holds each partition's stream time after all entries.

    Which update starts an entry depends on the update that started the previous one. Window functions can't
    express this recurrence, so it is computed in a loop over sorted rows. Skewed groups are split into slices,
    each seeded with a row for the entry pending at its start.
    """
    group_cols = [PARTITION_COL, key]
    slicing = slice_long_groups(entries, group_cols, ["first_seq"])
    df = entries
    if slicing is not None:
        df = slicing.assign(entries)
        df = merge(
            df, _pending_due_at_slice_starts(df, group_cols, time_limit), fill=True
        )
        group_cols.append(SLICE_COL)

    df = sorted_by_group(df, group_cols, ["first_seq"])
    with_due_times = filter_not_null(
        df.mapInArrow(_propagate_due_times, df.schema), "first_seq"
    )
    # The due time identifies an entry, except for updates already due on arrival, which are emitted individually.
    overdue_seq = when(col("arrival") >= col("due"), col("first_seq")).alias("_alone")
    merged = with_due_times.groupBy(PARTITION_COL, key, "due", overdue_seq).agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        max_by("value", "last_seq").alias("value"),
        F.sum("update_count").alias("update_count"),
        F.min("arrival").alias("arrival"),
    )
    is_released = col("due") <= unix_micros("stream_time")
    return merged.join(stream_times, PARTITION_COL).select(
        *entries.columns, is_released.alias("released")
    )


def _propagate_due_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``due`` with the due time of the buffer entry it starts or is merged into."""
    pending_due = _NO_DUE_TIME
    for batch in batches:
        due_times = []
        columns = [
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in (GROUP_START_COL, "arrival", "due")
        ]
        for is_group_start, arrival, due in zip(*columns):
            if is_group_start or arrival >= pending_due:
                pending_due = due
            due_times.append(pending_due)
        yield batch.set_column(
            batch.schema.get_field_index("due"), "due", pa.array(due_times, pa.int64())
        )


def _pending_due_at_slice_starts(
    df: DataFrame, group_cols: Sequence[str], time_limit: timedelta
) -> DataFrame:
    """Return a seed row for each slice with the ``due`` time pending at its start.

    Slices are reduced in parallel to step functions that map the due time pending before the slice to the one
    pending after it. Only the step functions are then applied sequentially.
    """
    sliced = filter_not_null(df, SLICE_COL).select(
        *group_cols, SLICE_COL, "first_seq", "arrival", "due"
    )
    null_array = lit(None).cast("array<bigint>")
    schema = sliced.select(
        *group_cols, SLICE_COL, null_array.alias("_bounds"), null_array.alias("_exits")
    ).schema
    step_functions = sliced.groupBy(*group_cols, SLICE_COL).applyInArrow(
        lambda table: _build_step_function(table, to_micros(time_limit)), schema
    )
    sorted_functions = sorted_by_group(step_functions, group_cols, [SLICE_COL])
    seed_rows = sorted_functions.mapInArrow(
        _apply_step_functions, sliced.select(*group_cols, SLICE_COL, "due").schema
    )
    return seed_rows.withColumn("arrival", lit(_NO_DUE_TIME))


def _build_step_function(table: pa.Table, time_limit_micros: int) -> pa.Table:
    """Build a step function mapping a pending due time to ``_exits[i]`` for the first ``_bounds[i]`` at or after it."""
    table = table.sort_by("first_seq")
    arrival = table["arrival"].to_numpy()
    due = table["due"].to_numpy()
    row_idx = np.arange(len(table))
    next_entry_idx = np.maximum(row_idx + 1, np.searchsorted(arrival, due))
    last_entry_idx = np.where(next_entry_idx < len(table), next_entry_idx, row_idx)
    while not np.array_equal(
        jump_idx := last_entry_idx[last_entry_idx], last_entry_idx
    ):
        last_entry_idx = jump_idx

    # The pending entry started before this slice, so it is due no later than the first arrival plus the time limit.
    num_candidates = np.searchsorted(arrival, arrival[0] + time_limit_micros) + 1
    bounds, first_entry_idx = np.unique(arrival[:num_candidates], return_index=True)
    slice_keys = table.drop_columns(["first_seq", "arrival", "due"]).slice(0, 1)
    with_bounds = slice_keys.append_column("_bounds", pa.array([bounds]))
    return with_bounds.append_column(
        "_exits", pa.array([due[last_entry_idx[first_entry_idx]]])
    )


def _apply_step_functions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending_due = _NO_DUE_TIME
    for batch in batches:
        initial_due_times = []
        for is_group_start, bounds, outputs in zip(
            batch[GROUP_START_COL].to_pylist(), batch["_bounds"], batch["_exits"]
        ):
            if is_group_start:
                pending_due = _NO_DUE_TIME
            initial_due_times.append(pending_due)
            step_idx = np.searchsorted(bounds.values.to_numpy(), pending_due)
            if step_idx < len(outputs):
                pending_due = outputs[step_idx].as_py()
        slice_keys = batch.drop_columns(["_bounds", "_exits", GROUP_START_COL])
        yield slice_keys.append_column("due", pa.array(initial_due_times, pa.int64()))
