"""User-defined ordered folds per key, for logic that Spark's built-in aggregates can't express."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from rillwork.functions import ColumnOrName, as_column
from rillwork.operators.records import merge
from rillwork.operators.slicing import (
    GROUP_START_COL,
    SLICE_COL,
    slice_long_groups,
    sorted_by_group,
)


@dataclass(frozen=True)
class Fold:
    """Defines how a key's values are folded, in order, into a state. Structs are represented as Python dicts.

    Attributes:
        start: creates the initial state for a key.
        step: takes a state and a value, and returns the next state.
        state_type: the state's Spark type, as a DDL string.
        merge: combines the partial states of two adjacent slices of values, each folded from ``start``.
            If provided, a hot key is folded in parallel across tasks. Otherwise, all of a key's values go
            through a single task, though only a small batch is held in memory at a time.
    """

    start: Callable[[], Any]
    step: Callable[[Any, Any], Any]
    state_type: str
    merge: Callable[[Any, Any], Any] | None = None


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    fold: Fold,
    order_by: Sequence[str] = ("seq",),
    start: DataFrame | None = None,
) -> DataFrame:
    """Return the final ``state`` for each key. ``start`` holds the states from earlier rows, in the same schema."""
    slices = slice_long_groups(df, keys, order_by) if fold.merge else None
    null_state = lit(None).cast(f"struct<state:{fold.state_type}>")
    inputs = df.select(
        *keys, *order_by, as_column(value).alias("_value"), null_state.alias("_folded")
    )
    if start is not None:
        inputs = merge(
            inputs, start.select(*keys, struct("state").alias("_folded")), fill=True
        )
    if slices is not None:
        partial_states = _fold_groups(
            slices.assign(inputs), [*keys, SLICE_COL], order_by, fold
        )
        inputs = partial_states.withColumn("_value", lit(0))
        order_by = [SLICE_COL]
    return _fold_groups(inputs, keys, order_by, fold).select(*keys, "_folded.state")


def _fold_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], fold: Fold
) -> DataFrame:
    """Fold each group's rows, which hold either a single ``_value`` or a partial state in ``_folded``."""
    sorted_df = sorted_by_group(df, keys, order_by).select(
        *keys, "_folded", "_value", GROUP_START_COL
    )
    return sorted_df.mapInArrow(
        lambda batches: _fold_sorted(batches, fold),
        sorted_df.select(*keys, "_folded").schema,
    )


def _fold_sorted(
    batches: Iterator[pa.RecordBatch], fold: Fold
) -> Iterator[pa.RecordBatch]:
    """Fold sorted rows batch by batch. The last group is carried over, since it may continue in the next batch."""
    groups, states = None, []
    for batch in batches:
        state_field = batch.schema.field("_folded")
        new_groups = batch.drop_columns(["_folded", "_value", GROUP_START_COL]).filter(
            batch[GROUP_START_COL]
        )
        groups = (
            new_groups if groups is None else pa.concat_batches([groups, new_groups])
        )
        for is_group_start, partial, value in zip(
            *[
                _to_python(batch[name])
                for name in (GROUP_START_COL, "_folded", "_value")
            ]
        ):
            if is_group_start:
                states.append(
                    partial["state"] if partial else fold.step(fold.start(), value)
                )
            else:
                states[-1] = (
                    fold.merge(states[-1], partial["state"])
                    if partial
                    else fold.step(states[-1], value)
                )
        yield _append_state_column(groups[:-1], states[:-1], state_field)
        groups, states = groups[-1:], states[-1:]
    if states:
        yield _append_state_column(groups, states, state_field)


def _append_state_column(
    groups: pa.RecordBatch, states: list, state_field: pa.Field
) -> pa.RecordBatch:
    return groups.append_column(
        state_field, pa.array([{"state": state} for state in states], state_field.type)
    )


def _to_python(values: pa.Array) -> list:
    """Convert an Arrow array to a list. Much faster than ``to_pylist`` for numbers and structs of numbers."""
    data_type = values.type
    if values.null_count:
        return (
            [None] * len(values)
            if values.null_count == len(values)
            else values.to_pylist()
        )
    if pa.types.is_struct(data_type) and data_type.num_fields:
        names = data_type.names
        return [
            dict(zip(names, fields))
            for fields in zip(*map(_to_python, values.flatten()))
        ]
    if (
        pa.types.is_integer(data_type)
        or pa.types.is_floating(data_type)
        or pa.types.is_boolean(data_type)
    ):
        return values.to_numpy(zero_copy_only=False).tolist()
    return values.to_pylist()
