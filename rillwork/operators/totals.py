"""Ordered running totals per key, with hot keys spread across multiple tasks.

Changelogs, stream time, as-of joins and sliding windows are all built on running totals.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_first,
    first,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rillwork.functions import ColumnOrName, as_column
from rillwork.operators.records import merge
from rillwork.operators.slicing import SLICE_COL, slice_long_groups


@dataclass(frozen=True)
class Total:
    """An associative aggregate that ignores nulls and can be computed by merging partial results.

    ``combine`` is the aggregate function, and ``pair`` merges an earlier and a later partial result within one row.
    ``pick`` is set for order-dependent aggregates and selects a value by its sort key.
    """

    value: Column
    combine: Callable[[ColumnOrName], Column]
    pair: Callable[[Column, Column], Column]
    pick: Callable[[ColumnOrName, Column], Column] | None = None


Totals = Mapping[str, Total]


def count_rows() -> Total:
    """Return an aggregate that counts rows."""
    return sum_of(lit(1).cast("bigint"))


def sum_of(value: ColumnOrName) -> Total:
    """Return an aggregate that sums the values."""
    return Total(
        as_column(value),
        F.sum,
        lambda earlier, later: coalesce(earlier + later, earlier, later),
    )


def min_of(value: ColumnOrName) -> Total:
    """Return an aggregate for the minimum value."""
    return Total(as_column(value), F.min, least)


def max_of(value: ColumnOrName) -> Total:
    """Return an aggregate for the maximum value."""
    return Total(as_column(value), F.max, greatest)


def first_of(value: ColumnOrName) -> Total:
    """Return an aggregate for the first non-null value. Wrap ``value`` in a struct to preserve nulls."""
    return Total(as_column(value), partial(first, ignorenulls=True), coalesce, min_by)


def last_of(value: ColumnOrName) -> Total:
    """Return an aggregate for the last non-null value. Wrap ``value`` in a struct to preserve nulls."""
    last_non_null = partial(last, ignorenulls=True)
    return Total(
        as_column(value),
        last_non_null,
        lambda earlier, later: coalesce(later, earlier),
        max_by,
    )


def total_by(
    df: DataFrame, keys: Sequence[str], totals: Totals, order: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row of totals per key. ``order`` is only required for first and last values."""
    return combine_by(_with_aggregate_inputs(df, totals), keys, totals, order)


def combine_by(
    parts: DataFrame, keys: Sequence[str], totals: Totals, order: Sequence[str] = ()
) -> DataFrame:
    """Merge partial totals into one row per key. ``parts`` must have a column named after each total."""

    def build_agg_expr(name: str, total: Total) -> Column:
        if total.pick is None:
            return total.combine(name)
        if not order:
            raise ValueError(f"the total {name!r} needs an order")
        return total.pick(name, when(col(name).isNotNull(), struct(*order)))

    return parts.groupBy(*keys).agg(
        *[build_agg_expr(name, total).alias(name) for name, total in totals.items()]
    )


def continue_totals(
    earlier: DataFrame | None, later: DataFrame, keys: Sequence[str], totals: Totals
) -> DataFrame:
    """Merge the totals of two consecutive log segments, each already aggregated to one row per key."""
    if earlier is None:
        return later
    parts = merge(
        earlier.withColumn("_is_later", lit(False)),
        later.withColumn("_is_later", lit(True)),
    )
    return combine_by(parts, keys, totals, ["_is_later"])


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Totals,
    *,
    before: Mapping[str, str] | None = None,
    start: DataFrame | None = None,
    onward: Totals | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add running totals per key, up to and including the current row.

    Skewed groups are split into slices. Each slice is pre-aggregated to one row and receives the totals of all
    preceding slices as a seed row, so the full data is shuffled only once. In that case the input is read twice,
    in addition to the passes that count it and sample its keys.

    Args:
        order: ascending sort columns. They must be non-null and, in combination, unique within a key.
        totals: the aggregates to add, keyed by output column name.
        before: maps additional output columns to names in ``totals``. Each gets that total as of the previous row.
        start: initial totals for the data preceding ``df``, with at most one row per key.
        onward: additional totals over the current and all following rows. They must be order-independent.
        row_count: the number of rows in ``df``, if known. Avoids an extra count.
    """
    onward = onward or {}
    slicing = slice_long_groups(df, keys, order, row_count)
    agg_inputs = _with_aggregate_inputs(df, {**totals, **onward})
    if start is not None:
        agg_inputs = merge(agg_inputs, start.select(*keys, *totals), fill=True)
    group_cols = list(keys)
    if slicing is not None:
        group_cols.append(SLICE_COL)
        agg_inputs = slicing.assign(agg_inputs)
        agg_inputs = merge(
            agg_inputs,
            _totals_of_other_slices(agg_inputs, keys, order, totals, onward),
            fill=True,
        )

    # Seed rows have null sort columns, so they sort first in both directions and are distinguishable from input rows.
    window = Window.partitionBy(*group_cols).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = running_window.orderBy(*map(desc_nulls_first, order))
    columns = {
        name: total.combine(name).over(running_window) for name, total in totals.items()
    }
    columns |= {
        alias: totals[name].combine(name).over(preceding_window)
        for alias, name in (before or {}).items()
    }
    columns |= {
        name: total.combine(name).over(reverse_window) for name, total in onward.items()
    }
    return (
        agg_inputs.withColumns(columns)
        .filter(col(order[0]).isNotNull())
        .drop(SLICE_COL)
    )


def _with_aggregate_inputs(df: DataFrame, totals: Totals) -> DataFrame:
    return df.withColumns({name: total.value for name, total in totals.items()})


def _totals_of_other_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Totals,
    onward: Totals,
) -> DataFrame:
    """For each slice, compute ``totals`` over the preceding slices and ``onward`` totals over the following ones."""
    slice_totals = combine_by(
        df.filter(col(SLICE_COL).isNotNull()),
        [*keys, SLICE_COL],
        {**totals, **onward},
        order,
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    frames = (
        (totals, preceding_window),
        (onward, preceding_window.orderBy(desc(SLICE_COL))),
    )
    return slice_totals.withColumns(
        {
            name: aggs[name].combine(name).over(frame)
            for aggs, frame in frames
            for name in aggs
        }
    )
