"""Sliding windows, session windows, and queries on stored windows."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, unix_micros, when

from rillwork.functions.numbers import floor_to_multiple
from rillwork.functions.times import (
    DAY,
    MICROSECOND,
    to_interval_string,
    to_micros,
    shift,
    window_start,
)
from rillwork.operators.totals import (
    Totals,
    combine_by,
    max_of,
    min_of,
    running,
    total_by,
)

# Large enough to shift any timestamp from year 0 onward past the Unix epoch.
_MIN_WATERMARK_SHIFT = 750_000 * DAY


def with_watermark(
    stream: DataFrame, time_col: str, grace: timedelta, period: timedelta = MICROSECOND
) -> tuple[DataFrame, timedelta]:
    """Shift ``time_col`` forward by a multiple of ``period`` and watermark it. Return the stream and the offset.

    Spark's watermark starts at the Unix epoch, so pre-1970 rows would be dropped as late even if they arrived first.
    """
    offset = -(-_MIN_WATERMARK_SHIFT // period) * period
    return (
        stream.withColumn(time_col, shift(time_col, offset)).withWatermark(
            time_col, to_interval_string(grace)
        ),
        offset,
    )


def sliding_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    totals: Totals,
    size: timedelta,
    trailing: bool = False,
) -> DataFrame:
    """For each key and timestamp ``t``, compute totals over the inclusive window ``[t, t + size]``.

    A ``trailing`` window covers ``[t - size, t)`` instead, and its totals are null if it is empty. ``df`` must be
    the result of ``total_by`` on the keys and ``time_col``. It is read more than once, so it should be persisted
    or cached.

    Time is split into window-sized blocks, so each window is the tail of one block plus the head of the next. Both
    are running totals computed in one shuffle. The cost is linear, whereas a range frame recomputes every window.
    Hot keys are spread across blocks, and nothing is subtracted, so an outlier can't corrupt later windows.
    """
    if any(total.pick for total in totals.values()):
        raise ValueError(
            "a sliding window takes only totals that don't depend on order"
        )
    block_size = to_micros(size) + (0 if trailing else 1)
    ts_micros = unix_micros(time_col)
    in_head = col("_in_head")
    # Each row is duplicated into the tail of its own block and the head of the previous one. One of the two copies
    # sorts exactly at the start of the row's window, so that copy is used to output the window's totals.
    is_output_row = in_head if trailing else ~in_head
    sort_key = 2 * pmod(ts_micros, lit(block_size)) + (~is_output_row).cast("int")
    block_start = (
        floor_to_multiple(ts_micros, block_size) - in_head.cast("bigint") * block_size
    )
    exploded = df.withColumn("_in_head", explode(lit([False, True])))
    exploded = exploded.withColumns({"_block": block_start, "_forward": sort_key})

    def mask_totals(prefix: str, condition: Column) -> Totals:
        return {
            prefix + name: replace(total, value=when(condition, col(name)))
            for name, total in totals.items()
        }

    head_aliases = {f"_head_{name}": f"_through_{name}" for name in totals}
    head_totals = mask_totals("_through_", in_head)
    tail_totals = mask_totals("_tail_", ~in_head)
    exploded = running(
        exploded,
        [*keys, "_block"],
        ["_forward"],
        head_totals,
        before=head_aliases,
        onward=tail_totals,
    )
    window_totals = [
        total.pair(col(f"_tail_{name}"), col(f"_head_{name}")).alias(name)
        for name, total in totals.items()
    ]
    return exploded.filter(is_output_row).select(*keys, time_col, *window_totals)


def build_partial_sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, totals: Totals, gap: timedelta
) -> DataFrame:
    """Pre-aggregate rows into partial sessions for :func:`merge_sessions`, one per key and ``gap``-sized time bucket.

    Rows in the same bucket always belong to the same session, so the number of rows left to sort is bounded by
    the time range, regardless of how many rows a key has.
    """
    bucketed = df.withColumn("_cell", window_start(time_col, max(gap, MICROSECOND)))
    bounds = {"session_start": min_of(time_col), "session_end": max_of(time_col)}
    return total_by(bucketed, [*keys, "_cell"], {**bounds, **totals}).drop("_cell")


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], totals: Totals, gap: timedelta
) -> DataFrame:
    """Merge ``[session_start, session_end]`` intervals that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    previous_expiry = F.max(shift("session_end", gap)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = when(
        coalesce(col("session_start") > previous_expiry, lit(True)),
        col("session_start"),
    )
    session_id = F.max("_opening").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sessionized = partial_sessions.withColumn("_opening", new_start).withColumn(
        "_session", session_id
    )
    bounds = {
        "session_start": min_of("session_start"),
        "session_end": max_of("session_end"),
    }
    return combine_by(sessionized, [*keys, "_session"], {**bounds, **totals}).drop(
        "_session"
    )


def sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, totals: Totals, gap: timedelta
) -> DataFrame:
    """Sessionize rows per key with a maximum inactivity ``gap``, returning each session's start, end and totals."""
    return merge_sessions(
        build_partial_sessions(df, keys, time_col, totals, gap), keys, totals, gap
    )


def fetch_windows(windows: DataFrame, key: str, requests: DataFrame) -> DataFrame:
    """For each request, return its key's stored windows that start between ``from_ts`` and ``to_ts``, inclusive."""
    in_range = col("window_start").between(col("from_ts"), col("to_ts"))
    return (
        windows.join(requests.select(key, "from_ts", "to_ts"), key)
        .filter(in_range)
        .select(*windows.columns)
    )
