"""Stream-stream interval joins for :meth:`Job.each_batch`.

Spark's built-in stream-stream join writes every event to its state store and later evicts it. Here each micro-batch
uses a batch join, and only events whose windows are still open afterwards are stored. This is several times
faster on large batches, and lets Spark split skewed join partitions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, unix_micros

from rillwork.functions.times import HOUR, to_micros, shift, window_starts
from rillwork.operators import intervals
from rillwork.operators.intervals import HAS_MATCH_COL, JoinRange
from rillwork.operators.records import merge
from rillwork.sources.tables import KeyedTable, Table
from rillwork.streaming.job import MicroBatch


@dataclass(frozen=True)
class _JoinSide:
    name: str
    arrived: DataFrame
    time: str
    lifetime: timedelta
    reports_misses: bool

    @property
    def is_new(self) -> str:
        return f"_{self.name}_is_new"

    @property
    def had_partner(self) -> str:
        return f"_{self.name}_had_partner"

    def is_open_at(self, clock: int | None) -> Column:
        return unix_micros(self.time) + to_micros(self.lifetime) >= lit(clock)


def interval_join(
    batch: MicroBatch,
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    within: JoinRange,
    how: str = "inner",
) -> DataFrame:
    """Return the rows this batch adds to the interval join of two streams. Inputs must be unique, e.g. by ``seq``.

    A match is emitted when its second event arrives. An unmatched event is emitted once the maximum event time
    across both streams passes its window plus the grace period. Events whose windows closed before their batch
    started are not joined, and are appended to the ``late-left`` or ``late-right`` output instead.
    """
    sides = (
        _JoinSide(
            "left", left, left_time, within.lifetime, reports_misses=how != "inner"
        ),
        _JoinSide(
            "right",
            right,
            right_time,
            within.mirrored().lifetime,
            reports_misses=how == "outer",
        ),
    )
    clock_table = batch.buffer("join-clock")
    prev_clock_df = clock_table.read_if_written()
    prev_clock = None if prev_clock_df is None else prev_clock_df.first()[0]
    buffers = [batch.buffer(f"open-{side.name}") for side in sides]
    events = [
        _get_unexpired_events(batch, side, buffer, prev_clock)
        for side, buffer in zip(sides, buffers)
    ]
    is_matched = col(left_time).isNotNull() & col(right_time).isNotNull()
    dfs_by_time_col = {side.time: df for side, df in zip(sides, events)}
    # Buffered events can't advance the clock. They are read only for the row count, which an inner join doesn't need.
    clock_inputs = (
        {side.time: side.arrived for side in sides}
        if how == "inner"
        else dfs_by_time_col
    )
    clock, row_count = _advance_shared_clock(clock_inputs, prev_clock, clock_table)
    is_skewed = how != "inner" and intervals.is_skewed(
        dfs_by_time_col, key, within, row_count
    )
    join_fn = partial(intervals.interval_join, key=key, crowded=is_skewed)

    should_emit = is_matched & (col(sides[0].is_new) | col(sides[1].is_new))
    for index, (side, buffer) in enumerate(zip(sides, buffers)):
        open_df = events[index].filter(side.is_open_at(clock))
        if side.reports_misses:
            should_emit |= (
                ~is_matched & ~col(side.had_partner) & ~side.is_open_at(clock)
            )
            join_range = within.mirrored() if index else within
            open_df = _mark_matched_events(
                open_df,
                side,
                events[1 - index],
                sides[1 - index],
                join_fn,
                join_range,
                clock,
            )
        buffer.replace(open_df.drop(side.is_new))

    joined_df = join_fn(
        *events, left_time=left_time, right_time=right_time, within=within, how=how
    )
    return joined_df.filter(should_emit).drop(
        *[flag for side in sides for flag in (side.is_new, side.had_partner)]
    )


def join_with_history(
    left: DataFrame,
    right: DataFrame,
    key: str,
    stores: tuple[KeyedTable, KeyedTable],
    within: JoinRange,
) -> DataFrame:
    """Return the matches this batch adds to the inner join of two sparse streams, regardless of lag between them.

    State never expires. Each side's store is keyed by its time column, ``key`` and any other columns needed for
    uniqueness. Only hours within the new rows' join range are read, and stored rows are never joined to each other.
    """
    left_store, right_store = stores
    join_args = (key, left_store.keys[0], right_store.keys[0], within)
    old_left = _read_join_candidates(
        left_store, right, right_store.keys[0], within.mirrored()
    )
    old_right = _read_join_candidates(right_store, left, left_store.keys[0], within)
    left_store.upsert(left)
    right_store.upsert(right)
    new_left_matches = intervals.interval_join(
        left, merge(right, old_right), *join_args
    )
    return merge(
        new_left_matches,
        (
            None
            if old_left is None
            else intervals.interval_join(old_left, right, *join_args)
        ),
    )


def _read_join_candidates(
    store: KeyedTable, df: DataFrame, time_col: str, within: JoinRange
) -> DataFrame | None:
    hours = window_starts(
        shift(time_col, -within.before), shift(time_col, within.after), HOUR
    )
    return store.read_near(df.select(explode(hours).alias(store.keys[0])))


def _advance_shared_clock(
    sides: Mapping[str, DataFrame], prev_clock: int | None, table: Table
) -> tuple[int | None, int]:
    """Store the maximum event time so far, in epoch microseconds, and return it with the row count of ``sides``."""
    times_df = merge(
        *[
            df.select(unix_micros(time_col).alias("clock"))
            for time_col, df in sides.items()
        ]
    )
    clock, row_count = times_df.agg(
        greatest(F.max("clock"), lit(prev_clock)), count("*")
    ).first()
    table.replace(
        table.spark.range(1, numPartitions=1).select(
            lit(clock).cast("bigint").alias("clock")
        )
    )
    return clock, row_count


def _get_unexpired_events(
    batch: MicroBatch, side: _JoinSide, buffer: Table, prev_clock: int | None
) -> DataFrame:
    new_df = side.arrived.withColumns(
        {side.is_new: lit(True), side.had_partner: lit(False)}
    )
    if prev_clock is None:
        return new_df
    batch.table(f"late-{side.name}").append(
        side.arrived.filter(~side.is_open_at(prev_clock))
    )
    return merge(
        new_df.filter(side.is_open_at(prev_clock)),
        buffer.read().withColumn(side.is_new, lit(False)),
    )


def _mark_matched_events(
    open_df: DataFrame,
    side: _JoinSide,
    other_df: DataFrame,
    other: _JoinSide,
    join_fn: Callable[..., DataFrame],
    within: JoinRange,
    clock: int | None,
) -> DataFrame:
    """Flag the open events that currently have a match, since the matching event may expire first."""
    recent_df = other_df.filter(
        unix_micros(other.time) + to_micros(within.before + side.lifetime) >= lit(clock)
    )
    flagged_df = join_fn(
        open_df,
        recent_df,
        left_time=side.time,
        right_time=other.time,
        within=within,
        how="exists",
    )
    return flagged_df.withColumn(
        side.had_partner, col(side.had_partner) | col(HAS_MATCH_COL)
    ).drop(HAS_MATCH_COL)
