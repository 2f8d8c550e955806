"""Session windows and sliding windows for :meth:`Job.each_batch`."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, unix_micros

from rillwork.functions.times import HOUR, to_micros, shift, window_starts
from rillwork.operators.records import merge
from rillwork.operators.totals import Totals, continue_totals, total_by
from rillwork.operators.windows import (
    merge_sessions,
    build_partial_sessions,
    sliding_totals,
)
from rillwork.sources.tables import KeyedTable
from rillwork.streaming.job import MicroBatch


def update_sessions(
    batch: MicroBatch,
    df: DataFrame,
    sessions: KeyedTable,
    time_col: str,
    totals: Totals,
    gap: timedelta,
) -> None:
    """Merge rows, however late, into ``sessions``, which is keyed by ``session_start`` and a group key.

    Spark's built-in session windows emit a session only after the watermark closes it, and can't reopen it. Here
    new rows are merged with their key's stored sessions within ``gap``. A second table indexes the sessions
    by hour and key. Both tables are bucketed by time, so a batch reads only the hours it affects.
    """
    _, key = sessions.keys
    hour_index = batch.store("session-hours", ["hour", *sessions.keys])

    def explode_hours(
        sessions_df: DataFrame, start_ts: Column, end_ts: Column
    ) -> DataFrame:
        return sessions_df.select(
            explode(window_starts(start_ts, end_ts, HOUR)).alias("hour"), *sessions.keys
        )

    partial_df = build_partial_sessions(df, [key], time_col, totals, gap)
    start = col("session_start")
    end = col("session_end")
    if not sessions.exists():
        sessions.upsert(merge_sessions(partial_df, [key], totals, gap))
        hour_index.upsert(explode_hours(sessions.read(), start, end))
        return

    partial_df = batch.keep(partial_df)
    candidates = hour_index.lookup(
        explode_hours(partial_df, shift(start, -gap), shift(end, gap)), ["hour", key]
    )
    reopened_df = batch.keep(sessions.lookup(candidates))
    merged_df = batch.keep(
        merge_sessions(merge(partial_df, reopened_df), [key], totals, gap)
    )
    # An extended session is already indexed up to its previous end, so only index from there, however long it is.
    extended_df = merged_df.join(
        reopened_df.select(*sessions.keys, end.alias("_listed_to")),
        sessions.keys,
        "left",
    )
    hour_index.upsert(explode_hours(extended_df, coalesce("_listed_to", start), end))
    superseded_df = reopened_df.join(merged_df, sessions.keys, "left_anti")
    sessions.upsert(
        merge(
            merged_df.withColumn("absorbed", lit(False)),
            superseded_df.withColumn("absorbed", lit(True)),
        ),
        deleted="absorbed",
    )


def trailing_totals(
    batch: MicroBatch,
    keys: Sequence[str],
    time_col: str,
    totals: Totals,
    window_size: timedelta,
    grace: timedelta,
) -> DataFrame:
    """Add per-key totals over the trailing ``window_size`` to each row, based on the data received so far.

    Rows more than ``grace`` behind the maximum event time of earlier batches go to the ``late`` output instead.
    """
    on_time_df, partial_totals, _ = _aggregate_recent_rows(
        batch, keys, time_col, totals, window_size, grace
    )
    window_totals = batch.keep(
        sliding_totals(
            partial_totals, keys, time_col, totals, window_size, trailing=True
        )
    )
    return on_time_df.join(window_totals, [*keys, time_col])


def emit_closed_sliding_windows(
    batch: MicroBatch,
    keys: Sequence[str],
    time_col: str,
    totals: Totals,
    window_size: timedelta,
    grace: timedelta,
) -> DataFrame:
    """Return the totals of the sliding windows closed by this batch. A window starts at each of a key's event times.

    A window closes once a row is more than ``grace`` past its end. Rows more than ``grace`` behind the maximum event
    time of earlier batches go to the ``late`` output, so no window is emitted twice.
    """
    _, partial_totals, is_recent = _aggregate_recent_rows(
        batch, keys, time_col, totals, window_size, grace
    )
    return sliding_totals(partial_totals, keys, time_col, totals, window_size).filter(
        ~is_recent
    )


def _aggregate_recent_rows(
    batch: MicroBatch,
    keys: Sequence[str],
    time_col: str,
    totals: Totals,
    window_size: timedelta,
    grace: timedelta,
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the on-time rows, their totals per key and timestamp merged with state, and the retention predicate."""
    df = batch.rows
    group_cols = [*keys, time_col]
    buffer = batch.buffer("recent-instants")
    prev_totals = buffer.read_if_written()
    if prev_totals is not None:
        is_late = coalesce(
            unix_micros(time_col) + to_micros(grace) < _newest(prev_totals, time_col),
            lit(False),
        )
        batch.table("late").append(df.filter(is_late))
        df = df.filter(~is_late)
    partial_totals = batch.keep(
        continue_totals(
            prev_totals, total_by(df, group_cols, totals), group_cols, totals
        )
    )
    is_recent = unix_micros(time_col) + to_micros(window_size + grace) >= _newest(
        partial_totals, time_col
    )
    buffer.replace(partial_totals.filter(is_recent))
    return df, partial_totals, is_recent


def _newest(df: DataFrame, time_col: str) -> Column:
    return lit(df.agg(unix_micros(F.max(time_col))).first()[0])
