"""Stateful, order-dependent operators for :meth:`Job.each_batch`.

Each runs the equivalent batch operator from the previous batch's state, then stores the updated state. Rows
may be in any order within a micro-batch, but batches must follow the operator's ordering. The result is then
independent of batch boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rillwork.functions import ColumnOrName
from rillwork.operators import clock, fold, ranking, suppress, tables
from rillwork.operators.records import merge
from rillwork.operators.totals import Totals, continue_totals, running, total_by
from rillwork.sources.tables import KeyedTable, Table
from rillwork.streaming.job import MicroBatch

_MIN_SEQ = -(2**63)


def running_totals(
    df: DataFrame, store: KeyedTable, totals: Totals, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Add per-key running totals to every row, and upsert each key's final totals into ``store``."""
    prev_totals = store.lookup(df)
    store.upsert(
        continue_totals(
            prev_totals, total_by(df, store.keys, totals, order_by), store.keys, totals
        )
    )
    return running(df, store.keys, order_by, totals, start=prev_totals)


def add_totals(df: DataFrame, store: KeyedTable, totals: Totals) -> None:
    """Aggregate rows into the totals in ``store``. The totals must be order-independent."""
    store.upsert(
        continue_totals(
            store.lookup(df), total_by(df, store.keys, totals), store.keys, totals
        )
    )


def deduplicate_stream(
    batch: MicroBatch, df: DataFrame, seen_keys: KeyedTable, order_by: Sequence[str]
) -> DataFrame:
    """Keep only the first row per key across the whole stream. ``seen_keys`` stores only the key columns."""
    deduplicated_df = batch.keep(
        tables.earliest(seen_keys.absent(df), seen_keys.keys, order_by)
    )
    seen_keys.upsert(deduplicated_df.select(*seen_keys.keys))
    return deduplicated_df


def fold_into(
    df: DataFrame, store: KeyedTable, value: ColumnOrName, fold_spec: fold.Fold
) -> None:
    """Fold new values into each key's ``state`` in ``store``."""
    store.upsert(
        fold.fold_by_key(df, store.keys, value, fold_spec, start=store.lookup(df))
    )


def filter_top_k_candidates(
    batch: MicroBatch, df: DataFrame, leaderboards: KeyedTable, score: str, k: int
) -> DataFrame:
    """Return the rows that can still enter their key's top ``k``. Very few qualify once leaderboards are full."""
    if not leaderboards.exists():
        return df
    key, _ = leaderboards.keys
    cutoff_df = (
        leaderboards.read_near(df)
        .filter(col("place") == k)
        .select(key, col(score).alias("_lowest"))
    )
    meets_cutoff = col("_lowest").isNull() | (col(score) >= col("_lowest"))
    return batch.materialize(
        df.join(cutoff_df, key, "left").filter(meets_cutoff).select(*df.columns)
    )


def update_leaderboards(
    batch: MicroBatch,
    df: DataFrame,
    leaderboards: KeyedTable,
    score: str,
    k: int,
    order_by: Sequence[str],
) -> None:
    """Merge rows into each key's top ``k`` distinct scores. ``leaderboards`` is keyed by group key and ``place``."""
    key, _ = leaderboards.keys
    top_k_df = ranking.top_scores(df, [key], score, k, order_by)
    if leaderboards.exists():
        top_k_df = batch.materialize(top_k_df)
        candidates = merge(top_k_df, leaderboards.lookup(top_k_df, [key])).drop("place")
        top_k_df = ranking.top_scores(candidates, [key], score, k, order_by)
    leaderboards.upsert(top_k_df)


def get_new_leaderboard_entries(
    batch: MicroBatch, df: DataFrame, leaderboards: KeyedTable, score: str, k: int
) -> DataFrame:
    """Update the leaderboards and return the rows that entered them, with ``place`` and ``evicted_score``."""
    key, _ = leaderboards.keys
    df = filter_top_k_candidates(batch, df, leaderboards, score, k)
    entries = batch.keep(
        ranking.find_leaderboard_entries(
            df, key, score, k, start=leaderboards.lookup(df, [key])
        )
    )
    update_leaderboards(
        batch, entries.select(key, score, "seq"), leaderboards, score, k, ["seq"]
    )
    return entries


def advance_clocks(
    df: DataFrame,
    clocks: Table,
    time_col: str = "record_ts",
    summary: clock.LogSummary | None = None,
) -> DataFrame:
    """Add ``clock`` and ``stream_time`` to each record, and store the updated partition clocks in ``clocks``.

    Passing a ``summary`` of ``df`` computed on the same ``time_col`` avoids two passes over the data.
    """
    if summary is None:
        return clock.with_stream_time(
            df, time_col, start=_get_and_update_clocks(df, clocks, time_col)
        )
    prev_clocks = _get_and_update_clocks(summary.partitions, clocks, "stream_time")
    return clock.with_stream_time(
        df, time_col, start=prev_clocks, row_count=summary.row_count
    )


def drop_late_records(
    batch: MicroBatch, df: DataFrame, windows: clock.TumblingWindow, clocks: Table
) -> DataFrame:
    """Apply :func:`with_lateness` and drop the records that arrived after their window closed."""
    return (
        with_lateness(batch, df, windows, clocks)
        .filter(~col("is_late"))
        .drop("is_late")
    )


def with_lateness(
    batch: MicroBatch, df: DataFrame, windows: clock.TumblingWindow, clocks: Table
) -> DataFrame:
    """Add ``window_start`` based on ``record_ts``, and an ``is_late`` flag for records whose window had closed.

    Stores the updated partition clocks in ``clocks``. Unlike :func:`advance_clocks`, this doesn't sort the records.
    """
    times_df = df.select(clock.PARTITION_COL, "seq", "record_ts")
    prev_clocks = _get_and_update_clocks(df, clocks, "record_ts")
    if prev_clocks is not None:
        seed_df = prev_clocks.withColumnRenamed("stream_time", "record_ts").withColumn(
            "seq", lit(_MIN_SEQ)
        )
        times_df = merge(times_df, seed_df)
    closing_points = batch.buffer("closing-points")
    closing_points.replace(
        clock.closing_points(times_df, windows.size, {"closing_seq": windows.grace})
    )
    windowed_df = clock.with_closing_points(df, windows.size, closing_points.read())
    return windowed_df.withColumn(
        "is_late", clock.arrived_after_close("closing_seq")
    ).drop("closing_seq")


def emit_closed_windows(
    df: DataFrame,
    windows: clock.TumblingWindow,
    key: str,
    totals: Totals,
    buffer: Table,
    clocks: Table,
) -> DataFrame:
    """Return the final totals of the windows closed by this batch. Open windows remain in ``buffer``.

    ``df`` must already exclude late records. Windows are tracked separately for each log partition.
    """
    keys = [clock.PARTITION_COL, key, "window_start"]
    totals_df = continue_totals(
        _read_pending_rows(buffer, "closed"),
        total_by(df, keys, totals, ["seq"]),
        keys,
        totals,
    )
    buffer.replace(windows.mark_closed(totals_df, clocks.read()))
    return buffer.read().filter("closed").drop("closed")


def suppress_updates(
    batch: MicroBatch,
    updates: DataFrame,
    key: str,
    value_cols: Sequence[str],
    time_limit: timedelta,
) -> DataFrame:
    """Emit each key's latest ``value`` once stream time is ``time_limit`` past its first buffered update."""
    clocks = batch.buffer("clocks")
    buffer = batch.buffer("waiting-updates")
    new_entries = suppress.to_buffer_entries(
        advance_clocks(updates, clocks), key, value_cols, time_limit
    )
    entries = batch.keep(merge(new_entries, _read_pending_rows(buffer, "released")))
    buffer.replace(suppress.coalesce_entries(entries, key, time_limit, clocks.read()))
    return buffer.read().filter("released")


def _get_and_update_clocks(
    df: DataFrame, clocks: Table, time_col: str
) -> DataFrame | None:
    """Advance the stored partition clocks using ``df``, and return their previous values."""
    prev_clocks = clocks.read_if_written()
    times_df = merge(
        df.select(clock.PARTITION_COL, col(time_col).alias("stream_time")), prev_clocks
    )
    clocks.replace(clock.partition_clocks(times_df, "stream_time"))
    return prev_clocks


def _read_pending_rows(buffer: Table, emitted_col: str) -> DataFrame | None:
    """Return the rows buffered by the previous batch whose ``emitted_col`` flag is false."""
    buffered_df = buffer.read_if_written()
    return (
        None
        if buffered_df is None
        else buffered_df.filter(~col(emitted_col)).drop(emitted_col)
    )
