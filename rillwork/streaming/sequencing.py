"""Ordering guarantees for micro-batches, regardless of how a job's logs are split into files."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from rillwork.operators.clock import summarize_log
from rillwork.operators.errors import OnError, handle_bad_records
from rillwork.operators.records import merge
from rillwork.sources import broker
from rillwork.sources.files import Folder
from rillwork.sources.logs import has_unread_files
from rillwork.streaming.job import Job, MicroBatch

Step = Callable[[MicroBatch], None]

_MIN_EPOCH_MICROS = -(2**62)
_MAX_SEQ_TABLE = "greatest-seq"
_HIGH_WATER_MARK = "_mark"
_CLEANUP_EVERY = 16


def each_ordered_batch(
    job: Job,
    inputs: DataFrame | Mapping[str, DataFrame],
    name: str,
    step: Step,
    summarize_by: str | None = None,
) -> None:
    """Like :meth:`Job.each_batch`, for a step that requires each stream's batches in ``seq`` order.

    The maximum ``seq`` is stored as a high-water mark. A record at or below it fails the job, or is written to the
    ``out-of-order`` output if ``on_disorder`` is set to skip. Brokers already guarantee order and aren't checked.

    For named streams, set ``summarize_by`` to a time column to populate ``batch.summaries`` with a summary of each
    input, computed in the same pass as the maximum ``seq``.
    """
    check_order = not broker.is_broker(job.source)

    def prepare_input(batch: MicroBatch, df: DataFrame, tag: str = "") -> DataFrame:
        suffix = f"-{tag}" if tag else ""
        seq_df = valid_df = (
            _reject_out_of_order(job, batch, df, suffix) if check_order else df
        )
        if summarize_by:
            batch.summaries[tag] = summarize_log(valid_df, summarize_by)
            seq_df = batch.summaries[tag].partitions
        if check_order:
            _advance_high_water_mark(batch, seq_df, suffix)
        return valid_df

    def process_batch(batch: MicroBatch) -> None:
        if batch.inputs:
            batch.inputs = {
                tag: prepare_input(batch, df, tag) for tag, df in batch.inputs.items()
            }
        else:
            batch.rows = prepare_input(batch, batch.rows)
        step(batch)

    job.each_batch(inputs, name, process_batch)


def each_aligned_batch(job: Job, logs: Sequence[str], name: str, step: Step) -> None:
    """Run ``step`` on micro-batches of several logs, aligned by ``record_ts``.

    The files Spark reads from each log may cover different time ranges, so each batch has a *horizon*: the event time
    reached by every log with unread files. Records at or after the horizon are buffered in the job's state until the
    horizon passes them or no unread files remain. An idle log doesn't block progress.
    """
    if broker.is_rate_limited(job.source):
        raise ValueError(
            "a job that aligns its logs must read a broker without maxOffsetsPerTrigger"
        )
    horizons_dir = Folder(job.spark, f"{job.config.state}/horizons")
    saved_batches = set()

    def read_horizon(number: int) -> int | None:
        return (
            json.loads(horizons_dir.read_text(str(number)))
            if horizons_dir.exists(str(number))
            else None
        )

    def process_batch(batch: MicroBatch) -> None:
        prev_horizon = read_horizon(batch.number - 1)
        # Store the horizon first: a retried batch must release the same records even if new data has arrived.
        if not horizons_dir.exists(str(batch.number)):
            horizons_dir.create_text(
                str(batch.number),
                json.dumps(_compute_next_horizon(job, batch, name, prev_horizon)),
            )
            saved_batches.add(batch.number)
        if batch.number - 2 in saved_batches:
            horizons_dir.remove(str(batch.number - 2))
            saved_batches.remove(batch.number - 2)
        horizon = read_horizon(batch.number)
        if (prev_horizon, horizon) != (None, None):
            batch.inputs = {
                log: _release_buffered_records(batch, log, prev_horizon, horizon)
                for log in logs
            }
        step(batch)

    job.each_batch({log: job.stream(log) for log in logs}, name, process_batch)


class KeyHighWaterMarks:
    """Per-key high-water marks, for steps whose published output could be invalidated by an earlier record.

    Live logs always lag each other slightly, which is harmless unless it reorders records within a key. A record is
    therefore late only if it is behind its own key's high-water mark. The step's results exclude late records.
    """

    def __init__(self, batch: MicroBatch, key: str):
        self._batch, self._key = batch, key
        self._store = batch.store("marks", [key], version=_HIGH_WATER_MARK)

    def timely(self, df: DataFrame, position: Column, late_output: str) -> DataFrame:
        """Return rows whose ``position`` isn't behind their key's high-water mark; append the rest to ``late_output``."""
        marks_df = self._store.lookup(df)
        if marks_df is None:
            return df
        joined_df = self._batch.materialize(
            df.join(self._batch.materialize(marks_df), self._key, "left")
        )
        is_late = (position < col(_HIGH_WATER_MARK)).eqNullSafe(True)
        self._batch.table(late_output).append(
            joined_df.filter(is_late).select(*df.columns)
        )
        return joined_df.filter(~is_late).select(*df.columns)

    def advance(self, *updates: tuple[DataFrame, Column]) -> None:
        """Advance each key's high-water mark to its maximum position. Call once per batch, after :meth:`timely`."""
        positions = merge(
            *(
                df.select(self._key, position.alias(_HIGH_WATER_MARK))
                for df, position in updates
            )
        )
        self._store.upsert(
            positions.groupBy(self._key).agg(
                F.max(_HIGH_WATER_MARK).alias(_HIGH_WATER_MARK)
            )
        )


def _reject_out_of_order(
    job: Job, batch: MicroBatch, df: DataFrame, suffix: str
) -> DataFrame:
    max_seq_df = batch.buffer(f"{_MAX_SEQ_TABLE}{suffix}").read_if_written()
    if max_seq_df is None:
        return df
    reason = when(col("seq") <= max_seq_df.first().seq, "out_of_order")
    if OnError(job.config.on_disorder) is OnError.FAIL:
        return handle_bad_records(df, reason, lambda rejected_df: None, OnError.FAIL)
    return handle_bad_records(df, reason, batch.table(f"out-of-order{suffix}").append)


def _advance_high_water_mark(batch: MicroBatch, seq_df: DataFrame, suffix: str) -> None:
    buffer = batch.buffer(f"{_MAX_SEQ_TABLE}{suffix}")
    buffer.replace(
        merge(seq_df.select("seq"), buffer.read_if_written()).agg(
            F.max("seq").alias("seq")
        )
    )


def _compute_next_horizon(
    job: Job, batch: MicroBatch, name: str, prev_horizon: int | None
) -> int | None:
    """Return the next horizon in epoch microseconds, or None if every log has been fully read."""
    max_times = [
        df.agg(
            coalesce(F.max(unix_micros("record_ts")), lit(_MIN_EPOCH_MICROS))
        ).first()[0]
        for log, df in batch.inputs.items()
        if has_unread_files(
            job.spark, job.source, log, job.config.files_per_batch, job.checkpoint(name)
        )
    ]
    return (
        max(min(max_times), _MIN_EPOCH_MICROS if prev_horizon is None else prev_horizon)
        if max_times
        else None
    )


def _release_buffered_records(
    batch: MicroBatch, log: str, prev_horizon: int | None, horizon: int | None
) -> DataFrame:
    """Return a log's new and buffered records that precede ``horizon``, and buffer the rest."""
    new_df = batch.inputs[log]
    buffer = batch.buffer(f"held/{log}")
    event_time = unix_micros("record_ts")
    pending_df = merge(
        new_df,
        (
            None
            if prev_horizon is None
            else buffer.read().filter(event_time >= prev_horizon)
        ),
    )
    is_ready = lit(True) if horizon is None else event_time < horizon
    # Purge released records only periodically, so the buffer of a log that is far ahead isn't rewritten every batch.
    if horizon is None or batch.number % _CLEANUP_EVERY == 0:
        buffer.replace(pending_df.filter(~is_ready))
    else:
        buffer.append(new_df.filter(~is_ready))
    return batch.keep(pending_df.filter(is_ready))
