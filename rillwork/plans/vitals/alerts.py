"""Alerts for patients who have a high pulse and a fever at about the same time."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from rillwork.functions.times import MINUTE, SECOND, utc_date
from rillwork.operators.clock import (
    PARTITION_COL,
    TumblingWindow,
    lags_clock,
    resolve_event_time,
    with_payload_time,
)
from rillwork.operators.errors import OnError, handle_bad_records
from rillwork.operators.intervals import JoinRange, interval_join
from rillwork.operators.records import KEY_COL, first_match, merge, filter_not_null
from rillwork.plans.vitals import pulses, temperatures
from rillwork.sources.keyed_json import encode, decode_trusted_records
from rillwork.sources.tables import Layout, Table
from rillwork.streaming import ordered
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.joins import join_with_history
from rillwork.streaming.sequencing import each_ordered_batch
from rillwork.streaming.topics import Sink

_ALERT_SCHEMA = "heart_rate int, body_temp struct<timestamp:timestamp,temperature:double,unit:string>"


@dataclass(frozen=True)
class AlertRule:
    """Thresholds and time windows that trigger an alert.

    Attributes:
        high_pulse: the minimum number of beats per window that counts as a high pulse.
        fever: the temperature threshold that a reading must exceed, regardless of its unit.
        windows: the tumbling windows in which beats are counted.
        within: the join interval for temperature readings, relative to a window's last beat.
    """

    high_pulse: int = pulses.HIGH_PULSE_THRESHOLD
    fever: float = 100.4
    windows: TumblingWindow = pulses.PULSE_WINDOWS
    within: JoinRange = JoinRange(before=MINUTE, after=MINUTE, grace=10 * SECOND)

    def high_counts(self, counts: DataFrame) -> DataFrame:
        """Return the windows with at least ``high_pulse`` beats, with the count as ``heart_rate``."""
        high_pulse_windows = counts.filter(col("beat_count") >= self.high_pulse)
        return high_pulse_windows.withColumn(
            "heart_rate", col("beat_count").cast("int")
        ).drop("beat_count")

    def fevers(self, readings: DataFrame) -> DataFrame:
        """Return the timestamped readings above the fever threshold."""
        return readings.filter(col("temperature") > self.fever).select(
            "patient_id",
            col("seq").alias("temp_seq"),
            col("event_ts").alias("temp_ts"),
            "temperature",
            "unit",
        )

    def pair(self, high_counts: DataFrame, fevers: DataFrame) -> DataFrame:
        """Interval-join high pulse counts with fever readings by patient, returning one alert per match."""
        return interval_join(
            high_counts, fevers, "patient_id", "last_beat_ts", "temp_ts", self.within
        )


def monitor_patients(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    rule: AlertRule = AlertRule(),
    sink: Sink = Sink(),
    on_error: OnError = OnError.SKIP,
) -> DataFrame:
    """Append one alert for each pair of a closed high-pulse window and a fever reading within the join interval.

    Counts for closed windows are written to ``pulse-counts``. Records without a patient ID or a valid event time go to
    ``quarantine``. Any amount of lag between the two streams or their partitions is tolerated: high counts and fevers
    are rare, so they are retained in state indefinitely.
    """
    reading_lifetime = rule.within.mirrored().lifetime

    def prepare_records(batch: MicroBatch, log: str, clocks: Table) -> DataFrame:
        records = batch.inputs[log]
        summary = batch.summaries[log]
        incomplete = _find_incomplete_records(
            records, summary.partitions, clocks.read_if_written()
        )
        handle_bad_records(
            incomplete,
            col("fault"),
            batch.table(f"quarantine/{log}").append,
            on_error,
            records.columns,
        )
        timestamped = resolve_event_time(
            ordered.advance_clocks(records, clocks, "payload_ts", summary)
        )
        return filter_not_null(timestamped, "event_ts", "patient_id")

    def process_batch(batch: MicroBatch) -> None:
        pulse_clocks = batch.buffer("pulse-clocks")
        reading_clocks = batch.buffer("reading-clocks")
        beats = rule.windows.accept(
            prepare_records(batch, pulses.LOG, pulse_clocks), "event_ts"
        )
        readings = prepare_records(batch, temperatures.LOG, reading_clocks)
        readings = readings.filter(~lags_clock("event_ts", reading_lifetime))

        counts = ordered.emit_closed_windows(
            beats,
            rule.windows,
            "patient_id",
            pulses.beat_totals(),
            batch.buffer("open-counts"),
            pulse_clocks,
        )
        batch.table("pulse-counts").append(counts)

        stores = (
            batch.store("high-counts", ["last_beat_ts", "patient_id", PARTITION_COL]),
            batch.store("fevers", ["temp_ts", "patient_id", "temp_seq"]),
        )
        fevers = batch.materialize(rule.fevers(readings))
        alerts = join_with_history(
            rule.high_counts(counts), fevers, "patient_id", stores, rule.within
        )
        sink.append(batch, "alerts", _encode_alerts(alerts))

    job = Job(spark, source, config, on_error)
    inputs = {
        log: with_payload_time(job.stream(log), "event_time")
        for log in (pulses.LOG, temperatures.LOG)
    }
    each_ordered_batch(job, inputs, "alerts", process_batch, summarize_by="payload_ts")
    return _decode_alerts(job.table("alerts").read())


def backfill_alerts(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    rule: AlertRule = AlertRule(),
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Recompute alerts from the full history, including records that arrived too late for the streaming job.

    The ``alerts-by-day`` table is partitioned by UTC date. Partitions from ``first_day`` to ``last_day`` are
    overwritten atomically, including those that no longer have any alerts. Other partitions are left untouched.
    """
    job = Job(spark, source, config)
    high_counts = rule.high_counts(
        pulses.count_beats_per_window(job.read(pulses.LOG), rule.windows)
    )
    fevers = rule.fevers(pulses.with_device_time(job.read(temperatures.LOG)))
    alerts = rule.pair(high_counts, fevers).withColumn(
        "alert_date", utc_date("window_start")
    )

    table = job.table("alerts-by-day", Layout(partition_by=("alert_date",)))
    rebalanced = alerts.hint("rebalance", "alert_date")
    if (first_day, last_day) == (date.min, date.max):
        table.replace(rebalanced)
    else:
        table.replace_where(
            f"alert_date BETWEEN DATE '{first_day}' AND DATE '{last_day}'", rebalanced
        )
    return table.read().select(
        "patient_id", "window_start", "heart_rate", "temp_seq", "temp_ts", "temperature"
    )


def _find_incomplete_records(
    records: DataFrame, partitions: DataFrame, clocks: DataFrame | None
) -> DataFrame:
    """Return records missing a patient ID or payload timestamp, with the rejection reason, if any, in ``fault``.

    A record can fall back to its partition's stream time once that partition has seen a timestamp. ``partitions``,
    from the batch summary, gives the offset of each partition's first timestamped record.
    """
    offsets = filter_not_null(partitions, "first_timed").select(
        PARTITION_COL, col("first_timed").alias("seq")
    )
    if clocks is not None:
        offsets = merge(
            offsets,
            filter_not_null(clocks, "stream_time").select(
                PARTITION_COL, lit(-(2**63)).alias("seq")
            ),
        )
    clock_start_offsets = offsets.groupBy(PARTITION_COL).agg(
        F.min("seq").alias("first_timed")
    )
    has_stream_time = coalesce(col("seq") >= col("first_timed"), lit(False))
    error_conditions = {
        "malformed_time": col("malformed_time").isNotNull(),
        "missing_event_ts": ~has_stream_time,
        "missing_patient_id": col("patient_id").isNull(),
    }
    incomplete = records.filter(col("payload_ts").isNull() | col("patient_id").isNull())
    return incomplete.join(clock_start_offsets, PARTITION_COL, "left").withColumn(
        "fault", first_match(error_conditions)
    )


def _encode_alerts(alerts: DataFrame) -> DataFrame:
    reading = struct(col("temp_ts").alias("timestamp"), "temperature", "unit")
    value = struct("heart_rate", reading.alias("body_temp"))
    return encode(alerts, value, "patient_id", keep=["window_start", "temp_seq"])


def _decode_alerts(records: DataFrame) -> DataFrame:
    return decode_trusted_records(records, _ALERT_SCHEMA).select(
        PARTITION_COL,
        col(KEY_COL).alias("patient_id"),
        "window_start",
        "heart_rate",
        "temp_seq",
        col("body_temp.timestamp").alias("temp_ts"),
        "body_temp.temperature",
        "body_temp.unit",
    )
