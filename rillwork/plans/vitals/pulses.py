"""Heartbeat event times and per-minute beat counts for each patient."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, window

from rillwork.functions.times import (
    MINUTE,
    SECOND,
    to_interval_string,
    parse_instant,
    shift,
    window_start,
)
from rillwork.operators.clock import (
    PARTITION_COL,
    TumblingWindow,
    partition_clocks,
    time_in_domain,
    with_event_time,
)
from rillwork.operators.records import with_column_no_pushdown, filter_not_null
from rillwork.operators.totals import Totals, count_rows, max_of, sum_of, total_by
from rillwork.operators.windows import sessions, with_watermark
from rillwork.sources.logs import read_log
from rillwork.streaming.job import Job, JobConfig

LOG = "pulse_events"
PULSE_WINDOWS = TumblingWindow(size=MINUTE, grace=15 * SECOND)
HIGH_PULSE_THRESHOLD = 100


def beat_totals() -> Totals:
    """Return the per-window aggregates: beat count and latest beat timestamp."""
    return {"beat_count": count_rows(), "last_beat_ts": max_of("event_ts")}


def with_device_time(df: DataFrame) -> DataFrame:
    """Parse ``event_time`` into ``event_ts``, keeping only records with a patient ID and a valid timestamp."""
    parsed_df = with_column_no_pushdown(
        filter_not_null(df, "patient_id"), "event_ts", parse_instant("event_time")
    )
    return filter_not_null(parsed_df, "event_ts")


def count_beats_per_window(
    pulses_df: DataFrame, windows: TumblingWindow = PULSE_WINDOWS
) -> DataFrame:
    """Compute :func:`beat_totals` per patient and window over the full history, including late beats."""
    windowed_df = windows.assign(with_device_time(pulses_df), "event_ts")
    return total_by(windowed_df, ["patient_id", "window_start"], beat_totals())


def pulse_event_times(
    spark: SparkSession, source: str, *, time_field: str = "event_time"
) -> DataFrame:
    """Return each beat's event time, and whether it came from the payload or from its partition's stream time.

    A missing timestamp falls back to the maximum timestamp previously seen in the same partition. A malformed
    timestamp has no fallback: it yields a null ``event_ts`` and the source ``malformed``.
    """
    timestamped_df = with_event_time(read_log(spark, source, LOG), time_field)
    return timestamped_df.select("seq", "patient_id", "event_ts", "time_source")


def closed_pulse_counts(
    spark: SparkSession, source: str, *, windows: TumblingWindow = PULSE_WINDOWS
) -> DataFrame:
    """Recompute the counts that the live monitor reported: closed windows only, excluding late beats.

    Use it to audit why an alert was or wasn't raised. Like the monitor, it counts per log partition and falls back
    to the partition's stream time for beats without a timestamp.
    """
    pulses_df = read_log(spark, source, LOG)
    on_time_df = windows.accept(
        filter_not_null(
            with_event_time(pulses_df, "event_time"), "patient_id", "event_ts"
        ),
        "event_ts",
    )
    counts_df = total_by(
        on_time_df, [PARTITION_COL, "patient_id", "window_start"], beat_totals()
    )
    closed_df = windows.mark_closed(
        counts_df, partition_clocks(pulses_df, parse_instant("event_time"))
    ).filter("closed")
    return closed_df.select(
        PARTITION_COL,
        "patient_id",
        "window_start",
        windows.end().alias("window_end"),
        "beat_count",
        "last_beat_ts",
    )


def maintain_live_pulse_counts(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    windows: TumblingWindow = PULSE_WINDOWS
) -> DataFrame:
    """Maintain a dashboard table of beats per patient and minute, including open windows.

    A window's state is evicted once the watermark passes its grace period, and later beats for it are dropped.
    """
    job = Job(spark, source, config)
    beats_df = with_device_time(job.stream(LOG))
    return job.upsert(
        _count_streaming_beats(beats_df, "event_ts", windows),
        "pulse-counts",
        ["patient_id", "window_start"],
    )


def maintain_processing_time_counts(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    size: timedelta = MINUTE
) -> DataFrame:
    """Count each patient's records in processing-time windows.

    This measures job load rather than heart rate, since a backlog falls into a single window. The batch timestamp
    is checkpointed, so a retried batch is counted in the same window.
    """
    job = Job(spark, source, config)
    timestamped_df = filter_not_null(job.stream(LOG), "patient_id").withColumn(
        "taken_ts", time_in_domain("processing")
    )
    counts_df = _count_streaming_beats(timestamped_df, "taken_ts", TumblingWindow(size))
    return job.upsert(counts_df, "processing-counts", ["patient_id", "window_start"])


def compare_time_domains(
    spark: SparkSession,
    source: str,
    *,
    domains: Sequence[str] = ("event", "ingestion"),
    size: timedelta = MINUTE
) -> DataFrame:
    """Count beats per window across all patients for each of the time ``domains``, in a single pass.

    Event time is when the beat occurred, and ingestion time is when the broker received it. Diverging counts
    indicate device backlogs or clock skew.
    """
    window_starts = [
        window_start(time_in_domain(domain), size).alias(domain) for domain in domains
    ]
    unpivoted_df = (
        read_log(spark, source, LOG)
        .select(*window_starts)
        .unpivot([], list(domains), "time_domain", "window_start")
    )
    counts_df = unpivoted_df.groupBy("time_domain", "window_start").agg(
        count("window_start").alias("beat_count")
    )
    return counts_df.filter(col("beat_count") > 0)


def high_pulse_episodes(
    spark: SparkSession, source: str, *, high_pulse: int = HIGH_PULSE_THRESHOLD
) -> DataFrame:
    """Return one row per run of consecutive minutes in which a patient had at least ``high_pulse`` beats per minute.

    Staff see one entry with the episode's duration and peak instead of one per minute. Late beats are included.
    """
    high_pulse_df = count_beats_per_window(read_log(spark, source, LOG)).filter(
        col("beat_count") >= high_pulse
    )
    aggregates = {
        "episode_end": max_of(PULSE_WINDOWS.end()),
        "minute_count": count_rows(),
        "beat_count": sum_of("beat_count"),
        "peak_rate": max_of("beat_count"),
    }
    episodes_df = sessions(
        high_pulse_df,
        ["patient_id"],
        "window_start",
        aggregates,
        gap=PULSE_WINDOWS.size,
    )
    return episodes_df.select(
        "patient_id", col("session_start").alias("episode_start"), *aggregates
    )


def _count_streaming_beats(
    beats_df: DataFrame, time_col: str, windows: TumblingWindow
) -> DataFrame:
    beats_df, time_offset = with_watermark(
        beats_df, time_col, windows.grace, windows.size
    )
    return (
        beats_df.groupBy(
            "patient_id", window(time_col, to_interval_string(windows.size))
        )
        .agg(count("*").alias("beat_count"))
        .select(
            "patient_id",
            shift("window.start", -time_offset).alias("window_start"),
            "beat_count",
        )
    )
