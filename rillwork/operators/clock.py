"""Stream time: a per-partition clock equal to the maximum timestamp seen so far in that log partition.

Spark's watermark is global and advances between micro-batches, so what it drops depends on batch boundaries.
Stream time advances per record, so a backfill and a live job agree on which records were late.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    desc,
    inline,
    lit,
    struct,
    when,
)

from rillwork.functions import ColumnOrName, as_column
from rillwork.functions.times import parse_instant, shift, window_start
from rillwork.operators import validate_choice
from rillwork.operators.records import first_match
from rillwork.operators.totals import count_rows, max_of, min_of, running, total_by

PARTITION_COL = "log_partition"


def time_in_domain(domain: str, field: str = "event_time") -> Column:
    """Return a record's ``event`` (device), ``ingestion`` (broker) or ``processing`` (this job) timestamp."""
    timestamps = {
        "event": parse_instant(field),
        "ingestion": col("record_ts"),
        "processing": current_timestamp(),
    }
    validate_choice("a time domain", domain, timestamps)
    return timestamps[domain]


def with_stream_time(
    records: DataFrame,
    time_col: str = "record_ts",
    start: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add the partition's stream time before (``clock``) and after (``stream_time``) each record.

    Records with a null ``time_col`` don't advance stream time. ``start`` is the :func:`partition_clocks` of all
    earlier records. Pass ``row_count``, if known, to avoid counting the records.
    """
    aggregates = {"stream_time": max_of(time_col)}
    before = {"clock": "stream_time"}
    return running(
        records,
        [PARTITION_COL],
        ["seq"],
        aggregates,
        before=before,
        start=start,
        row_count=row_count,
    )


def partition_clocks(
    records: DataFrame, time_col: ColumnOrName = "record_ts"
) -> DataFrame:
    """Return the final ``stream_time`` of each log partition."""
    return records.groupBy(PARTITION_COL).agg(F.max(time_col).alias("stream_time"))


@dataclass(frozen=True)
class LogSummary:
    """Summary statistics shared by steps that process the same records.

    Attributes:
        row_count: the number of records.
        partitions: one row per log partition, with its maximum ``seq``, its final ``stream_time``,
            and ``first_timed``, the minimum ``seq`` among records with a non-null timestamp.
    """

    row_count: int
    partitions: DataFrame


def summarize_log(records: DataFrame, time_col: str) -> LogSummary:
    """Summarize the records in one pass. The result is held in memory, as it has only one row per log partition."""
    aggregates = {
        "row_count": count_rows(),
        "seq": max_of("seq"),
        "stream_time": max_of(time_col),
        "first_timed": min_of(when(col(time_col).isNotNull(), col("seq"))),
    }
    stats = total_by(records, [PARTITION_COL], aggregates).toArrow()
    partitions = records.sparkSession.createDataFrame(
        stats.drop_columns("row_count")
    ).coalesce(1)
    return LogSummary(sum(stats["row_count"].to_pylist()), partitions)


def lags_clock(time_col: ColumnOrName, max_lag: timedelta) -> Column:
    """Return whether a record from :func:`with_stream_time` arrived more than ``max_lag`` behind stream time."""
    return coalesce(col("clock") > shift(time_col, max_lag), lit(False))


def with_payload_time(records: DataFrame, field: str) -> DataFrame:
    """Replace the ISO-8601 string ``field`` with ``payload_ts``, keeping unparseable values in ``malformed_time``."""
    parsed = records.withColumn("payload_ts", parse_instant(field))
    return parsed.withColumn(
        "malformed_time", when(col("payload_ts").isNull(), col(field))
    ).drop(field)


def resolve_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_ts`` and its ``time_source`` to records that have the payload time and ``clock`` columns.

    A missing timestamp falls back to the partition's stream time. A malformed one leaves ``event_ts`` null.
    """
    is_malformed = col("malformed_time").isNotNull()
    sources = {
        "payload": col("payload_ts").isNotNull(),
        "malformed": is_malformed,
        "stream_time": col("clock").isNotNull(),
    }
    event_ts = when(~is_malformed, coalesce("payload_ts", "clock"))
    return records.withColumns(
        {"event_ts": event_ts, "time_source": first_match(sources, "none")}
    )


def with_event_time(records: DataFrame, field: str) -> DataFrame:
    """Add stream time and event time to materialized records, based on the timestamp string in ``field``."""
    return resolve_event_time(
        with_stream_time(with_payload_time(records, field), "payload_ts")
    )


@dataclass(frozen=True)
class TumblingWindow:
    """Epoch-aligned windows of a fixed ``size``, each open until stream time reaches its end plus ``grace``."""

    size: timedelta
    grace: timedelta = timedelta(0)

    def __post_init__(self):
        if self.size <= timedelta(0) or self.grace < timedelta(0):
            raise ValueError(
                f"a window needs a positive size and a grace that isn't negative: {self}"
            )

    def assign(
        self, records: DataFrame, time_col: ColumnOrName = "record_ts"
    ) -> DataFrame:
        """Assign each record to a window by adding ``window_start``."""
        return records.withColumn("window_start", window_start(time_col, self.size))

    def end(self) -> Column:
        """Return the exclusive end of the window."""
        return shift("window_start", self.size)

    def is_closed_at(self, stream_time: ColumnOrName) -> Column:
        """Return whether the window is closed at ``stream_time``. It is treated as open if ``stream_time`` is null."""
        return coalesce(
            as_column(stream_time) >= shift("window_start", self.size + self.grace),
            lit(False),
        )

    def accept(
        self, records: DataFrame, time_col: ColumnOrName = "record_ts"
    ) -> DataFrame:
        """Add ``window_start`` to records from :func:`with_stream_time`, dropping those whose window had already closed."""
        return self.assign(records, time_col).filter(~self.is_closed_at("clock"))

    def mark_closed(self, windows: DataFrame, stream_times: DataFrame) -> DataFrame:
        """Add a ``closed`` flag to per-partition window results, using the output of :func:`partition_clocks`."""
        joined = windows.join(stream_times, PARTITION_COL)
        return joined.withColumn("closed", self.is_closed_at("stream_time")).drop(
            "stream_time"
        )

    def arrival(self, time_col: ColumnOrName = "record_ts") -> Column:
        """Classify a record's arrival as ``in_order``, ``out_of_order``, ``in_grace`` or ``dropped``."""
        conditions = {
            "dropped": self.is_closed_at("stream_time"),
            "in_grace": col("stream_time") >= self.end(),
            "out_of_order": col("stream_time") > as_column(time_col),
        }
        return first_match(conditions, "in_order")


def closing_points(
    records: DataFrame, size: timedelta, grace_periods: Mapping[str, timedelta]
) -> DataFrame:
    """Find the log position at which each tumbling window of ``record_ts`` closes, for each named grace period.

    The result has a row for each partition and ``window_start`` that has records. Each grace period's column holds
    the ``seq`` of the first record timestamped at least that long after the window's end, or null if it is still open.

    These positions identify late records as accurately as :func:`with_stream_time`, without sorting the log.
    Each task pre-aggregates its records to one row per window, so the shuffle size depends only on
    the time range covered.
    """

    def build_marker(grace_name: str | None, lag: timedelta) -> Column:
        start = window_start(shift("record_ts", -lag), size)
        return struct(
            lit(grace_name).cast("string").alias("_grace"), start.alias("window_start")
        )

    # Each record emits a marker for its own window and, per grace period, one for the latest window it closes.
    markers = [
        build_marker(None, timedelta(0)),
        *[build_marker(name, size + grace) for name, grace in grace_periods.items()],
    ]
    exploded = records.select(PARTITION_COL, "seq", inline(array(*markers)))
    min_seqs = [
        F.min(when(col("_grace") == name, col("seq"))).alias(name)
        for name in grace_periods
    ]
    newest_first = Window.partitionBy(PARTITION_COL).orderBy(desc("window_start"))
    current_and_later = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    positions = exploded.groupBy(PARTITION_COL, "window_start").agg(*min_seqs)
    return positions.withColumns(
        {name: F.min(name).over(current_and_later) for name in grace_periods}
    )


def with_closing_points(
    records: DataFrame, size: timedelta, positions: DataFrame
) -> DataFrame:
    """Add each record's ``window_start`` and join that window's :func:`closing_points`, which should be materialized."""
    return (
        TumblingWindow(size)
        .assign(records)
        .join(positions, [PARTITION_COL, "window_start"])
    )


def arrived_after_close(closing_seq_col: str) -> Column:
    """Return whether a record from :func:`with_closing_points` arrived after its window closed."""
    return coalesce(col("seq") > col(closing_seq_col), lit(False))
