"""Windowed score totals per game, with late data handling. Null scores count as 0."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from rillwork.functions.times import HOUR, MINUTE, SECOND, shift, window_key
from rillwork.operators.clock import (
    PARTITION_COL,
    TumblingWindow,
    arrived_after_close,
    closing_points,
    with_closing_points,
    with_stream_time,
)
from rillwork.operators.records import KEY_COL, filter_not_null
from rillwork.operators.totals import Totals, first_of, sum_of
from rillwork.operators.windows import fetch_windows
from rillwork.session import materialize
from rillwork.sources.keyed_json import encode, decode_trusted_records
from rillwork.sources.logs import read_log
from rillwork.streaming import ordered
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.sequencing import each_ordered_batch

LOG_NAME = "game_scores"
SCORE_WINDOW = TumblingWindow(size=MINUTE, grace=20 * SECOND)
SEASON_START = datetime(2025, 3, 4, tzinfo=UTC)


def publish_minute_updates(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    windows: TumblingWindow = SCORE_WINDOW,
) -> DataFrame:
    """Publish a game's running total for the minute after every score that arrives before its window closes.

    Updates are written to ``updates``, keyed by ``game@startMillis``. ``minute-totals`` holds the current totals.
    """

    def process_batch(batch: MicroBatch) -> None:
        accepted = filter_not_null(
            ordered.drop_late_records(
                batch, batch.rows, windows, batch.buffer("clocks")
            ),
            "game_key",
        )
        store = batch.keyed_table(
            "minute-totals", ["window_start", "game_key", PARTITION_COL]
        )
        batch.table("updates").append(
            _encode_totals(ordered.running_totals(accepted, store, _minute_totals()))
        )

    job = Job(spark, source, config)
    each_ordered_batch(job, job.stream(LOG_NAME), "updates", process_batch)
    return _decode_totals(job.table("updates").read(), "seq")


def publish_final_minutes(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    windows: TumblingWindow = SCORE_WINDOW,
) -> DataFrame:
    """Publish one total per game and minute, keyed by ``game@startMillis``, once that window has closed.

    ``final-totals`` serves consumers that must not act on a partial total. A window closes when any record in its
    log partition is past the window's end plus the grace period. Later scores for that window are dropped.
    """

    def process_batch(batch: MicroBatch) -> None:
        stream_times = batch.buffer("clocks")
        open_windows = batch.buffer("open-minutes")
        accepted = filter_not_null(
            ordered.drop_late_records(batch, batch.rows, windows, stream_times),
            "game_key",
        )
        closed_windows = ordered.emit_closed_windows(
            accepted, windows, "game_key", _minute_totals(), open_windows, stream_times
        )
        batch.table("final-totals").append(_encode_totals(closed_windows))

    job = Job(spark, source, config)
    each_ordered_batch(job, job.stream(LOG_NAME), "final-totals", process_batch)
    return _decode_totals(job.table("final-totals").read(), PARTITION_COL)


def keep_season_totals(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    start: datetime = SEASON_START,
) -> DataFrame:
    """Maintain each game's totals in an unbounded window beginning at ``start``.

    No grace period applies: every in-season score counts toward ``season-totals``, however late it arrives.
    """
    job = Job(spark, source, config)
    season_scores = filter_not_null(job.stream(LOG_NAME), "game_key").filter(
        col("record_ts") >= start
    )
    totals = season_scores.groupBy("game_key").agg(
        lit(start).alias("window_start"),
        count("*").alias("record_count"),
        F.sum(_score_or_zero()).alias("total_score"),
        F.max("record_ts").alias("last_ts"),
    )
    return job.upsert(totals, "season-totals", ["game_key"])


def fetch_last_active_hour(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    span: timedelta = HOUR,
) -> DataFrame:
    """Store each game's minute totals, including late scores, and return those within ``span`` of its latest window.

    This summarizes a game's most recent match. ``minute-totals`` remains available for other key and range queries
    through ``fetch_windows``. Minutes without scores have no row.
    """
    job = Job(spark, source, config)
    by_minute = SCORE_WINDOW.assign(
        filter_not_null(job.read(LOG_NAME), "game_key")
    ).groupBy("game_key", "window_start")
    totals = by_minute.agg(
        SCORE_WINDOW.end().alias("window_end"),
        F.sum(_score_or_zero()).alias("total_score"),
    )
    stored = job.publish(
        totals.sortWithinPartitions("game_key", "window_start"), "minute-totals"
    )
    last_start = F.max("window_start")
    requests = stored.groupBy("game_key").agg(
        shift(last_start, -span).alias("from_ts"), last_start.alias("to_ts")
    )
    return fetch_windows(stored, "game_key", requests)


def classify_arrivals(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    windows: TumblingWindow = SCORE_WINDOW,
) -> DataFrame:
    """Write each score's arrival status to ``arrivals``, and copy scores dropped as late to ``late-scores``.

    Scores are classified as ``in_order``, ``out_of_order``, ``in_grace`` or ``dropped`` by their partition's stream
    time. The minute totals use the same rule, so this explains any total that is lower than the sum in the log.
    """
    job = Job(spark, source, config)
    scores = job.read(LOG_NAME)
    classified = (
        windows.assign(with_stream_time(scores))
        .withColumn("verdict", windows.arrival())
        .drop("clock")
    )
    arrivals = job.publish(classified, "arrivals")
    job.publish(
        arrivals.filter(col("verdict") == "dropped").select(*scores.columns),
        "late-scores",
    )
    return arrivals.select("seq", "game_key", "window_start", "stream_time", "verdict")


def compare_grace_periods(
    spark: SparkSession,
    source: str,
    *,
    grace_seconds: Sequence[int] = (0, 10, 15, 20, 30, 60, 120),
) -> DataFrame:
    """Count the scores that each candidate grace period would drop, to help choose one.

    Returns one row per grace period, with counts of keyed scores, dropped scores, and per-game minute windows that
    would lose at least one score.
    """
    scores = read_log(spark, source, LOG_NAME)
    grace_periods = {f"grace_{seconds}": seconds * SECOND for seconds in grace_seconds}
    window_cutoffs = materialize(closing_points(scores, MINUTE, grace_periods))
    windowed_scores = with_closing_points(
        filter_not_null(scores, "game_key"), MINUTE, window_cutoffs
    )
    window_counts = windowed_scores.groupBy("game_key", "window_start").agg(
        count("*").alias("records"),
        *[count_if(arrived_after_close(name)).alias(name) for name in grace_periods],
    )
    grace_stats = [
        struct(
            lit(grace // SECOND).alias("grace_seconds"),
            zeroifnull(F.sum("records")).alias("record_count"),
            zeroifnull(F.sum(name)).alias("dropped_count"),
            count_if(col(name) > 0).alias("affected_windows"),
        )
        for name, grace in grace_periods.items()
    ]
    return window_counts.agg(array(*grace_stats).alias("outcomes")).select(
        inline("outcomes")
    )


def _score_or_zero() -> Column:
    return zeroifnull("score").cast("bigint")


def _minute_totals() -> Totals:
    return {
        "first_record": first_of(struct("game_name")),
        "total_score": sum_of(_score_or_zero()),
    }


def _encode_totals(totals: DataFrame) -> DataFrame:
    value = struct("first_record.game_name", col("total_score").alias("score"))
    return encode(totals, value, window_key("game_key", "window_start"))


def _decode_totals(records: DataFrame, metadata_col: str) -> DataFrame:
    decoded = decode_trusted_records(records, "game_name string, score bigint")
    return decoded.select(
        metadata_col,
        col(KEY_COL).alias("window_key"),
        "game_name",
        col("score").alias("total_score"),
    )
