"""Game activity and score metrics: windowed aggregates, sessions and approximate statistics over completed plays."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    session_window,
    window,
    zeroifnull,
)

from rillwork.functions.times import MINUTE, to_interval_string, shift, utc_date
from rillwork.operators.records import filter_not_null
from rillwork.operators.sketches import approx_distinct
from rillwork.operators.totals import Totals, count_rows, sum_of, total_by
from rillwork.operators.windows import sliding_totals, with_watermark
from rillwork.session import materialize
from rillwork.sources.logs import read_log
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.windows import emit_closed_sliding_windows, update_sessions

LOG_NAME = "score_events"
SESSION_GAP = 5 * MINUTE


def keep_hopping_totals(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    size: timedelta = 5 * MINUTE,
    advance: timedelta = MINUTE,
    grace: timedelta = timedelta(0),
) -> DataFrame:
    """Maintain each game's play count, total score and best score in hopping windows.

    Once event time is ``grace`` past a window's end, its state is evicted and late scores for it are dropped.
    """
    job = Job(spark, source, config)
    scores, ts_offset = with_watermark(
        filter_not_null(job.stream(LOG_NAME), "product_id"), "record_ts", grace, advance
    )
    totals = scores.groupBy(
        "product_id",
        window("record_ts", to_interval_string(size), to_interval_string(advance)),
    ).agg(
        count("*").alias("play_count"),
        F.sum("score").alias("total_score"),
        F.max("score").alias("best_score"),
    )
    bounds = [
        shift(f"window.{bound}", -ts_offset).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    flattened = totals.select(
        "product_id", *bounds, "play_count", "total_score", "best_score"
    )
    return job.upsert(flattened, "hopping-totals", ["product_id", "window_start"])


def keep_player_sessions(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Maintain each player's sessions, which end after more than ``gap`` of inactivity.

    The ``sessions`` table includes open sessions. Late scores are always accepted, and a score that bridges two
    sessions merges them.
    """
    keys = ["session_start", "player_id"]
    totals = _play_totals()

    def process_batch(batch: MicroBatch) -> None:
        update_sessions(
            batch,
            batch.rows,
            batch.keyed_table("sessions", keys),
            "record_ts",
            totals,
            gap,
        )

    job = Job(spark, source, config)
    job.each_batch(
        filter_not_null(job.stream(LOG_NAME), "player_id").select(
            "player_id", "record_ts", "score"
        ),
        "sessions",
        process_batch,
    )
    return (
        job.keyed_table("sessions", keys)
        .read()
        .select("player_id", "session_start", "session_end", *totals)
    )


def publish_closed_sessions(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    gap: timedelta = SESSION_GAP,
    grace: timedelta = MINUTE,
) -> DataFrame:
    """Append each player session once, when it closes, for consumers that can't handle retractions.

    A session closes when the watermark, which lags the maximum event time by ``grace``, is ``gap`` past the
    session's last score. Its state is then evicted, so late scores no longer update it.
    """
    job = Job(spark, source, config)
    scores, ts_offset = with_watermark(
        filter_not_null(job.stream(LOG_NAME), "player_id"), "record_ts", grace
    )
    closed_sessions = scores.groupBy(
        "player_id", session_window("record_ts", to_interval_string(gap))
    ).agg(
        F.min(shift("record_ts", -ts_offset)).alias("session_start"),
        F.max(shift("record_ts", -ts_offset)).alias("session_end"),
        count("*").alias("play_count"),
        F.sum(zeroifnull("score")).alias("total_score"),
    )
    return job.publish(closed_sessions.drop("session_window"), "closed-sessions")


def moving_average_scores(
    spark: SparkSession, source: str, *, size: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return each game's play count and mean score in a sliding window starting at each score's timestamp.

    Both bounds are inclusive. Sliding windows capture bursts of high scores that fixed window boundaries would split.
    """
    scores = filter_not_null(read_log(spark, source, LOG_NAME), "product_id", "score")
    totals_by_ts = materialize(
        total_by(scores, ["product_id", "record_ts"], _play_totals())
    )
    return _window_averages(
        sliding_totals(totals_by_ts, ["product_id"], "record_ts", _play_totals(), size),
        size,
    )


def publish_moving_averages(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    size: timedelta = 5 * MINUTE,
    grace: timedelta = timedelta(0),
) -> DataFrame:
    """Append each :func:`moving_average_scores` window once, when event time is more than ``grace`` past its end.

    Scores more than ``grace`` behind the maximum event time of earlier batches are excluded from all windows and
    written to ``late``.
    """

    def process_batch(batch: MicroBatch) -> None:
        closed_windows = emit_closed_sliding_windows(
            batch, ["product_id"], "record_ts", _play_totals(), size, grace
        )
        batch.table("moving-averages").append(_window_averages(closed_windows, size))

    job = Job(spark, source, config)
    job.each_batch(
        filter_not_null(job.stream(LOG_NAME), "product_id", "score"),
        "moving-averages",
        process_batch,
    )
    return job.table("moving-averages").read()


def maintain_active_player_estimates(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Maintain the play count and approximate distinct player count per game and UTC day.

    An exact count would need every player ID in state. The estimate in ``active-players`` is usually within two
    percent, and its state has a fixed size per game and day. Late scores are always counted.
    """
    job = Job(spark, source, config)
    plays = filter_not_null(job.stream(LOG_NAME), "player_id", "product_id")
    estimates = plays.groupBy(
        "product_id", utc_date("record_ts").alias("score_date")
    ).agg(
        count("*").alias("play_count"),
        approx_distinct("player_id").alias("approx_players"),
    )
    return job.upsert(estimates, "active-players", ["product_id", "score_date"])


def score_percentiles(
    spark: SparkSession,
    source: str,
    *,
    percents: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each game's approximate score percentiles, computed in one pass without sorting.

    Each value is an observed score within ``rank_error`` of the target rank. Use them to estimate the standing of
    a score that isn't on the leaderboard.
    """
    scores = filter_not_null(read_log(spark, source, LOG_NAME), "product_id", "score")
    percentiles = percentile_approx(
        "score", [percent / 100 for percent in percents], int(1 / rank_error)
    )
    percentile_cols = [
        percentiles[index].alias(f"p{percent}")
        for index, percent in enumerate(percents)
    ]
    return scores.groupBy("product_id").agg(
        count("*").alias("score_count"), *percentile_cols
    )


def _play_totals() -> Totals:
    return {"play_count": count_rows(), "total_score": sum_of(zeroifnull("score"))}


def _window_averages(windows: DataFrame, size: timedelta) -> DataFrame:
    return windows.select(
        "product_id",
        col("record_ts").alias("window_start"),
        shift("record_ts", size).alias("window_end"),
        "play_count",
        (col("total_score") / col("play_count")).alias("avg_score"),
    )
