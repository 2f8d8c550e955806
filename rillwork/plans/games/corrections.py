"""Per-minute totals that are published immediately and later corrected with late-arriving scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from rillwork.operators.clock import TumblingWindow
from rillwork.operators.records import filter_not_null
from rillwork.operators.tables import latest_by_key
from rillwork.operators.totals import sum_of
from rillwork.plans.games.minutes import LOG_NAME, SCORE_WINDOW
from rillwork.session import materialized
from rillwork.sources.tables import KeyedTable
from rillwork.streaming import ordered
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.sequencing import each_ordered_batch

TOTALS = "minute-totals"
LATE = "late-scores"
CORRECTIONS = "corrections"

_WINDOW_KEYS = ["window_start", "game_key"]
_COLUMNS = ["game_key", "window_start", "live_score", "late_count", "total_score"]


def maintain_live_totals(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    windows: TumblingWindow = SCORE_WINDOW
) -> DataFrame:
    """Keep each game's points per minute in ``minute-totals``, and set the scores that come too late aside.

    They go whole to ``late-scores``, from where :func:`repair_totals` adds them.
    """
    score_sum = sum_of(zeroifnull("score").cast("bigint"))
    totals = {
        "live_score": score_sum,
        "late_count": sum_of(lit(0).cast("bigint")),
        "total_score": score_sum,
    }

    def process_batch(batch: MicroBatch) -> None:
        flagged = ordered.with_lateness(
            batch, batch.rows, windows, batch.buffer("clocks")
        )
        batch.table(LATE).append(flagged.filter("is_late").drop("is_late"))
        ordered.add_totals(
            filter_not_null(flagged.filter("NOT is_late"), "game_key"),
            batch.keyed_table(TOTALS, _WINDOW_KEYS),
            totals,
        )

    job = Job(spark, source, config)
    each_ordered_batch(job, job.stream(LOG_NAME), TOTALS, process_batch)
    return job.keyed_table(TOTALS, _WINDOW_KEYS).read().select(_COLUMNS)


def repair_totals(spark: SparkSession, source: str, config: JobConfig) -> DataFrame:
    """Add the late scores recorded by :func:`maintain_live_totals` to its totals. That job must be stopped first.

    Only that job's outputs are read. Each window with new late scores gets one row in ``corrections``, with its old
    and new total, and is then updated. The repair is idempotent because each window tracks how many late scores it
    already includes.
    """
    job = Job(spark, source, config)
    totals = job.keyed_table(TOTALS, _WINDOW_KEYS)
    corrections = job.table(CORRECTIONS)
    if corrections.exists():
        # An interrupted repair may have published corrections without applying them to the totals.
        published = latest_by_key(corrections.read(), _WINDOW_KEYS, ["late_count"])
        with materialized(
            _find_stale_windows(
                totals, published.select(*_WINDOW_KEYS, "late_count", "late_score")
            )
        ) as unapplied:
            if not unapplied.isEmpty():
                totals.upsert(unapplied.select(_COLUMNS))

    late_by_window = filter_not_null(job.table(LATE).read(), "game_key").groupBy(
        _WINDOW_KEYS
    )
    late_totals = late_by_window.agg(
        count("*").alias("late_count"), F.sum(zeroifnull("score")).alias("late_score")
    )
    with materialized(_find_stale_windows(totals, late_totals)) as repairs:
        if not repairs.isEmpty():
            corrections.append(
                repairs.drop("live_score").withColumnRenamed("total_score", "new_total")
            )
            totals.upsert(repairs.select(_COLUMNS))
    return totals.read().select(_COLUMNS)


def keep_corrected_totals(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    windows: TumblingWindow = SCORE_WINDOW
) -> DataFrame:
    """Run :func:`maintain_live_totals` until it finishes or is stopped, then run :func:`repair_totals`."""
    config = Job(spark, source, config).config
    maintain_live_totals(spark, source, config, windows=windows)
    return repair_totals(spark, source, config)


def _find_stale_windows(totals: KeyedTable, late_totals: DataFrame) -> DataFrame:
    """Return the corrected row and ``old_total`` of each window whose stored late count is behind ``late_totals``."""
    stored = totals.lookup(late_totals).withColumnsRenamed(
        {"late_count": "held", "total_score": "old_total"}
    )
    joined = late_totals.join(stored, _WINDOW_KEYS, "left").fillna(
        0, ["live_score", "held", "old_total"]
    )
    stale = joined.filter(col("late_count") > col("held")).drop("held")
    return stale.withColumn("total_score", col("live_score") + col("late_score"))
