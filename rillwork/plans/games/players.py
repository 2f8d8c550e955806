"""Tables derived from the player and player counter upsert logs."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from rillwork.functions.times import SECOND
from rillwork.operators import validate_choice, tables
from rillwork.operators.records import merge, filter_not_null
from rillwork.operators.tables import TOMBSTONE_COL, build_snapshot
from rillwork.session import materialize
from rillwork.sources.logs import read_log
from rillwork.streaming import changes, ordered
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.sequencing import (
    KeyHighWaterMarks,
    each_aligned_batch,
    each_ordered_batch,
)

_FAR_FUTURE = datetime(9999, 1, 1, tzinfo=UTC)
_HISTORY = "player-history"
_HISTORY_KEYS = ["player_id", "valid_from"]
_NAME_COLUMNS = {"player_id": "player_name", "product_id": "game_name"}


def add_tombstone_flag(counters: DataFrame) -> DataFrame:
    """Add a tombstone flag to the counter log. A null counter deletes its key."""
    return counters.withColumn(TOMBSTONE_COL, col("counter").isNull())


def get_current_names(log: DataFrame, key: str) -> DataFrame:
    """Return a materialized lookup table of current players (``player_name``) or products (``game_name``)."""
    return materialize(
        build_snapshot(log, key, ["name"]).withColumnRenamed("name", _NAME_COLUMNS[key])
    )


def current_players(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest record for each current player.

    Records are ordered by arrival, not event time. A tombstone deletes a player, and a later record reinserts them.
    """
    return build_snapshot(
        read_log(spark, source, "players"), "player_id", ["name", "seq", "record_ts"]
    )


def publish_player_changes(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Append an insert, update or delete event, with the old and new name, for every player record.

    The log holds only new values. ``player-changes`` adds the previous value, which is needed for audits and by
    consumers that must retract it. Changes are never coalesced.
    """

    def process_batch(batch: MicroBatch) -> None:
        changelog = changes.changelog(
            batch.rows, batch.store("players", ["player_id"]), ["name"]
        )
        change_events = changelog.select(
            "seq",
            "player_id",
            tables.change_type().alias("change_type"),
            col("old.name").alias("old_name"),
            col("new.name").alias("new_name"),
        )
        batch.table("player-changes").append(change_events)

    job = Job(spark, source, config)
    each_ordered_batch(job, job.stream("players"), "player-changes", process_batch)
    return job.table("player-changes").read()


def keep_player_history(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of player names and their validity intervals in ``player-history``.

    Intervals follow event time regardless of arrival order: a late record splits or merges stored intervals, and
    superseded intervals are deleted. Duplicates and unchanged names don't start a new interval, but reverting to an
    earlier name does.
    """

    def process_batch(batch: MicroBatch) -> None:
        changes.update_history(
            batch, batch.rows, batch.keyed_table(_HISTORY, _HISTORY_KEYS), ["name"]
        )

    job = Job(spark, source, config)
    job.each_batch(job.stream("players"), _HISTORY, process_batch)
    return job.keyed_table(_HISTORY, _HISTORY_KEYS).read()


def get_players_as_of(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    moment: datetime = _FAR_FUTURE
) -> DataFrame:
    """Update the history with :func:`keep_player_history` and return the player snapshot as of ``moment``."""
    return tables.snapshot_as_of(keep_player_history(spark, source, config), moment)


def keep_player_counts(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Maintain the player table's row count per player: 1 while they exist, and 0 once they are deleted.

    The counts in ``player-counts`` sum to the number of current players. It has one row per player who ever signed up.
    """
    job = Job(spark, source, config)
    exists_flag = (~col(TOMBSTONE_COL)).cast("bigint")
    counts = (
        filter_not_null(job.stream("players"), "player_id")
        .groupBy("player_id")
        .agg(
            max_by(exists_flag, "seq").alias("player_count"),
            F.max(exists_flag).alias("ever_live"),
        )
    )
    return job.upsert(
        counts.filter(col("ever_live") == 1).drop("ever_live"),
        "player-counts",
        ["player_id"],
    )


def fan_out_counters(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Read the counter topic once and publish it as both a stream and a table changelog.

    The stream contains every record, and the changelog only keyed records. ``latest-counters`` is the materialized
    table. Returns the records of both topics with their ``destination``.
    """
    stream_topic = "stream-output-topic"
    table_topic = "k-table-output-topic"

    def process_batch(batch: MicroBatch) -> None:
        records = batch.keep(batch.rows)
        batch.table(stream_topic).append(records)
        batch.table(table_topic).append(filter_not_null(records, "player_id"))
        latest_counters = batch.keyed_table("latest-counters", ["player_id"])
        changes.apply_updates(
            add_tombstone_flag(records), latest_counters, ["seq", "counter"]
        )

    job = Job(spark, source, config)
    each_ordered_batch(job, job.stream("player_counters"), stream_topic, process_batch)
    published = [
        job.table(topic)
        .read()
        .select(lit(topic).alias("destination"), "seq", "player_id", "counter")
        for topic in (stream_topic, table_topic)
    ]
    return merge(*published)


def compact_counters(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Append new counter records to ``counter-log``, then compact it to the latest record per key.

    The compacted log rebuilds the same table as the full log, but faster. A key's final tombstone is retained, and
    ``removed_count`` is the number of its records removed by compaction. An interrupted run leaves the log intact.
    """
    job = Job(spark, source, config)
    counters = job.stream("player_counters").select(
        "player_id", "seq", "record_ts", "counter"
    )
    uncompacted = counters.withColumn("removed_count", lit(0).cast("bigint"))
    job.each_batch(
        uncompacted,
        "counter-log",
        lambda batch: batch.table("counter-log").append(batch.rows),
    )
    return job.table("counter-log").rewrite(
        lambda log: tables.compact(log, "player_id")
    )


def thin_counter_updates(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    limit: timedelta = 30 * SECOND
) -> DataFrame:
    """Publish a player's latest counter once stream time is ``limit`` past their first buffered update.

    Counters change in bursts, and consumers of ``counters`` need only each burst's final value. Each output row
    includes the sequence range and count of the updates it covers. Unlike debouncing, this also emits counters that
    are updated continuously.
    """

    def process_batch(batch: MicroBatch) -> None:
        emitted = ordered.suppress_updates(
            batch, batch.rows, "player_id", ["counter"], limit
        )
        batch.table("counters").append(
            emitted.select(
                "player_id", "first_seq", "last_seq", "value.counter", "update_count"
            )
        )

    job = Job(spark, source, config)
    each_ordered_batch(
        job,
        filter_not_null(job.stream("player_counters"), "player_id"),
        "counters",
        process_batch,
    )
    return job.table("counters").read()


def players_with_counters(
    spark: SparkSession, source: str, *, how: str = "outer"
) -> DataFrame:
    """Return each player's current name and counter from an ``inner``, ``left`` or ``outer`` join of the two tables.

    Since a name may be null, ``has_player`` and ``has_counter`` indicate which tables contain the player.
    """
    players = build_snapshot(read_log(spark, source, "players"), "player_id", ["name"])
    counters = build_snapshot(
        add_tombstone_flag(read_log(spark, source, "player_counters")),
        "player_id",
        ["counter"],
    )
    return tables.join_tables(players, counters, "player_id", how).select(
        "player_id",
        col("has_left").alias("has_player"),
        col("has_right").alias("has_counter"),
        "name",
        "counter",
    )


def publish_player_views(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    how: str = "outer"
) -> DataFrame:
    """Append a player's joined name and counter whenever either changes, so that consumers can replicate the join.

    Updates are applied in event-time order. ``deleted`` means the player now has no row in the ``inner``, ``left``
    or ``outer`` join of the two tables. Each log's files must be in event-time order. An update that arrives after a
    newer one was published for the same player is written to ``late``, so a row never reverts to an older version.
    """
    value_cols = {"players": ["name"], "player_counters": ["counter"]}
    has_player = col("players.row").isNotNull()
    has_counter = col("player_counters.row").isNotNull()
    join_predicates = {
        "inner": has_player & has_counter,
        "left": has_player,
        "outer": has_player | has_counter,
    }
    validate_choice("how", how, join_predicates)

    def process_batch(batch: MicroBatch) -> None:
        store = batch.store("player-views", ["player_id"])
        totals = tables.joined_row_totals(list(value_cols))
        logs = {
            **batch.inputs,
            "player_counters": add_tombstone_flag(batch.inputs["player_counters"]),
        }
        high_water_marks = KeyHighWaterMarks(batch, "player_id")
        position = struct(*tables.UPDATE_ORDER)
        updates = high_water_marks.timely(
            tables.interleave_logs(logs, "player_id", value_cols), position, "late"
        )
        high_water_marks.advance((updates, position))
        joined = ordered.running_totals(updates, store, totals, tables.UPDATE_ORDER)
        batch.table("player-views").append(
            joined.select(
                "source_table",
                "seq",
                "player_id",
                has_player.alias("has_player"),
                "players.row.name",
                "player_counters.row.counter",
                (~join_predicates[how]).alias("deleted"),
            )
        )

    job = Job(spark, source, config)
    each_aligned_batch(job, list(value_cols), "player-views", process_batch)
    return job.table("player-views").read()
