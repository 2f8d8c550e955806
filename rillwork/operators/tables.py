"""Table operators for upsert logs: snapshots, changelogs and table-table joins."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from rillwork.operators import validate_choice
from rillwork.operators.records import merge, filter_not_null
from rillwork.operators.totals import Totals, last_of, running

TOMBSTONE_COL = "tombstone"


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest row per key. With map-side aggregation, a hot key shuffles only one row per task."""
    return _deduplicate_by_key(df, keys, order, max_by)


def earliest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the earliest row per key."""
    return _deduplicate_by_key(df, keys, order, min_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_struct = struct(*[name for name in df.columns if name not in keys])
    sort_key = struct(*order) if len(order) > 1 else order[0]
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct, sort_key).alias("_row"))
        .select(*keys, "_row.*")
    )


def latest_updates(
    log: DataFrame, key: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``seq``, ``value_cols`` and tombstone flag of the last record to arrive for each non-null key."""
    return latest_by_key(
        filter_not_null(log, key).select(key, "seq", *value_cols, TOMBSTONE_COL), [key]
    )


def build_snapshot(
    log: DataFrame, key: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a snapshot from an upsert log: the latest ``value_cols`` per key, excluding deleted keys."""
    updates = latest_updates(log, key, [name for name in value_cols if name != "seq"])
    return updates.filter(~col(TOMBSTONE_COL)).select(key, *value_cols)


def compact(log: DataFrame, key: str) -> DataFrame:
    """Compact a log to the latest record per key, adding the number of dropped records to ``removed_count``.

    If the latest record is a tombstone, it is retained so that lagging consumers still see the delete.
    """
    record = struct(
        *[name for name in log.columns if name not in (key, "removed_count")]
    )
    removed_count = (F.sum(col("removed_count") + 1) - 1).alias("removed_count")
    compacted = (
        filter_not_null(log, key)
        .groupBy(key)
        .agg(max_by(record, "seq").alias("_row"), removed_count)
    )
    return compacted.select(key, "_row.*", "removed_count")


def value_unless_tombstone(value_cols: Sequence[str]) -> Column:
    """Return ``value_cols`` as a struct, or null if the record is a tombstone."""
    return when(~col(TOMBSTONE_COL), struct(*value_cols))


def build_changelog(
    log: DataFrame, key: str, value_cols: Sequence[str], start: DataFrame | None = None
) -> DataFrame:
    """Build a changelog with one row per keyed record: ``seq``, the key, and its ``old`` and ``new`` values.

    ``old`` is null if the key did not exist, and ``new`` is null for a tombstone. ``start`` is the table
    snapshot before the log is applied.
    """
    updates = filter_not_null(log, key).select(
        "seq", key, value_unless_tombstone(value_cols).alias("new")
    )
    if start is not None:
        start = start.select(
            key, struct(struct(*value_cols).alias("new")).alias("_after")
        )
    totals = {"_after": last_of(struct("new"))}
    with_previous = running(
        updates, [key], ["seq"], totals, before={"_before": "_after"}, start=start
    )
    return with_previous.select("seq", key, col("_before.new").alias("old"), "new")


def versions(log: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history from a log with one record per key and timestamp, skipping no-op updates.

    Each version covers ``[valid_from, valid_to)`` and is ``ended_by`` an ``update`` or a ``delete``. ``valid_to`` and
    ``ended_by`` are null for the current version. The log is read more than once, so it should be persisted.
    """
    states = log.select(
        key, "record_ts", value_unless_tombstone(value_cols).alias("state")
    )
    with_previous = running(
        states,
        [key],
        ["record_ts"],
        {"_now": last_of(struct("state"))},
        before={"_then": "_now"},
    )
    changes = with_previous.filter(~col("state").eqNullSafe(col("_then.state"))).select(
        states.columns
    )
    end_event = struct(
        "record_ts",
        when(col("state").isNull(), "delete").otherwise("update").alias("kind"),
    )
    with_sort_key = changes.withColumn("_age", -unix_micros("record_ts"))
    with_next = running(
        with_sort_key,
        [key],
        ["_age"],
        {"_own": last_of(end_event)},
        before={"_next": "_own"},
    )
    return filter_not_null(with_next, "state").select(
        key,
        col("record_ts").alias("valid_from"),
        col("_next.record_ts").alias("valid_to"),
        "state.*",
        col("_next.kind").alias("ended_by"),
    )


def snapshot_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the table snapshot as of ``timestamp``, given its history from :func:`versions`."""
    has_ended = coalesce(col("valid_to") <= timestamp, lit(False))
    return history.filter((col("valid_from") <= timestamp) & ~has_ended).drop(
        "valid_to", "ended_by"
    )


def change_type() -> Column:
    """Classify a row from :func:`build_changelog` as an insert, update or delete."""
    return (
        when(col("new").isNull(), "delete")
        .when(col("old").isNull(), "insert")
        .otherwise("update")
    )


def to_delta_rows(changes: DataFrame) -> DataFrame:
    """Convert :func:`build_changelog` output to signed rows, with ``delta`` -1 for old values and 1 for new ones.

    Summing these rows weighted by ``delta`` keeps an aggregate in sync with the table across updates, deletes
    and grouping key changes.
    """
    retraction = struct(lit(-1).alias("delta"), col("old").alias("_value"))
    addition = struct(lit(1).alias("delta"), col("new").alias("_value"))
    deltas = changes.select("seq", inline(array(retraction, addition)))
    return filter_not_null(deltas, "_value").select("seq", "delta", "_value.*")


def join_tables(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two snapshots on ``key``. ``has_left`` and ``has_right`` indicate which sides contain the key."""
    validate_choice("how", how, ("inner", "left", "outer"))
    joined = left.withColumn("has_left", lit(True)).join(
        right.withColumn("has_right", lit(True)), key, how
    )
    return joined.fillna(False, ["has_left", "has_right"])


# Updates from multiple tables are applied in timestamp order, with ties broken by table index, then arrival order.
UPDATE_ORDER = ("record_ts", "table_index", "seq")


def interleave_logs(
    logs: Mapping[str, DataFrame], key: str, value_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Union multiple upsert logs for processing in ``UPDATE_ORDER`` with :func:`joined_row_totals`.

    Each row is tagged with its ``source_table`` and stores its update in the column named after that table.
    """
    tagged_logs = [
        filter_not_null(log, key).select(
            key,
            "seq",
            "record_ts",
            lit(index).alias("table_index"),
            lit(name).alias("source_table"),
            struct(value_unless_tombstone(value_cols[name]).alias("row")).alias(name),
        )
        for index, (name, log) in enumerate(logs.items())
    ]
    return merge(*tagged_logs, fill=True)


def joined_row_totals(table_names: Sequence[str]) -> Totals:
    """Return running totals that turn :func:`interleave_logs` output into the changelog of the tables' outer join.

    After each update, ``<table>.row`` is the key's current value in that table, or null if the key is absent.
    """
    return {name: last_of(name) for name in table_names}
