"""Lookup and as-of joins that enrich events with a table's current or point-in-time rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lead,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from rillwork.functions import ColumnOrName, as_column
from rillwork.operators import validate_choice
from rillwork.operators.records import merge, filter_not_null
from rillwork.operators.tables import value_unless_tombstone
from rillwork.operators.totals import last_of, running

# A version history within all three limits is broadcast, which avoids shuffling the events.
_BROADCAST_ROWS = 100_000
_MAX_BROADCAST_BYTES = 16 * 2**20
_MAX_BROADCAST_VERSIONS_PER_KEY = 128


def lookup_join(
    events: DataFrame,
    table: DataFrame,
    key: str,
    by: ColumnOrName | None = None,
    how: str = "inner",
) -> DataFrame:
    """Enrich each event with the non-key columns of the table row whose ``key`` equals ``by``.

    ``by`` defaults to the event column named ``key``. An inner join drops unmatched events, and a left join
    keeps them. ``events`` may be a stream. Pass a materialized table so that Spark can broadcast it if its
    measured size allows, and otherwise split the partitions skewed by hot keys.
    """
    validate_choice("how", how, ("inner", "left"))
    keyed_events = events.withColumn("_lookup", as_column(key if by is None else by))
    return keyed_events.join(
        table.withColumnRenamed(key, "_lookup"), "_lookup", how
    ).drop("_lookup")


def asof_join(
    events: DataFrame, log: DataFrame, key: str, value_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a struct column ``name`` with the ``value_cols`` for each event's key as of its ``record_ts``.

    Uses the latest version in ``log`` at or before the event's timestamp, breaking ties by the highest ``seq``.
    The struct is null before the first version, after a tombstone and for null keys.
    """
    versions = filter_not_null(log, key).select(
        key, "record_ts", "seq", value_unless_tombstone(value_cols).alias(name)
    )
    if _can_broadcast_versions(versions, key):
        return _join_validity_periods(events, versions, key, name)
    return _forward_fill_versions(events, versions, key, name)


def _can_broadcast_versions(versions: DataFrame, key: str) -> bool:
    if versions.count() > _BROADCAST_ROWS:
        return False
    row_bytes = octet_length(to_json(struct(*versions.columns)))
    key_stats = versions.groupBy(key).agg(
        count("*").alias("versions"), F.sum(row_bytes).alias("size")
    )
    max_versions, total_bytes = key_stats.agg(F.max("versions"), F.sum("size")).first()
    return max_versions is None or (
        max_versions <= _MAX_BROADCAST_VERSIONS_PER_KEY
        and total_bytes <= _MAX_BROADCAST_BYTES
    )


def _join_validity_periods(
    events: DataFrame, versions: DataFrame, key: str, name: str
) -> DataFrame:
    next_version_ts = lead("record_ts").over(
        Window.partitionBy(key).orderBy("record_ts", "seq")
    )
    periods = versions.select(
        col(key).alias("_key"),
        col("record_ts").alias("_from"),
        next_version_ts.alias("_until"),
        name,
    )
    event_ts = col("record_ts")
    valid_to = col("_until")
    condition = (
        (col(key) == col("_key"))
        & (col("_from") <= event_ts)
        & (valid_to.isNull() | (event_ts < valid_to))
    )
    return events.join(broadcast(periods), condition, "left").select(
        *events.columns, name
    )


def _forward_fill_versions(
    events: DataFrame, versions: DataFrame, key: str, name: str
) -> DataFrame:
    """Sort versions and events together and forward-fill, so the work stays linear in the number of rows per key."""
    timeline = merge(
        events.withColumn("_is_event", lit(True)),
        versions.withColumn("_is_event", lit(False)),
        fill=True,
    )
    latest_version = last_of(when(~col("_is_event"), struct(name)))
    filled = running(
        timeline, [key], ["record_ts", "_is_event", "seq"], {"_version": latest_version}
    )
    return filled.filter("_is_event").select(*events.columns, f"_version.{name}")
