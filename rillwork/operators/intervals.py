"""Interval joins: join two event streams on a key and a time range."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_interval,
    sequence,
    unix_micros,
)

from rillwork.functions.numbers import floor_to_multiple
from rillwork.functions.times import MICROSECOND, to_micros, shift, window_start
from rillwork.operators import validate_choice
from rillwork.operators.records import merge, filter_not_null
from rillwork.operators.slicing import has_long_groups

HAS_MATCH_COL = "_has_partner"


@dataclass(frozen=True)
class JoinRange:
    """Inclusive bounds on how long ``before`` or ``after`` a left event a matching right event may occur.

    ``grace`` is the additional time the join waits for out-of-order events.
    """

    before: timedelta
    after: timedelta
    grace: timedelta = timedelta(0)

    def __post_init__(self):
        if min(self.before, self.after, self.grace) < timedelta(0):
            raise ValueError(f"a join range has no negative durations: {self}")

    def mirrored(self) -> "JoinRange":
        """Return the equivalent range relative to the right event."""
        return JoinRange(self.after, self.before, self.grace)

    @property
    def span(self) -> timedelta:
        """The length of the range."""
        return self.before + self.after

    @property
    def lifetime(self) -> timedelta:
        """How far stream time can advance past a left event before its join window closes."""
        return self.after + self.grace


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    within: JoinRange,
    how: str = "inner",
    crowded: bool | None = None,
) -> DataFrame:
    """Join events on ``key`` where their timestamps fall ``within`` the range. Other column names must differ.

    A ``left`` join also keeps unmatched left events, and an ``outer`` join keeps unmatched events from both sides.
    A ``semi`` or ``anti`` join returns only the matched or unmatched left events, respectively. An ``exists`` join
    returns all left events and flags the matched ones in ``HAS_MATCH_COL``.

    The join key includes a time bucket, so a hot key is spread across tasks and each event is compared only with
    events close in time. Spark splits a single skewed bucket, such as one with many duplicates of an event.
    Non-inner joins need a different plan for that. ``crowded`` selects it; by default, skew is detected from the data.

    An inner join also accepts two streams with watermarks on their time columns. Spark then keeps each event in
    state until the watermark has passed its range.
    """
    validate_choice(
        "how",
        how,
        (
            ("inner",)
            if left.isStreaming
            else ("inner", "left", "outer", "semi", "anti", "exists")
        ),
    )
    if crowded is None and how != "inner":
        sides = {right_time: right} | (
            {left_time: left} if how in ("outer", "exists") else {}
        )
        crowded = is_skewed(sides, key, within)
    if how == "outer":
        # A right event replicated to two buckets may match in only one, so unmatched right events need a separate join.
        left_joined = interval_join(
            left, right, key, left_time, right_time, within, "left", crowded
        )
        unmatched_right = interval_join(
            right, left, key, right_time, left_time, within.mirrored(), "anti", crowded
        )
        return merge(left_joined, unmatched_right, fill=True)

    join = partial(
        _join_by_bucket,
        left,
        key=key,
        left_time=left_time,
        right_time=right_time,
        within=within,
    )
    if how == "inner" or not crowded:
        return join(right, how=how)
    # Spark can split a skewed right-side bucket only in an inner join. Each time cell's first and last events are
    # enough to tell whether a left event has a match, since a range that overlaps a cell covers one of its endpoints.
    cells = right.groupBy(key, _cell(right_time, within))
    cell_bounds = cells.agg(array(F.min(right_time), F.max(right_time)).alias("_ends"))
    boundary_events = cell_bounds.select(key, explode("_ends").alias(right_time))
    if how == "left":
        return merge(
            join(right, how="inner"), join(boundary_events, how="anti"), fill=True
        )
    if how == "exists":
        # Spark can split a skewed left-side bucket in a semi or anti join, but not in a window function.
        matched = join(boundary_events, how="semi")
        unmatched = join(boundary_events, how="anti")
        return merge(
            matched.withColumn(HAS_MATCH_COL, lit(True)),
            unmatched.withColumn(HAS_MATCH_COL, lit(False)),
        )
    return join(boundary_events, how=how)


def is_skewed(
    sides: Mapping[str, DataFrame],
    key: str,
    within: JoinRange,
    row_count: int | None = None,
) -> bool:
    """Return whether any key has too many events within one join range for a single task.

    ``sides`` is keyed by time column name. Pass their combined ``row_count``, if known, to avoid counting them.
    """
    cells = merge(
        *[
            events.select(key, _cell(time_col, within))
            for time_col, events in sides.items()
        ]
    )
    return has_long_groups(cells, cells.columns, row_count)


def _cell(time: str, within: JoinRange) -> Column:
    return window_start(time, within.span + MICROSECOND).alias("_cell")


def _join_by_bucket(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    within: JoinRange,
    how: str,
) -> DataFrame:
    columns = (
        left.columns
        if how in ("semi", "anti")
        else [*left.columns, *right.drop(key).columns]
    )
    width = 2 * to_micros(within.span) + 1
    left = left.withColumn("_bucket", floor_to_multiple(unix_micros(left_time), width))
    first, last = (
        floor_to_multiple(unix_micros(right_time) + to_micros(lag), width)
        for lag in (-within.after, within.before)
    )
    right = right.withColumnRenamed(key, "_key").withColumn(
        "_reach", explode(sequence(first, last, lit(width)))
    )
    if how == "exists":
        return _flag_matches(left, right, key, left_time, right_time, within)
    shift_time = _add_interval if left.isStreaming else shift
    in_range = col(right_time).between(
        shift_time(left_time, -within.before), shift_time(left_time, within.after)
    )
    condition = (col(key) == col("_key")) & (col("_bucket") == col("_reach")) & in_range
    return left.join(right, condition, how).select(*columns)


def _flag_matches(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    within: JoinRange,
) -> DataFrame:
    """Flag a left event as matched if its bucket's earliest right event at or after the range start is in range."""
    right_events = filter_not_null(right, "_key").select(
        col("_key").alias(key), col("_reach").alias("_bucket"), right_time
    )
    sort_time = coalesce(right_time, shift(left_time, -within.before))
    current_and_later = Window.partitionBy(key, "_bucket").orderBy(sort_time.desc())
    in_range = F.min(right_time).over(current_and_later) <= shift(
        left_time, within.after
    )
    flagged = merge(left, right_events, fill=True).withColumn(
        HAS_MATCH_COL, coalesce(in_range, lit(False))
    )
    return flagged.filter(col(right_time).isNull()).drop(right_time, "_bucket")


def _add_interval(time: str, duration: timedelta) -> Column:
    """Shift a timestamp with an interval expression, from which Spark can derive state retention for streaming joins.

    The interval uses only seconds, since Spark would add days as calendar days in the session time zone.
    """
    return col(time) + make_interval(secs=lit(Decimal(to_micros(duration)).scaleb(-6)))
