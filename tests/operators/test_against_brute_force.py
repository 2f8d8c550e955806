"""Compare order-dependent operators with brute-force references on random rows, with skewed groups split into slices."""

from collections import defaultdict
from datetime import datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from rillwork.functions.times import SECOND
from rillwork.operators import (
    clock,
    intervals,
    lookups,
    ranking,
    suppress,
    totals,
    windows,
)
from rillwork.operators.fold import Fold, fold_by_key
from rillwork.operators.intervals import JoinRange, interval_join
from rillwork.session import default_settings, materialize
from tests.support import assert_same_rows, at, create_df, collect_sorted_rows

SCHEMA = "seq bigint, key string, record_ts timestamp, value bigint"

pytestmark = pytest.mark.usefixtures("tiny_limits")

fast_settings = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


@st.composite
def logs(draw):
    """Generate rows ordered by ``seq``, with a hot key, null keys and values, tied timestamps and late records."""
    rng = draw(st.randoms(use_true_random=True))
    return [
        (
            seq * 3,
            rng.choice(["hot", "hot", "hot", "a", "b", None]),
            at(seq // 3 - rng.choice([0, 0, 0, 0, 2, 5, 9])),
            rng.choice([None, rng.randint(-9, 9), seq // 10]),
        )
        for seq in range(150)
    ]


def non_null_values(rows):
    return [value for *_, value in rows if value is not None]


@fast_settings
@given(logs())
def test_running_totals(spark, rows):
    agg_functions = {
        "sum": totals.sum_of,
        "min": totals.min_of,
        "first": totals.first_of,
        "last": totals.last_of,
    }
    initial_state_df = create_df(
        spark,
        "key string, sum bigint, min bigint, first bigint, last bigint",
        [("hot", 7, 7, 7, 7)],
    )
    aggregates = {
        name: agg_function("value") for name, agg_function in agg_functions.items()
    }
    result = totals.running(
        create_df(spark, SCHEMA, rows),
        ["key"],
        ["record_ts", "seq"],
        aggregates,
        before={"previous": "last"},
        start=initial_state_df,
    )

    values_by_key = defaultdict(list, hot=[7])
    expected = []
    for seq, key, _, value in sorted(rows, key=lambda row: (row[2], row[0])):
        previous = values_by_key[key][-1] if values_by_key[key] else None
        values_by_key[key] += [] if value is None else [value]
        values = values_by_key[key]
        expected.append(
            (
                seq,
                *(
                    (sum(values), min(values), values[0], values[-1])
                    if values
                    else [None] * 4
                ),
                previous,
            )
        )
    assert_same_rows(
        collect_sorted_rows(result, "seq", *agg_functions, "previous"), expected
    )


@pytest.mark.parametrize("trailing", [False, True])
@fast_settings
@given(logs(), st.sampled_from([1, 4, 25]))
def test_sliding_windows(spark, trailing, rows, seconds):
    size = seconds * SECOND
    aggregates = {"sum": totals.sum_of("value"), "max": totals.max_of("value")}
    preaggregated_df = totals.total_by(
        create_df(spark, SCHEMA, rows), ["key", "record_ts"], aggregates
    )
    result = windows.sliding_totals(
        preaggregated_df, ["key"], "record_ts", aggregates, size, trailing
    )

    expected = []
    for key, time in {row[1:3] for row in rows}:
        key_rows = [row for row in rows if row[1] == key]
        window_values = non_null_values(
            r
            for r in key_rows
            if (time - size <= r[2] < time if trailing else time <= r[2] <= time + size)
        )
        expected.append(
            (
                key,
                time,
                sum(window_values) if window_values else None,
                max(window_values, default=None),
            )
        )
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
@fast_settings
@given(logs(), logs())
def test_asof_join_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows, events, versions
):
    monkeypatch.setattr(lookups, "_BROADCAST_ROWS", broadcast_rows)
    changelog_df = create_df(spark, SCHEMA, versions).withColumn(
        "tombstone", col("value").isNull()
    )
    result = lookups.asof_join(
        create_df(spark, SCHEMA, events), changelog_df, "key", ["seq"], "version"
    )

    expected = []
    for seq, key, time, _ in events:
        candidates = [
            (row[2], row[0], row[3])
            for row in versions
            if key is not None and row[1] == key and row[2] <= time
        ]
        _, version_seq, value = max(candidates, default=(None, None, None))
        expected.append((seq, None if value is None else (version_seq,)))
    assert_same_rows(collect_sorted_rows(result, "seq", "version"), expected)


@pytest.mark.parametrize(("before", "after"), [(0, 0), (0, 3), (2, 1)])
@pytest.mark.parametrize("crowded", [False, True])
@fast_settings
@given(logs(), logs())
def test_outer_interval_join_with_and_without_skew_handling(
    spark, monkeypatch, before, after, crowded, left, right
):
    monkeypatch.setattr(intervals, "has_long_groups", lambda *_: crowded)
    join_range = JoinRange(before * SECOND, after * SECOND)
    input_dfs = [
        create_df(spark, SCHEMA, rows).drop("value").toDF(name, "key", f"{name}_ts")
        for name, rows in (("l", left), ("r", right))
    ]
    result = interval_join(*input_dfs, "key", "l_ts", "r_ts", join_range, "outer")

    pairs = [
        (a[0], b[0])
        for a in left
        for b in right
        if a[1] is not None
        and a[1] == b[1]
        and a[2] - join_range.before <= b[2] <= a[2] + join_range.after
    ]
    unmatched_left = [
        (row[0], None) for row in left if row[0] not in {a for a, _ in pairs}
    ]
    unmatched_right = [
        (None, row[0]) for row in right if row[0] not in {b for _, b in pairs}
    ]
    assert_same_rows(
        collect_sorted_rows(result, "l", "r"), pairs + unmatched_left + unmatched_right
    )


@pytest.mark.parametrize("crowded", [False, True])
@fast_settings
@given(logs(), logs())
def test_exists_join_flags_each_left_row_with_and_without_skew_handling(
    spark, crowded, left, right
):
    def is_match(a, b):
        return (
            None not in (*a[1:3], b[2])
            and a[1] == b[1]
            and a[2] - join_range.before <= b[2] <= a[2] + join_range.after
        )

    join_range = JoinRange(SECOND, 2 * SECOND)
    null_ts_row = (1, "hot", None, None)
    left, right = [*left, *left[:20], null_ts_row], [
        *right[::5],
        *right[:20],
        null_ts_row,
    ]
    input_dfs = [
        create_df(spark, SCHEMA, rows).drop("value").toDF(name, "key", f"{name}_ts")
        for name, rows in (("l", left), ("r", right))
    ]
    result = interval_join(
        *input_dfs, "key", "l_ts", "r_ts", join_range, "exists", crowded
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [(*a[:3], any(is_match(a, b) for b in right)) for a in left],
    )


@fast_settings
@given(logs(), st.sampled_from([4, 1, 7]))
def test_closing_points_flag_same_late_records_as_stream_time(spark, rows, seconds):
    size = seconds * SECOND
    grace_periods = {"none": 0 * SECOND, "short": 1.5 * SECOND, "long": 5 * SECOND}
    records_df = create_df(spark, SCHEMA, rows).withColumn(
        clock.PARTITION_COL, col("seq") % 2
    )
    annotated_df = clock.with_closing_points(
        records_df, size, clock.closing_points(records_df, size, grace_periods)
    )
    result = annotated_df.select(
        "seq", *[clock.arrived_after_close(name).alias(name) for name in grace_periods]
    )

    stream_times, expected = {}, []
    for seq, _, time, _ in rows:
        window_end = time - (time - datetime(1970, 1, 1)) % size + size
        stream_times[seq % 2] = stream_time = max(stream_times.get(seq % 2, time), time)
        expected.append(
            (
                seq,
                *[
                    stream_time >= window_end + grace
                    for grace in grace_periods.values()
                ],
            )
        )
    assert any(is_late for _, is_late, *_ in expected)
    assert_same_rows(collect_sorted_rows(result), expected)


@fast_settings
@given(logs(), st.sampled_from([4, 1]))
def test_leaderboard_entries(spark, rows, top_n):
    result = ranking.find_leaderboard_entries(
        create_df(spark, SCHEMA, rows), "key", "value", top_n
    )

    leaderboards, expected = defaultdict(list), []
    for seq, key, _, value in rows:
        if value is not None and value not in leaderboards[key]:
            ranked_scores = sorted([*leaderboards[key], value], reverse=True)
            leaderboards[key] = ranked_scores[:top_n]
            if value in leaderboards[key]:
                expected.append(
                    (
                        seq,
                        ranked_scores.index(value) + 1,
                        ranked_scores[top_n] if len(ranked_scores) > top_n else None,
                    )
                )
    assert_same_rows(
        collect_sorted_rows(result, "seq", "place", "evicted_score"), expected
    )


@fast_settings
@given(logs(), st.sampled_from([3, 0, 12]))
def test_time_limited_suppression(spark, rows, seconds):
    time_limit = seconds * SECOND
    updates_df = create_df(spark, SCHEMA, rows).withColumn(clock.PARTITION_COL, lit(0))
    entries_df = suppress.to_buffer_entries(
        clock.with_stream_time(updates_df), "key", ["value"], time_limit
    )
    result = suppress.coalesce_entries(
        materialize(entries_df), "key", time_limit, clock.partition_clocks(updates_df)
    )

    buffer, expected, stream_time = {}, [], rows[0][2]
    for seq, key, time, _ in rows:
        stream_time = max(stream_time, time)
        buffer.setdefault(key, (time + time_limit, []))[1].append(seq)
        for expired_key in [
            buffered_key
            for buffered_key, (deadline, _) in buffer.items()
            if deadline <= stream_time
        ]:
            update_seqs = buffer.pop(expired_key)[1]
            expected.append((update_seqs[0], update_seqs[-1], len(update_seqs)))
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(
            collect_sorted_rows(
                result.filter("released"), "first_seq", "last_seq", "update_count"
            ),
            expected,
        )


@pytest.mark.parametrize("merge", [None, list.__add__])
@fast_settings
@given(logs())
def test_fold_processes_all_values_in_order(spark, merge, rows):
    fold = Fold(
        start=list,
        step=lambda acc, value: [*acc, value],
        state_type="array<bigint>",
        merge=merge,
    )
    initial_state_df = spark.range(1).select(
        lit("hot").alias("key"), array(lit(2**60)).alias("state")
    )
    result = fold_by_key(
        create_df(spark, SCHEMA, rows), ["key"], "value", fold, start=initial_state_df
    )

    expected = defaultdict(list, hot=[2**60])
    for _, key, _, value in rows:
        expected[key].append(value)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert dict(collect_sorted_rows(result)) == expected
