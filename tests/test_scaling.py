"""Tests for query plan properties that affect performance on large, skewed inputs."""

import re
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, unix_micros, when

from rillwork.functions.times import SECOND
from rillwork.operators import intervals, slicing, totals
from rillwork.operators.intervals import JoinRange, interval_join
from rillwork.operators.lookups import lookup_join
from rillwork.operators.slicing import SLICE_COL, SLICE_ROWS_SETTING, slice_long_groups
from rillwork.operators.windows import sliding_totals
from rillwork.plans.games import activity, leaderboards, minutes, players
from rillwork.plans.orders import customers, matching, views
from rillwork.plans.tweets import languages, sentiment, trends
from rillwork.plans.vitals import alerts, pulses
from rillwork.session import default_settings, materialize
from rillwork.sources.logs import log_path
from rillwork.sources.tables import BUCKET_BYTES_SETTING, KeyedTable, Table
from tests.catalog import CASES
from tests.support import collect_sorted_rows

# Low thresholds that make a few hundred thousand rows too large for a broadcast or a single task.
SMALL_CLUSTER = {
    SLICE_ROWS_SETTING: "1000",
    "spark.sql.autoBroadcastJoinThreshold": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def count_cached_scans(spark, job, source_path: str) -> int:
    """Run the job and count the InMemoryTableScan nodes across all of its queries."""

    def get_execution_ids() -> list[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(index).executionId() for index in range(executions.size())
        ]

    status_store = spark._jsparkSession.sharedState().statusStore()
    previous_ids = set(get_execution_ids())
    job(spark, source_path)
    plans = [
        status_store.planGraph(exec_id).allNodes()
        for exec_id in set(get_execution_ids()) - previous_ids
    ]
    return sum(
        plan.apply(index).name() == "InMemoryTableScan"
        for plan in plans
        for index in range(plan.size())
    )


def skewed_df(spark):
    """Return a DataFrame in which a third of the rows share the same key and timestamp."""
    seq, is_hot = col("id"), col("id") % 3 == 0
    key = when(is_hot, 0).otherwise(seq)
    return spark.range(300_000).select(
        seq.alias("seq"), key.alias("key"), timestamp_seconds(key).alias("time")
    )


def test_slicing_splits_only_hot_keys_and_bounds_slice_size(spark):
    df = skewed_df(spark)
    with default_settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        sliced_df = slice_long_groups(df, ["key"], ["time", "seq"]).assign(df)
        assert slice_long_groups(df, ["seq"], ["time"]) is None
    slices = collect_sorted_rows(
        sliced_df.dropna()
        .groupBy("key", SLICE_COL)
        .agg(count("*"), F.min("seq"), F.max("seq"))
    )

    assert {key for key, *_ in slices} == {0}
    assert sum(size for _, _, size, _, _ in slices) == 100_000
    assert max(size for _, _, size, _, _ in slices) < 300_000 / 8
    assert all(
        previous[4] < current[3] for previous, current in zip(slices, slices[1:])
    )


def test_slice_boundaries_are_not_duplicated_in_plan_with_many_partitions(
    spark, plan_of
):
    df = skewed_df(spark.newSession())
    df.sparkSession.conf.set("spark.sql.shuffle.partitions", "3000")
    df.sparkSession.conf.set(SLICE_ROWS_SETTING, "50")
    slice_spec = slice_long_groups(df, ["key"], ["seq"])

    assert len(slice_spec.cuts) > 1000
    assert plan_of(slice_spec.assign(df)).count(f"[{slice_spec.cuts[0][0]},") == len(
        slice_spec.cuts
    )


def test_sliced_sliding_windows_sample_and_shuffle_input_once(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(
        totals, "slice_long_groups", slice_spy := Mock(wraps=slice_long_groups)
    )
    events_df = materialize(
        spark.range(20_000).selectExpr(
            "0 AS key", "timestamp_micros(id) AS time", "1L AS plays"
        )
    )
    with default_settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        windows_df = sliding_totals(
            events_df, ["key"], "time", {"plays": totals.sum_of("plays")}, SECOND
        )
    plan = plan_of(windows_df)

    assert slice_spy.call_count == 1 and SLICE_COL in plan
    # The second scan and two of the exchanges belong to the summary, which has one row per slice.
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        2,
        3,
    )
    assert (
        windows_df.filter(col("plays") == 20_000 - unix_micros("time")).count()
        == 20_000
    )


def test_patient_monitor_aggregates_each_log_in_one_pass(spark, sample_logs):
    # One scan populates the cache. Each log is then scanned for its summary, quarantined records and stream time.
    assert count_cached_scans(spark, alerts.monitor_patients, sample_logs) == 1 + 2 * 3


def test_join_state_write_scans_each_log_once_and_shuffles_once(
    spark, sample_logs, plan_of, monkeypatch
):
    def replace_spy(table, df):
        plans[table.folder.path.rpartition("/")[2]] = plan_of(df)
        original_replace(table, df)

    plans, original_replace = {}, Table.replace
    monkeypatch.setattr(Table, "replace", replace_spy)
    matching.reconcile_payments(spark, sample_logs)
    for plan in (plans["open-left"], plans["open-right"]):
        assert (
            count_plan_nodes(plan, "InMemoryTableScan"),
            count_plan_nodes(plan, "Exchange"),
        ) == (2, 1)
        assert re.search(r"hashpartitioning\(order_id#\d+, _bucket#", plan)


def test_stream_join_computes_event_count_and_stream_time_in_one_pass(
    spark, sample_logs
):
    # One scan populates the cache. Both logs are scanned for the stream time, pending orders and results. The payment
    # log is also scanned for invalid and pending payments.
    assert (
        count_cached_scans(spark, matching.publish_payment_status, sample_logs)
        == 1 + 2 * 3 + 2
    )


def test_small_batch_detects_hot_key_in_join_state(
    spark, source, config, tiny_limits, monkeypatch
):
    source.append("order_events", [{"order_id": "hot"}] * 200)
    matching.publish_payment_status(spark, source.path, config)
    source.append("payment_events", [{"order_id": "hot"}])
    monkeypatch.setattr(
        intervals, "interval_join", join_spy := Mock(wraps=interval_join)
    )
    assert matching.publish_payment_status(spark, source.path, config).count() == 200
    assert {call.kwargs["crowded"] for call in join_spy.call_args_list} == {True}


def test_stream_outer_join_checks_for_hot_keys_once_per_batch(
    spark, sample_logs, monkeypatch
):
    monkeypatch.setattr(
        slicing, "slice_long_groups", slice_spy := Mock(wraps=slice_long_groups)
    )
    matching.reconcile_payments(spark, sample_logs)
    assert slice_spy.call_count == 1


@pytest.mark.parametrize(
    "job",
    [
        minutes.publish_minute_updates,
        activity.keep_player_sessions,
        views.keep_payments_with_orders,
        customers.keep_customer_holdings,
    ],
)
def test_single_record_batch_prunes_state_buckets(
    spark, sample_logs, source, config, monkeypatch, job
):
    def scan_spy(table, marker, folders):
        if table._scope is not None:
            bucket_counts.append(
                (
                    len({folder.partition("/")[2] for folder in folders}),
                    len(marker["buckets"]),
                )
            )
        return original_scan(table, marker, folders)

    (case,), spark = [case for case in CASES if case.job is job], spark.newSession()
    spark.conf.set(BUCKET_BYTES_SETTING, "1000")
    logs = {
        log: pq.read_table(log_path(sample_logs, log)).sort_by("seq").to_pylist()
        for log in case.streams
    }
    bucket_counts = []
    original_scan = KeyedTable._scan
    for batch_slice in (slice(-2), slice(-2, -1), slice(-1, None)):
        for log, records in logs.items():
            source.append(log, records[batch_slice])
        if batch_slice.stop is None:
            spark.conf.unset(BUCKET_BYTES_SETTING)
            monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
        result = job(spark, source.path, config)

    assert bucket_counts and all(
        scanned <= 2 and 2 * scanned <= total for scanned, total in bucket_counts
    )
    case.check(result, sample_logs)


def test_lookup_join_on_large_table_splits_skewed_partition(spark, plan_of):
    lookup_df = materialize(
        spark.range(300_000).select(col("id").alias("key"), col("id").alias("value"))
    )
    with default_settings(spark, SMALL_CLUSTER):
        joined_df = lookup_join(skewed_df(spark), lookup_df, "key")
        assert joined_df.toArrow().num_rows == 300_000
        assert "skew=true" in plan_of(joined_df)


def test_left_interval_join_handles_skew_from_duplicate_right_events(spark, plan_of):
    spark = spark.newSession()
    # Spark detects skew by compressed size, so duplicates only register as skew when other partitions are small.
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    left_df = spark.range(300_000).select(
        col("id").alias("key"), timestamp_seconds("id").alias("left_time")
    )
    with default_settings(spark, SMALL_CLUSTER):
        joined_df = interval_join(
            left_df,
            skewed_df(spark),
            "key",
            "left_time",
            "time",
            JoinRange(SECOND, SECOND),
            "left",
        )
        assert joined_df.toArrow().num_rows == 300_000 + 99_999
        assert "skew=true" in plan_of(joined_df)


def test_exists_join_handles_skew_from_duplicate_left_events(spark, plan_of):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    right_df = spark.range(300_000).select(
        col("id").alias("key"), timestamp_seconds("id").alias("right_time")
    )
    with default_settings(spark, SMALL_CLUSTER):
        joined_df = interval_join(
            skewed_df(spark),
            right_df,
            "key",
            "time",
            "right_time",
            JoinRange(SECOND, SECOND),
            "exists",
        )
        assert joined_df.toArrow().num_rows == 300_000
        assert "skew=true" in plan_of(joined_df)


def test_late_record_detection_by_window_close_avoids_sort(spark, sample_logs, plan_of):
    plan = plan_of(minutes.compare_grace_periods(spark, sample_logs))
    assert (count_plan_nodes(plan, "Sort"), count_plan_nodes(plan, "Window")) == (0, 0)


@pytest.mark.parametrize(
    "report", [languages.translate_tweets, sentiment.score_entities]
)
def test_stateless_reports_parse_once_and_never_shuffle(
    spark, sample_logs, plan_of, report
):
    plan = plan_of(report(spark, sample_logs))
    assert (
        plan.count("from_json("),
        count_plan_nodes(plan, "Exchange"),
        plan.count("Python"),
    ) == (1, 0, 0)
    assert "ReadSchema: struct<seq:bigint,payload:string>" in plan


@pytest.mark.parametrize(
    "report",
    [players.current_players, pulses.pulse_event_times, pulses.compare_time_domains],
)
def test_reports_use_one_scan_and_one_shuffle(spark, sample_logs, plan_of, report):
    plan = plan_of(report(spark, sample_logs))
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    "report", [leaderboards.daily_leaderboards, trends.trending_hashtags]
)
def test_rankings_apply_top_n_limit_before_shuffle(
    spark, sample_logs, plan_of, monkeypatch, report
):
    # Disable materialization so the plan shows the report's full lineage.
    monkeypatch.setattr(leaderboards, "materialize", lambda df: df)
    assert re.search(r"row_number\(\), 3, Partial", plan_of(report(spark, sample_logs)))


def test_interval_join_key_includes_time_bucket(spark, sample_logs, plan_of):
    plan = plan_of(matching.check_payment_order(spark, sample_logs))
    assert re.search(r"Left keys \[2\]: \[order_id#\d+, _bucket#", plan)
    assert (
        plan.count("EqualTo(tombstone,false)")
        + plan.count("Not(EqualTo(tombstone,true))")
        == 2
    )
