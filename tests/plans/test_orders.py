import json
import math
from datetime import timedelta

from rillwork.functions.times import MINUTE
from rillwork.operators.intervals import JoinRange
from rillwork.plans.orders import conversion, customers, matching, payments, views
from tests.support import at, read_job_output, collect_sorted_rows


def order(key, seconds=0, **fields):
    return {"order_id": key, "record_ts": at(seconds), **fields}


def payment(key, seconds=0, status="SUCCESS", **fields):
    return {"order_id": key, "record_ts": at(seconds), "status": status, **fields}


def test_payment_status_depends_on_outcome_and_time_offset(spark, source, config):
    attempts = {
        "same instant": (0, "SUCCESS"),
        "on the edge": (600, "FAILED"),
        "undecided": (60, "PROCESSING"),
        "too early": (-0.001, "SUCCESS"),
        "too late": (600.001, "SUCCESS"),
    }
    source.append("order_events", [order(key, amount=2.5) for key in attempts])
    source.append(
        "payment_events",
        [*(payment(key, *attempt) for key, attempt in attempts.items()), payment(None)],
    )
    result_df = matching.publish_payment_status(spark, source.path, config)

    assert collect_sorted_rows(
        result_df, "order_seq", "payment_seq", "join_status"
    ) == [
        (1, 1, "PAYMENT_PAID"),
        (2, 2, "PAYMENT_FAILED"),
        (3, 3, "PENDING_PAYMENT"),
        (4, None, "PENDING_PAYMENT"),
        (5, None, "PENDING_PAYMENT"),
    ]
    payloads_by_key = dict(
        collect_sorted_rows(
            read_job_output(spark, config, "order-payment-results"),
            "record_key",
            "payload",
        )
    )
    assert json.loads(payloads_by_key["on the edge"]) == {
        "order": {"order_id": "on the edge", "amount": 2.5},
        "payment": {"order_id": "on the edge", "status": "FAILED"},
        "join_status": "PAYMENT_FAILED",
    }
    assert "payment" not in json.loads(payloads_by_key["too late"])
    assert collect_sorted_rows(
        read_job_output(spark, config, "invalid-payments"), "seq", "reason"
    ) == [(6, "no_order_id")]


def test_unpaid_order_is_emitted_only_after_join_range_and_grace_period(
    spark, source, config
):
    def run_and_collect():
        join_range = JoinRange(before=timedelta(0), after=MINUTE, grace=MINUTE)
        published_df = matching.publish_payment_status(
            spark, source.path, config, within=join_range
        )
        return collect_sorted_rows(published_df, "order_id", "payment_seq")

    source.append(
        "order_events", [order("unpaid"), order("paid late"), order("clock", 120)]
    )
    assert run_and_collect() == []
    source.append("payment_events", [payment("paid late", 60)])
    source.append("order_events", [order("clock", 120.001)])
    assert run_and_collect() == [("paid late", 1), ("unpaid", None)]
    source.append("payment_events", [payment("unpaid", 60)])
    assert run_and_collect() == [("paid late", 1), ("unpaid", None)]
    assert collect_sorted_rows(
        read_job_output(spark, config, "late-right"), "payment_seq"
    ) == [(2,)]


def test_batches_without_valid_events_leave_stream_time_unchanged(
    spark, source, config
):
    invalid_payments = [
        payment(None, 9000),
        payment("a", 9000, tombstone=True),
        payment("a", record_ts=None),
    ]
    for batch in (invalid_payments, [payment("clock", 601)], invalid_payments, []):
        source.append("payment_events", batch)
        matching.publish_payment_status(spark, source.path, config)
    source.append(
        "order_events",
        [
            order("late", 0),
            order("clock", 1, seq=2),
            order("clock", 1, seq=2),
            order("a", 1),
        ],
    )
    result_df = matching.publish_payment_status(spark, source.path, config)

    assert (
        collect_sorted_rows(result_df, "order_id", "order_seq", "payment_seq")
        == [("clock", 2, 4)] * 2
    )
    assert collect_sorted_rows(
        read_job_output(spark, config, "late-left"), "order_id"
    ) == [("late",)]


def test_event_is_not_reported_unmatched_when_its_match_expires_first(
    spark, source, config
):
    source.append("payment_events", [payment("a", 0)])
    for key, seconds in (("a", 300), ("b", 301), ("c", 601)):
        source.append("order_events", [order(key, seconds)])
        result_df = matching.reconcile_payments(spark, source.path, config)
    assert collect_sorted_rows(result_df, "order_id", "order_seq", "payment_seq") == [
        ("a", 1, 1)
    ]


def test_duplicate_and_null_key_events_are_reconciled_across_restarts(
    spark, source, config
):
    source.append(
        "order_events",
        [order("paid", 300, seq=1), order("unpaid", 300, seq=2), order(None, 9000)] * 2,
    )
    source.append(
        "payment_events",
        [payment("paid", seq=1), payment("", 301, seq=2), payment(None, 300)] * 2,
    )
    matching.reconcile_payments(spark, source.path, config)
    for batch in ([], [order("clock", 602)]):
        source.append("order_events", batch)
        result_df = matching.reconcile_payments(spark, source.path, config)
    assert (
        collect_sorted_rows(result_df, "order_seq", "payment_seq")
        == [(None, 2)] * 2 + [(1, 1)] * 4 + [(2, None)] * 2
    )


def test_only_the_first_strictly_later_payment_matches(spark, source, config):
    source.append("order_events", [order("a"), order("b")])
    source.append("payment_events", [payment("a", 0), payment("a", 5, "FAILED")])
    conversion.match_first_payments(spark, source.path, config)
    source.append("order_events", [order("a", 6), order("c", 601)])
    source.append("payment_events", [payment("a", 7)])
    assert collect_sorted_rows(
        conversion.match_first_payments(spark, source.path, config)
    ) == [
        (None, 1, "a", "ORPHAN"),
        (None, 3, "a", "ORPHAN"),
        (1, 2, "a", "MATCHED"),
        (2, None, "b", "ABANDONED"),
    ]


def test_events_conflicting_with_published_results_go_to_late_output(
    spark, source, config
):
    source.append(
        "order_events",
        [order("paid"), order("given-up"), order("open", 700), order("newest", 900)],
    )
    source.append("payment_events", [payment("paid", 50), payment("unplaced", 50)])
    conversion.match_first_payments(spark, source.path, config)
    source.append("order_events", [order("unplaced", 40)])
    delayed_payments = [
        payment("paid", 20),
        payment("given-up", 600),
        payment("given-up", 601),
        payment("open", 710),
    ]
    source.append("payment_events", delayed_payments)
    assert set(
        collect_sorted_rows(conversion.match_first_payments(spark, source.path, config))
    ) == {
        (1, 1, "paid", "MATCHED"),
        (2, None, "given-up", "ABANDONED"),
        (3, 6, "open", "MATCHED"),
        (None, 2, "unplaced", "ORPHAN"),
        (None, 5, "given-up", "ORPHAN"),
    }
    assert collect_sorted_rows(
        read_job_output(spark, config, "late-orders"), "seq"
    ) == [(5,)]
    assert collect_sorted_rows(
        read_job_output(spark, config, "late-payments"), "seq"
    ) == [(3,), (4,)]


def test_invalid_payments_are_counted_and_sent_to_error_topic_with_payload(
    spark, source, config
):
    for _ in range(2):
        source.append(
            "payment_events",
            [payment(""), payment(None, payment_id="p"), payment("a", tombstone=True)],
        )
        payments.validate_payments(spark, source.path, config)
    errors_df = read_job_output(spark, config, payments.ERROR_TOPIC).filter("seq <= 3")
    assert collect_sorted_rows(errors_df, "seq", "payload") == [
        (2, '{"payment_id":"p","status":"SUCCESS"}'),
        (3, None),
    ]
    assert collect_sorted_rows(read_job_output(spark, config, "error-counts")) == [
        ("no_order_id", 2),
        ("null_payment", 2),
    ]


def test_average_divides_completed_revenue_by_total_order_count(spark, source):
    orders = [(90.0, "COMPLETED"), (40.0, "PENDING"), (30.0, "COMPLETED")]
    source.append(
        "order_events",
        [order(None, amount=amount, status=status) for amount, status in orders],
    )
    assert collect_sorted_rows(
        customers.publish_customer_summaries(spark, source.path)
    ) == [
        (1, "UNKNOWN", 90.0, 1, 90.0),
        (2, "UNKNOWN", 90.0, 2, 45.0),
        (3, "UNKNOWN", 120.0, 3, 40.0),
    ]


def test_all_summaries_are_published_when_sum_overflows(spark, source):
    source.append("order_events", [order(None, amount=1.7e308, status="COMPLETED")] * 3)
    summaries_df = customers.publish_customer_summaries(spark, source.path)
    assert collect_sorted_rows(summaries_df, "order_count", "total_amount") == [
        (1, 1.7e308),
        (2, math.inf),
        (3, math.inf),
    ]


def test_longer_deadline_misses_fewer_paid_orders(spark, source):
    source.append(
        "order_events", [order(key) for key in ("quick", "slow", "very slow", "failed")]
    )
    attempts = [
        ("quick", 60),
        ("slow", 30, "FAILED"),
        ("slow", 61),
        ("very slow", 9000),
        ("failed", 5, "FAILED"),
    ]
    source.append("payment_events", [payment(*attempt) for attempt in attempts])
    report_df = conversion.compare_payment_deadlines(
        spark, source.path, deadline_minutes=(1, 2)
    )
    assert collect_sorted_rows(report_df) == [(1, 1, 2), (2, 2, 1)]


def test_retracting_large_order_preserves_precision_of_small_amounts(
    spark, source, config
):
    source.append(
        "order_events",
        [
            order("s", customer_id="x", amount=0.07),
            order("h", customer_id="x", amount=1e18),
        ],
    )
    source.append("order_events", [order("g", customer_id="x", amount=1e300)])
    customers.keep_customer_holdings(spark, source.path, config)
    source.append(
        "order_events",
        [
            order("h", customer_id="y", amount=1.0),
            order("h", tombstone=True),
            order("g"),
        ],
    )
    holdings_df = customers.keep_customer_holdings(spark, source.path, config)
    assert collect_sorted_rows(holdings_df) == [
        ("UNKNOWN", 1, 0.0),
        ("x", 1, 0.07),
        ("y", 0, 0.0),
    ]


def test_current_orders_ignore_stale_out_of_order_records(
    spark, source, config, tiny_limits
):
    batches = [
        [order("a", seq=8, tombstone=True), order("b", seq=9)],
        [order("c", seq=3)],
        [],
        [order("a", seq=1)],
    ]
    for batch in [*batches, [order("b", seq=2, amount=1.0)]]:
        source.append("order_events", batch)
        views.keep_current_orders(spark, source.path, config, name="shop_orders")
    assert collect_sorted_rows(
        spark.sql("SELECT order_id, seq, amount FROM shop_orders")
    ) == [("b", 9, None), ("c", 3, None)]


def test_order_changes_propagate_to_payments_by_current_foreign_key(
    spark, source, config
):
    def run_and_collect():
        return collect_sorted_rows(
            views.keep_payments_with_orders(spark, source.path, config),
            "payment_id",
            "customer_id",
        )

    source.append(
        "payment_events",
        [payment("a", payment_id="stays"), payment("a", payment_id="moves")],
    )
    assert run_and_collect() == []
    source.append(
        "order_events", [order("a", customer_id="x"), order("b", customer_id="y")]
    )
    source.append("payment_events", [payment("b", payment_id="moves")])
    assert run_and_collect() == [("moves", "y"), ("stays", "x")]
    source.append("order_events", [order("a", tombstone=True)])
    assert run_and_collect() == [("moves", "y")]


def test_left_join_view_keeps_payment_whose_order_was_deleted(spark, source, config):
    def run_and_collect():
        view_df = views.keep_payments_with_orders(
            spark, source.path, config, how="left"
        )
        return collect_sorted_rows(view_df, "payment_id", "customer_id")

    source.append("order_events", [order("a", customer_id="x")])
    source.append(
        "payment_events", [payment("a", payment_id="p"), payment(None, payment_id="q")]
    )
    assert run_and_collect() == [("p", "x"), ("q", None)]
    source.append("order_events", [order("a", tombstone=True)])
    source.append("payment_events", [{"payment_id": "q", "tombstone": True}])
    assert run_and_collect() == [("p", None)]


def test_stream_stream_join_matches_across_restarts_and_evicts_expired_state(
    spark, source, config
):
    def run_and_collect():
        published_df = matching.publish_live_pairs(
            spark, source.path, config, state_store=True
        )
        return collect_sorted_rows(published_df, "order_seq", "payment_seq")

    source.append("order_events", [order("a")])
    source.append("payment_events", [payment("b")])
    assert run_and_collect() == []
    source.append("order_events", [order("b", 300), order("c", 3600)])
    source.append(
        "payment_events", [payment("a", 300), payment("a", 300.001), payment("d", 3600)]
    )
    assert run_and_collect() == [(1, 2), (2, 1)]
    for side, buffered_key in (("left", "c"), ("right", "d")):
        state_df = spark.read.format("statestore").load(
            f"{config.state}/checkpoints/pairs", joinSide=side
        )
        assert {key[0] for (key,) in collect_sorted_rows(state_df, "key")} == {
            buffered_key
        }
