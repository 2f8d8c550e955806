"""Jobs that join orders to payments by order id and event time. Records are not deduplicated."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from rillwork.functions.times import MINUTE, to_interval_string
from rillwork.operators.clock import lags_clock, with_stream_time
from rillwork.operators.intervals import JoinRange, interval_join
from rillwork.operators.records import KEY_COL, first_match, merge, filter_not_null
from rillwork.operators.totals import count_rows, max_of, min_of, running
from rillwork.plans.orders.events import (
    FAILED,
    ORDERS_LOG,
    PAYMENTS_LOG,
    SUCCESS,
    filter_valid_events,
    prepare_orders_for_join,
    prepare_payments_for_join,
)
from rillwork.plans.orders.payments import invalid_reason
from rillwork.sources.keyed_json import encode, decode_trusted_records
from rillwork.sources.logs import read_log
from rillwork.streaming import joins
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.sequencing import each_aligned_batch
from rillwork.streaming.topics import Sink

DEFAULT_JOIN_RANGE = JoinRange(before=5 * MINUTE, after=5 * MINUTE, grace=MINUTE)

# Columns common to all order-payment pairs.
_PAIR_COLUMNS = ("order_seq", "payment_seq", "order_id", "order_ts", "payment_ts")

_RESULT_SCHEMA = (
    "`order` struct<order_id:string,customer_id:string,amount:double,status:string>, "
    "payment struct<payment_id:string,order_id:string,amount:double,status:string,method:string>, join_status string"
)


def publish_payment_status(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    within: JoinRange = JoinRange(before=timedelta(0), after=10 * MINUTE),
    sink: Sink = Sink(),
) -> DataFrame:
    """Left join orders to payments ``within`` the join range and publish each row as paid, failed or pending.

    An unmatched order is published as pending once its window closes. Payments without an order id are routed to
    ``invalid-payments``. Each log's files must be in event-time order.
    """
    topic = "order-payment-results"

    def process_batch(batch: MicroBatch) -> None:
        raw_payments = batch.inputs[PAYMENTS_LOG]
        batch.table("invalid-payments").append(
            filter_not_null(
                raw_payments.withColumn("reason", invalid_reason()), "reason"
            )
        )
        orders = prepare_orders_for_join(
            batch.inputs[ORDERS_LOG], "customer_id", "order_amount", "order_status"
        )
        payments = prepare_payments_for_join(
            raw_payments, "payment_id", "payment_amount", "payment_status", "method"
        )
        joined = joins.interval_join(
            batch,
            orders,
            payments,
            "order_id",
            "order_ts",
            "payment_ts",
            within,
            "left",
        )
        sink.append(
            batch,
            topic,
            encode(
                joined,
                _order_payment_struct(),
                "order_id",
                keep=["order_seq", "payment_seq"],
            ),
        )

    job = Job(spark, source, config)
    each_aligned_batch(job, [ORDERS_LOG, PAYMENTS_LOG], topic, process_batch)
    return decode_trusted_records(job.table(topic).read(), _RESULT_SCHEMA).select(
        "order_seq",
        "payment_seq",
        col(KEY_COL).alias("order_id"),
        "order.customer_id",
        col("order.amount").alias("order_amount"),
        "payment.payment_id",
        col("payment.amount").alias("payment_amount"),
        "payment.method",
        "join_status",
    )


def reconcile_payments(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    within: JoinRange = JoinRange(before=5 * MINUTE, after=5 * MINUTE),
) -> DataFrame:
    """Full outer join orders and payments ``within`` the join range and append the results to ``reconciled``.

    Unmatched events are emitted once their windows close, so the table accounts for every event, including unpaid
    orders and orphan payments. Each log's files must be in event-time order.
    """

    def process_batch(batch: MicroBatch) -> None:
        orders = prepare_orders_for_join(batch.inputs[ORDERS_LOG], "order_amount")
        payments = prepare_payments_for_join(
            batch.inputs[PAYMENTS_LOG], "payment_amount"
        )
        joined = joins.interval_join(
            batch,
            orders,
            payments,
            "order_id",
            "order_ts",
            "payment_ts",
            within,
            "outer",
        )
        batch.table("reconciled").append(
            joined.select(*_PAIR_COLUMNS, "order_amount", "payment_amount")
        )

    job = Job(spark, source, config)
    each_aligned_batch(job, [ORDERS_LOG, PAYMENTS_LOG], "reconciled", process_batch)
    return job.table("reconciled").read()


def pair_timely_events(
    spark: SparkSession, source: str, *, within: JoinRange = DEFAULT_JOIN_RANGE
) -> DataFrame:
    """Return all order-payment pairs ``within`` the join range, excluding late events.

    An event is late if its partition's stream time had passed its join range plus the grace period on arrival.
    This reproduces the output of a record-at-a-time streaming join from the stored logs.
    """

    def read_on_time_events(log_name: str, allowed_lateness: timedelta) -> DataFrame:
        return with_stream_time(read_log(spark, source, log_name)).filter(
            ~lags_clock("record_ts", allowed_lateness)
        )

    orders = prepare_orders_for_join(read_on_time_events(ORDERS_LOG, within.lifetime))
    payments = prepare_payments_for_join(
        read_on_time_events(PAYMENTS_LOG, within.mirrored().lifetime), "payment_status"
    )
    pairs = interval_join(
        orders, payments, "order_id", "order_ts", "payment_ts", within
    )
    return pairs.select(*_PAIR_COLUMNS, "payment_status")


def publish_live_pairs(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    within: JoinRange = DEFAULT_JOIN_RANGE,
    state_store: bool = False,
) -> DataFrame:
    """Append each order-payment pair ``within`` the join range to ``pairs`` as soon as both events arrive.

    This is the streaming version of :func:`pair_timely_events`. With ``state_store``, events are buffered in Spark's
    state store, where a batch looks up only its own keys. That suits short trigger intervals, but is slower on a
    backlog and can't distribute a heavily duplicated event across tasks.
    """
    columns = [*_PAIR_COLUMNS, "payment_status"]
    join_args = ("order_id", "order_ts", "payment_ts", within)

    def prepare_join_inputs(
        read_events: Callable[[str], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        return prepare_orders_for_join(
            read_events(ORDERS_LOG)
        ), prepare_payments_for_join(read_events(PAYMENTS_LOG), "payment_status")

    def process_batch(batch: MicroBatch) -> None:
        batch.table("pairs").append(
            joins.interval_join(
                batch, *prepare_join_inputs(batch.inputs.get), *join_args
            ).select(columns)
        )

    job = Job(spark, source, config)
    if state_store:
        orders, payments = prepare_join_inputs(job.stream)
        orders = orders.withWatermark("order_ts", to_interval_string(within.lifetime))
        payments = payments.withWatermark(
            "payment_ts", to_interval_string(within.mirrored().lifetime)
        )
        return job.publish(
            interval_join(orders, payments, *join_args).select(columns), "pairs"
        )
    each_aligned_batch(job, [ORDERS_LOG, PAYMENTS_LOG], "pairs", process_batch)
    return job.table("pairs").read()


def check_payment_order(
    spark: SparkSession,
    source: str,
    *,
    within: JoinRange = JoinRange(before=10 * MINUTE, after=10 * MINUTE),
) -> DataFrame:
    """Classify each order-payment pair ``within`` the join range by which event occurred first.

    A payment made before its order is ``FRAUD_SUSPECTED``; any other is a ``VALID_PAYMENT``. An order without a
    payment in range produces a single ``PENDING_PAYMENT`` row.
    """
    orders = prepare_orders_for_join(read_log(spark, source, ORDERS_LOG))
    payments = prepare_payments_for_join(read_log(spark, source, PAYMENTS_LOG))
    paid_before_order = col("payment_ts") < col("order_ts")
    verdict = first_match(
        {"FRAUD_SUSPECTED": paid_before_order, "VALID_PAYMENT": ~paid_before_order},
        "PENDING_PAYMENT",
    )
    joined = interval_join(
        orders, payments, "order_id", "order_ts", "payment_ts", within, "left"
    )
    return joined.select(*_PAIR_COLUMNS, verdict.alias("verdict"))


def order_timelines(spark: SparkSession, source: str) -> DataFrame:
    """Number the order and payment events per order id by event time. Order events sort first on ties.

    ``in_sequence`` becomes true at the first payment that is strictly later than the first order event.
    """
    columns = ["seq", "order_id", "record_ts", "status"]
    events = [
        filter_valid_events(read_log(spark, source, log_name)).select(
            lit(event_type).alias("event_type"), *columns
        )
        for event_type, log_name in (("ORDER", ORDERS_LOG), ("PAYMENT", PAYMENTS_LOG))
    ]
    is_order = col("event_type") == "ORDER"
    event_time = col("record_ts")
    aggregates = {
        "step": count_rows(),
        "placed": min_of(when(is_order, event_time)),
        "paid": max_of(when(~is_order, event_time)),
    }
    timelines = running(
        merge(*events), ["order_id"], ["record_ts", "event_type", "seq"], aggregates
    )
    in_sequence = coalesce(col("paid") > col("placed"), lit(False))
    return timelines.select(
        "event_type", *columns, "step", in_sequence.alias("in_sequence")
    )


def _order_payment_struct() -> Column:
    """Build a struct matching ``_RESULT_SCHEMA`` from a joined row."""

    def unprefix_columns(prefix: str) -> list[Column]:
        return [col(f"{prefix}_{name}").alias(name) for name in ("amount", "status")]

    order = struct("order_id", "customer_id", *unprefix_columns("order"))
    payment = when(
        col("payment_seq").isNotNull(),
        struct("payment_id", "order_id", *unprefix_columns("payment"), "method"),
    )
    status = col("payment_status")
    join_status = first_match(
        {"PAYMENT_PAID": status == SUCCESS, "PAYMENT_FAILED": status == FAILED},
        "PENDING_PAYMENT",
    )
    return struct(
        order.alias("order"), payment.alias("payment"), join_status.alias("join_status")
    )
