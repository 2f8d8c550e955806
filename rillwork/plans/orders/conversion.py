"""Order-to-payment conversion and latency. Orders are deduplicated by id, keeping the earliest event."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from rillwork.functions.times import HOUR, MINUTE, shift, window_start
from rillwork.operators.intervals import JoinRange, interval_join
from rillwork.operators.records import first_match, merge, filter_not_null
from rillwork.operators.tables import earliest
from rillwork.plans.orders.events import (
    ORDERS_LOG,
    PAYMENTS_LOG,
    SUCCESS,
    filter_valid_events,
    prepare_orders_for_join,
    prepare_payments_for_join,
)
from rillwork.session import materialize
from rillwork.sources.logs import read_log
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.ordered import deduplicate_stream
from rillwork.streaming.sequencing import KeyHighWaterMarks, each_aligned_batch

PAYMENT_DEADLINE = 10 * MINUTE


def match_first_payments(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    deadline: timedelta = PAYMENT_DEADLINE
) -> DataFrame:
    """Match each order to its first strictly later payment within ``deadline`` and append it as ``MATCHED``.

    An unmatched order is ``ABANDONED`` once either stream passes its deadline, and unmatched payments are labeled
    ``ORPHAN``. Each log's files must be in event-time order. Outcomes are never retracted: an event is routed to
    ``late-orders`` or ``late-payments`` if a newer event for the same order has been applied, or if its timestamp
    falls before the deadline of an order that is already abandoned.
    """

    def process_batch(batch: MicroBatch) -> None:
        high_water_marks = KeyHighWaterMarks(batch, "order_id")
        orders = prepare_orders_for_join(
            high_water_marks.timely(
                filter_valid_events(batch.inputs[ORDERS_LOG]),
                col("record_ts"),
                "late-orders",
            )
        )
        payments = prepare_payments_for_join(
            high_water_marks.timely(
                filter_valid_events(batch.inputs[PAYMENTS_LOG]),
                col("record_ts"),
                "late-payments",
            )
        )
        open_orders = deduplicate_stream(
            batch,
            orders,
            batch.store("known-orders", ["order_id"]),
            ["order_ts", "order_seq"],
        )
        buffer = batch.buffer("open-orders")
        if buffer.exists():
            open_orders = merge(
                open_orders,
                buffer.read()
                .filter(col("outcome").isNull())
                .select(*open_orders.columns),
            )

        event_times = merge(
            orders.select("order_ts"),
            payments.select(col("payment_ts").alias("order_ts")),
        )
        is_overdue = event_times.agg(F.max("order_ts")).scalar() > shift(
            "order_ts", deadline
        )
        outcome = first_match(
            {"MATCHED": col("payment_seq").isNotNull(), "ABANDONED": is_overdue}
        )
        joined = open_orders.join(
            _get_first_payments(open_orders, payments, deadline), "order_seq", "left"
        )
        buffer.replace(joined.withColumn("outcome", outcome))

        closed_orders = filter_not_null(buffer.read(), "outcome")
        orphan_payments = payments.join(
            closed_orders, "payment_seq", "left_anti"
        ).withColumn("outcome", lit("ORPHAN"))
        results = merge(closed_orders, orphan_payments, fill=True)
        batch.table("matches").append(
            results.select("order_seq", "payment_seq", "order_id", "outcome")
        )

        abandoned_orders = closed_orders.filter(col("outcome") == "ABANDONED")
        expiry_ts = shift("order_ts", deadline + timedelta.resolution)
        high_water_marks.advance(
            (orders, col("order_ts")),
            (payments, col("payment_ts")),
            (abandoned_orders, expiry_ts),
        )

    job = Job(spark, source, config)
    each_aligned_batch(job, [ORDERS_LOG, PAYMENTS_LOG], "matches", process_batch)
    return job.table("matches").read()


def conversion_funnel(
    spark: SparkSession, source: str, *, deadline: timedelta = PAYMENT_DEADLINE
) -> DataFrame:
    """Compute placed, attempted and paid order counts and the average time to pay, per UTC hour.

    Only payments within ``deadline`` count. A drop in attempts suggests a checkout problem, while a drop in
    successful payments suggests a payment provider problem.
    """
    orders = _read_placed_orders(spark, source)
    attempted_orders = _get_attempted_orders(
        orders,
        prepare_payments_for_join(
            read_log(spark, source, PAYMENTS_LOG), "payment_status"
        ),
        deadline,
    )
    stages = merge(
        orders, attempted_orders.withColumn("attempted", lit(True)), fill=True
    )
    return stages.groupBy(window_start("order_ts", HOUR).alias("hour_start")).agg(
        count_if(col("attempted").isNull()).alias("order_count"),
        count("attempted").alias("attempted_count"),
        count("seconds_to_pay").alias("paid_count"),
        avg("seconds_to_pay").alias("avg_seconds_to_pay"),
    )


def compare_payment_deadlines(
    spark: SparkSession,
    source: str,
    *,
    deadline_minutes: Sequence[int] = (1, 2, 5, 10, 15, 30, 60)
) -> DataFrame:
    """Count the paid orders that each candidate deadline would match and miss, to help tune the join range.

    A missed order was paid after the deadline, so a join would have published it as pending.
    A longer range misses fewer orders, but retains every order in state for longer.
    """
    orders = _read_placed_orders(spark, source)
    successful_payments = prepare_payments_for_join(
        read_log(spark, source, PAYMENTS_LOG), "payment_status"
    ).filter(_is_successful_payment())
    latest_payments = successful_payments.groupBy("order_id").agg(
        F.max("payment_ts").alias("payment_ts")
    )
    paid_orders = orders.join(latest_payments, "order_id").filter(
        col("payment_ts") >= col("order_ts")
    )
    paid_within_max_deadline = _get_attempted_orders(
        orders, successful_payments, max(deadline_minutes) * MINUTE
    )

    def build_deadline_stats(minutes: int) -> Column:
        caught_count = count_if(col("seconds_to_pay") <= 60 * minutes)
        missed_count = count("payment_ts") - caught_count
        return struct(
            lit(minutes).alias("deadline_minutes"),
            caught_count.alias("caught_count"),
            missed_count.alias("missed_count"),
        )

    deadline_stats = array(*map(build_deadline_stats, deadline_minutes)).alias(
        "outcomes"
    )
    return (
        merge(paid_orders, paid_within_max_deadline, fill=True)
        .agg(deadline_stats)
        .select(inline("outcomes"))
    )


def _is_successful_payment() -> Column:
    return col("payment_status") == SUCCESS


def _read_placed_orders(spark: SparkSession, source: str) -> DataFrame:
    orders = prepare_orders_for_join(read_log(spark, source, ORDERS_LOG))
    return materialize(
        orders.groupBy("order_id").agg(F.min("order_ts").alias("order_ts"))
    )


def _join_payments_within_deadline(
    orders: DataFrame, payments: DataFrame, deadline: timedelta
) -> DataFrame:
    """Join orders to their payments within ``deadline``. Orders are unique by id, so payments don't fan out."""
    return interval_join(
        payments,
        orders,
        "order_id",
        "payment_ts",
        "order_ts",
        JoinRange(deadline, timedelta(0)),
    )


def _get_attempted_orders(
    orders: DataFrame, payments: DataFrame, deadline: timedelta
) -> DataFrame:
    """Return orders with any payment within ``deadline``, with ``seconds_to_pay`` until the first successful one."""
    elapsed_seconds = (unix_micros("payment_ts") - unix_micros("order_ts")) / 1e6
    # Deduplicate first: duplicates don't affect the result, and compress too well for Spark to detect the skew.
    distinct_payments = payments.drop("payment_seq").distinct()
    attempts_by_order = _join_payments_within_deadline(
        orders, distinct_payments, deadline
    ).groupBy("order_id", "order_ts")
    return attempts_by_order.agg(
        F.min(when(_is_successful_payment(), elapsed_seconds)).alias("seconds_to_pay")
    )


def _get_first_payments(
    orders: DataFrame, payments: DataFrame, deadline: timedelta
) -> DataFrame:
    """Map each ``order_seq`` to the ``payment_seq`` of its first strictly later payment within ``deadline``."""
    later_payments = _join_payments_within_deadline(orders, payments, deadline).filter(
        col("payment_ts") > col("order_ts")
    )
    first_payments = earliest(
        later_payments.drop("order_id", "order_ts"),
        ["order_seq"],
        ["payment_ts", "payment_seq"],
    )
    return first_payments.drop("payment_ts")
