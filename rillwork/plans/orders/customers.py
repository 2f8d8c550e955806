"""Per-customer order and payment aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when, zeroifnull

from rillwork.operators.records import filter_not
from rillwork.operators.tables import TOMBSTONE_COL, build_snapshot
from rillwork.operators.totals import Totals, count_rows, sum_of, total_by
from rillwork.plans.orders.events import (
    COMPLETED,
    FAILED,
    ORDERS_LOG,
    PAYMENTS_LOG,
    SUCCESS,
    coalesce_unknown,
)
from rillwork.sources.keyed_json import encode, decode_trusted_records
from rillwork.streaming import changes
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.ordered import running_totals
from rillwork.streaming.sequencing import each_ordered_batch
from rillwork.streaming.topics import Sink

_SUMMARY_SCHEMA = "customer_id string, total_amount double, order_count bigint, avg_order_value double"


def keep_customer_summaries(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Maintain each customer's completed revenue, order record count and average order value.

    Every non-tombstone record counts as an order, so non-completed records lower the average. Deletes are ignored.
    """
    job = Job(spark, source, config)
    totals = total_by(_read_customer_orders(job), ["customer_id"], _summary_totals())
    return job.upsert(
        totals.select(*_summary_columns()), "customer-summaries", ["customer_id"]
    )


def publish_customer_summaries(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    sink: Sink = Sink()
) -> DataFrame:
    """Publish a customer's running revenue, order count and average after every order, keyed by customer.

    The metrics match :func:`keep_customer_summaries`. That table omits intermediate updates within a micro-batch,
    whereas ``customer-summaries-topic`` includes them all, so a consumer can tell which order crossed a threshold.
    """
    topic = "customer-summaries-topic"

    def process_batch(batch: MicroBatch) -> None:
        updates = running_totals(
            batch.rows, batch.store("totals", ["customer_id"]), _summary_totals()
        )
        sink.append(
            batch, topic, encode(updates, struct(*_summary_columns()), "customer_id")
        )

    job = Job(spark, source, config)
    each_ordered_batch(job, _read_customer_orders(job), topic, process_batch)
    return decode_trusted_records(job.table(topic).read(), _SUMMARY_SCHEMA).drop(
        "record_ts", "record_key", "payload"
    )


def keep_customer_holdings(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Maintain the count and value of each customer's current orders across updates, reassignments and deletes.

    Unlike the summaries, ``customer-holdings`` counts each order once regardless of duplicates: an update retracts
    the previous version from the totals. Customers with no remaining orders are retained with zero totals.
    """
    table_name = "customer-holdings"
    key_columns = ["customer_id"]

    def process_batch(batch: MicroBatch) -> None:
        changelog = changes.changelog(
            batch.rows, batch.store("orders", ["order_id"]), ["customer_id", "amount"]
        )
        changes.aggregate_changes(
            batch,
            changelog,
            batch.keyed_table(table_name, key_columns),
            coalesce_unknown("customer_id"),
            "amount",
        )

    job = Job(spark, source, config)
    each_ordered_batch(job, job.stream(ORDERS_LOG), table_name, process_batch)
    holdings = job.keyed_table(table_name, key_columns).read()
    return holdings.select(
        "customer_id",
        col("row_count").alias("order_count"),
        col("total").alias("total_amount"),
    )


def build_customer_view(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Overwrite the ``customers`` table with one row per customer, built from order and payment snapshots.

    A single lookup returns a customer's ordered and paid amounts, failed payment count and unpaid order count.
    Orders without a customer are grouped under ``UNKNOWN``.
    """
    job = Job(spark, source, config)
    orders = build_snapshot(
        job.read(ORDERS_LOG), "order_id", ["customer_id", "amount", "record_ts"]
    )
    payments = build_snapshot(
        job.read(PAYMENTS_LOG), "payment_id", ["order_id", "amount", "status"]
    )
    # ``paid`` is null if and only if the order has no successful payment.
    payment_totals = payments.groupBy("order_id").agg(
        F.sum(when(col("status") == SUCCESS, zeroifnull("amount"))).alias("paid"),
        count_if(col("status") == FAILED).alias("failures"),
    )
    customers = (
        orders.join(payment_totals, "order_id", "left")
        .groupBy(coalesce_unknown("customer_id"))
        .agg(
            F.count("*").alias("order_count"),
            zeroifnull(F.sum("amount")).alias("ordered_amount"),
            F.max("record_ts").alias("last_change_ts"),
            zeroifnull(F.sum("paid")).alias("paid_amount"),
            zeroifnull(F.sum("failures")).alias("failed_count"),
            count_if(col("paid").isNull()).alias("unpaid_count"),
        )
    )
    return job.publish(customers, "customers")


def _read_customer_orders(job: Job) -> DataFrame:
    orders = filter_not(job.stream(ORDERS_LOG), TOMBSTONE_COL)
    return orders.select(
        "seq", "record_ts", coalesce_unknown("customer_id"), "amount", "status"
    )


def _summary_totals() -> Totals:
    revenue = zeroifnull(when(col("status") == COMPLETED, col("amount")))
    return {"total_amount": sum_of(revenue), "order_count": count_rows()}


def _summary_columns() -> list[Column]:
    total = col("total_amount")
    count = col("order_count")
    return [col("customer_id"), total, count, (total / count).alias("avg_order_value")]
