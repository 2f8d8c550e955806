"""Materialized views and reports derived from the order log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from rillwork.functions.times import HOUR, window_start
from rillwork.operators.tables import TOMBSTONE_COL, build_changelog, to_delta_rows
from rillwork.operators.totals import count_rows, running, sum_of
from rillwork.plans.orders.events import (
    COMPLETED,
    ORDERS_LOG,
    PAYMENTS_LOG,
    filter_valid_events,
    coalesce_unknown,
    prefix_shared_columns,
)
from rillwork.session import materialize
from rillwork.sources.logs import read_log
from rillwork.streaming import changes, ordered
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.sequencing import each_ordered_batch


def keep_current_orders(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    name: str = "current_orders"
) -> DataFrame:
    """Maintain the latest state of each order in the table ``name``, tolerating out-of-order batches.

    When the job finishes, the table is also registered as a temporary view with the same name.
    """

    def process_batch(batch: MicroBatch) -> None:
        table = batch.keyed_table(name, ["order_id"], version="seq")
        changes.apply_updates(
            batch.rows, table, ["seq", "customer_id", "amount", "status"]
        )

    job = Job(spark, source, config)
    job.each_batch(job.stream(ORDERS_LOG), name, process_batch)
    orders = job.keyed_table(name, ["order_id"], version="seq").read()
    orders.createOrReplaceTempView(name)
    return orders


def keep_payments_with_orders(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    how: str = "inner"
) -> DataFrame:
    """Maintain a foreign-key join of current payments to current orders, applying updates and deletes from both.

    ``payments-with-orders`` is denormalized, so readers don't need to join. Payments with no matching order are
    excluded unless ``how`` is ``left``.
    """
    table_name = "payments-with-orders"
    key_columns = ["payment_id"]
    payment_columns = ["order_id", "payment_amount", "payment_status"]
    order_columns = ["customer_id", "order_amount", "order_status"]

    def process_batch(batch: MicroBatch) -> None:
        view = batch.keyed_table(table_name, key_columns)
        changes.foreign_key_join(
            batch,
            batch.inputs["payments"],
            batch.inputs["orders"],
            "order_id",
            view,
            how,
        )

    job = Job(spark, source, config)
    payments = prefix_shared_columns(job.stream(PAYMENTS_LOG), "payment").select(
        *key_columns, "seq", TOMBSTONE_COL, *payment_columns
    )
    orders = prefix_shared_columns(job.stream(ORDERS_LOG), "order").select(
        "order_id", "seq", TOMBSTONE_COL, *order_columns
    )
    each_ordered_batch(
        job, {"payments": payments, "orders": orders}, table_name, process_batch
    )
    return (
        job.keyed_table(table_name, key_columns)
        .read()
        .select(*key_columns, *payment_columns, *order_columns)
    )


def keep_hourly_sales(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Maintain sale counts and revenue per UTC hour, counting only each order's first completed record.

    Duplicates and later updates neither add nor retract a sale, so ``hourly-sales`` is unaffected by producer
    retries. Late records are always counted.
    """
    table_name = "hourly-sales"
    key_columns = ["hour_start"]
    aggregates = {"sale_count": count_rows(), "revenue": sum_of(zeroifnull("amount"))}

    def process_batch(batch: MicroBatch) -> None:
        sales = ordered.deduplicate_stream(
            batch, batch.rows, batch.store("sold-orders", ["order_id"]), ["seq"]
        )
        ordered.add_totals(
            sales, batch.keyed_table(table_name, key_columns), aggregates
        )

    job = Job(spark, source, config)
    completed_orders = filter_valid_events(job.stream(ORDERS_LOG)).filter(
        col("status") == COMPLETED
    )
    hour_start = window_start("record_ts", HOUR).alias("hour_start")
    each_ordered_batch(
        job,
        completed_orders.select("order_id", "seq", hour_start, "amount"),
        table_name,
        process_batch,
    )
    return job.keyed_table(table_name, key_columns).read()


def status_count_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the running order count per status after each status transition.

    Use it to track a backlog, such as pending orders over time. A status change produces two rows: ``delta``
    is -1 for the old status and 1 for the new one.
    """
    orders = read_log(spark, source, ORDERS_LOG).withColumn(
        "status", coalesce_unknown("status")
    )
    transitions = build_changelog(orders, "order_id", ["status"]).filter(
        ~col("old").eqNullSafe(col("new"))
    )
    running_counts = running(
        materialize(to_delta_rows(transitions)),
        ["status"],
        ["seq"],
        {"order_count": sum_of("delta")},
    )
    return running_counts.select("seq", "status", "delta", "order_count")
