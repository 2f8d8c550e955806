"""Payment validation and error rate monitoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from rillwork.functions.times import HOUR, shift, window_start
from rillwork.operators.records import KEY_COL, first_match, merge, filter_not_null
from rillwork.operators.tables import TOMBSTONE_COL, value_unless_tombstone
from rillwork.operators.totals import count_rows
from rillwork.plans.orders.events import PAYMENTS_LOG
from rillwork.sources.keyed_json import encode
from rillwork.sources.logs import read_log
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.ordered import add_totals

VALID_TOPIC = "processed-payments"
ERROR_TOPIC = "error-payments-topic"

_FIELDS = ("payment_id", "order_id", "amount", "status", "method")


def invalid_reason() -> Column:
    """Return the reason a payment record can't be joined to an order, or null if it is valid."""
    return first_match(
        {"null_payment": col(TOMBSTONE_COL), "no_order_id": col("order_id").isNull()}
    )


def validate_payments(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Publish valid payments keyed by order id, and route invalid ones to the error topic with a reason.

    ``error-counts`` tracks the number of errors per reason. Returns the destination of every record.
    """

    def process_batch(batch: MicroBatch) -> None:
        records = batch.keep(batch.rows)
        errors = filter_not_null(records, "reason")
        batch.table(VALID_TOPIC).append(
            records.filter(col("reason").isNull()).drop("reason")
        )
        batch.table(ERROR_TOPIC).append(errors)
        add_totals(
            errors,
            batch.keyed_table("error-counts", ["reason"]),
            {"error_count": count_rows()},
        )

    job = Job(spark, source, config)
    payments = job.stream(PAYMENTS_LOG).withColumn("reason", invalid_reason())
    key = when(col("reason").isNull(), col("order_id")).otherwise(col("payment_id"))
    job.each_batch(
        encode(payments, value_unless_tombstone(_FIELDS), key, keep=["reason"]),
        VALID_TOPIC,
        process_batch,
    )
    outputs = [
        job.table(topic).read().withColumn("destination", lit(topic))
        for topic in (VALID_TOPIC, ERROR_TOPIC)
    ]
    return merge(*outputs, fill=True).select("seq", "destination", KEY_COL, "reason")


def invalid_payment_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and share of invalid payments per UTC hour, flagging hour-over-hour count increases.

    The validation job quarantines invalid payments without failing, so a broken producer is only visible in these
    metrics.
    """
    hourly_counts = (
        read_log(spark, source, PAYMENTS_LOG)
        .groupBy(window_start("record_ts", HOUR).alias("hour"))
        .agg(count("*").alias("records"), count(invalid_reason()).alias("invalid"))
    )
    # Explode each row into its own hour and the next to compare hours without a second scan or a global sort.
    exploded = hourly_counts.withColumn(
        "hour_start", explode(array("hour", shift("hour", HOUR)))
    )
    is_same_hour = col("hour") == col("hour_start")
    hour_over_hour = exploded.groupBy("hour_start").agg(
        F.sum(when(is_same_hour, col("records"))).alias("record_count"),
        F.sum(when(is_same_hour, col("invalid"))).alias("invalid_count"),
        F.sum(when(is_same_hour, 0).otherwise(col("invalid"))).alias(
            "previous_invalid"
        ),
    )
    return filter_not_null(hour_over_hour, "record_count").select(
        "hour_start",
        "record_count",
        "invalid_count",
        (col("invalid_count") / col("record_count")).alias("invalid_share"),
        "previous_invalid",
        (col("invalid_count") > col("previous_invalid")).alias("rising"),
    )
