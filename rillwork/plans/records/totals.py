"""Streaming jobs that count and sum records per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from rillwork.operators.records import KEY_COL, filter_not_null
from rillwork.operators.totals import count_rows, first_of, sum_of
from rillwork.plans.records.model import LOG, UNKNOWN, decode_models
from rillwork.sources.keyed_json import encode, decode_trusted_records
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.ordered import running_totals
from rillwork.streaming.sequencing import each_ordered_batch


def count_by_key(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Count records per key, appending the counts updated by each micro-batch to ``counts``.

    Returns each key's current count.
    """
    job = Job(spark, source, config)
    counts = (
        decode_models(filter_not_null(job.stream(LOG), KEY_COL))
        .groupBy(KEY_COL)
        .agg(count("*").alias("record_count"))
    )
    job.each_update(
        counts, "counts", lambda batch: batch.table("counts").append(batch.rows)
    )
    return (
        job.table("counts")
        .read()
        .groupBy(KEY_COL)
        .agg(F.max("record_count").alias("record_count"))
    )


def sum_by_name(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Group records by name and publish the group's running sum of ``double_field`` after every record.

    Null names are grouped under ``UNKNOWN``. Each group retains the name from its first record. Null values count
    as 0, except that a group's first record initializes the sum and is published unchanged, even if null.
    """
    aggregates = {
        "first": first_of(struct("name")),
        "records": count_rows(),
        "sum": sum_of("double_field"),
    }

    def process_batch(batch: MicroBatch) -> None:
        updates = running_totals(
            batch.keep(batch.rows), batch.store("sums", ["group_key"]), aggregates
        )
        total = coalesce("sum", when(col("records") > 1, 0.0))
        value = struct("first.name", total.alias("double_field"))
        batch.table("output-topic").append(encode(updates, value, "group_key"))

    job = Job(spark, source, config)
    group_key = coalesce("name", lit(UNKNOWN)).alias("group_key")
    keyed_records = decode_models(job.stream(LOG)).select(
        "seq", "record_ts", group_key, "name", "double_field"
    )
    each_ordered_batch(job, keyed_records, "output-topic", process_batch)
    published = decode_trusted_records(
        job.table("output-topic").read(), "name string, double_field double"
    )
    return published.select(
        "seq",
        col(KEY_COL).alias("group_key"),
        "name",
        col("double_field").alias("total"),
    )
