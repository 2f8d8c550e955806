"""Archive a topic to a date-partitioned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rillwork.functions.times import utc_date
from rillwork.streaming.job import Job, JobConfig


def archive_topic(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    log: str = "pulse_events"
) -> DataFrame:
    """Append every log record, unchanged and exactly once, to a table partitioned by UTC date.

    Broker retention is limited, so ``archive`` preserves the records for backfills. A restart reads only records that
    have not been archived yet. Returns the record count and ``seq`` range per date and log partition.
    """
    job = Job(spark, source, config)
    records = job.stream(log).withColumn("record_date", utc_date("record_ts"))
    return (
        job.publish(records, "archive", partition_by=["record_date"])
        .groupBy("record_date", "log_partition")
        .agg(
            count("*").alias("record_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
