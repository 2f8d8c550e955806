"""Publish typed logs for downstream consumers as keyed JSON, Avro or rekeyed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, unix_millis

from rillwork.operators.errors import OnError, handle_bad_records
from rillwork.operators.records import KEY_COL, filter_not_null, select_key
from rillwork.operators.tables import value_unless_tombstone
from rillwork.sources.avro import AvroRecord
from rillwork.sources.keyed_json import decode, encode, schema_of
from rillwork.streaming.job import Job, JobConfig

SCORE_RECORD = AvroRecord(
    "Score",
    {
        "seq": "long",
        "created_at": "long",
        "player_id": "long",
        "product_id": "long",
        "score": "double",
    },
)


def publish_orders(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    streaming: bool = False
) -> DataFrame:
    """Publish orders as JSON keyed by order ID, with a tombstone (null payload) for each delete.

    Returns the published records with the values that a consumer decodes from them.
    """
    job = Job(spark, source, config)
    orders = job.read("order_events", streaming)
    fields = ["order_id", "customer_id", "amount", "status"]
    published = job.publish(
        encode(orders, value_unless_tombstone(fields), "order_id"), "orders-topic"
    )
    decoded = decode(published, schema_of(orders, fields))
    return decoded.select(
        "seq", KEY_COL, "payload", "value.customer_id", "value.amount", "value.status"
    )


def export_scores(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    on_error: OnError = OnError.SKIP
) -> DataFrame:
    """Export scores as Avro files and return the exported rows. Rows that violate the schema are quarantined.

    The schema of the files in ``scores-avro`` has no nullable fields, so consumers need no null checks. Missing
    values are never filled with defaults.
    """
    job = Job(spark, source, config, on_error)
    scores = job.read("score_events").withColumn("created_at", unix_millis("record_ts"))
    valid_scores = handle_bad_records(
        scores, SCORE_RECORD.violation(), job.table("quarantine").replace, on_error
    )
    avro_table = job.table("scores-avro", SCORE_RECORD.layout)
    avro_table.replace(SCORE_RECORD.project(valid_scores))
    return avro_table.read()


def key_scores_by_player(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    partitions: int = 16
) -> DataFrame:
    """Publish the unkeyed scores as a topic keyed by player, and return the record count per key.

    Records with the same key go to the same ``log_partition`` directory, in order. A large partition is written by
    multiple tasks, with each file holding a consecutive range of ``seq``.
    """
    job = Job(spark, source, config)
    keyed_scores = select_key(
        filter_not_null(job.read("score_events"), "player_id"), "player_id"
    )
    partitioned = keyed_scores.withColumn(
        "log_partition", pmod(F.hash(KEY_COL), lit(partitions))
    )
    return (
        job.publish(
            partitioned.orderBy("log_partition", "seq"),
            "scores-by-player",
            partition_by=["log_partition"],
        )
        .groupBy(KEY_COL)
        .agg(
            count("*").alias("record_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
