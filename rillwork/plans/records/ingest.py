"""Ingestion of the record log into a typed table, with error policies for decoding and processing failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_entries, sort_array, try_multiply

from rillwork.operators.errors import OnError, try_evaluate, handle_bad_records
from rillwork.operators.records import ENVELOPE_COLUMNS, KEY_COL, merge
from rillwork.plans.records.model import (
    LOG,
    SCHEMA,
    decode_models,
    nullify_unknown_enum,
)
from rillwork.session import cached
from rillwork.sources.keyed_json import TOMBSTONE, corruption_reason, decode
from rillwork.streaming.job import Job, JobConfig


def ingest_models(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    on_error: OnError = OnError.SKIP,
) -> DataFrame:
    """Decode the log into the typed table ``models``; payloads that don't match the schema go to ``quarantine``.

    The table stores the map field as a map. The returned DataFrame has an array of entries sorted by key instead,
    so that rows can be compared and sorted.
    """
    job = Job(spark, source, config)
    records = job.read(LOG)
    with cached(decode(records, SCHEMA)) as decoded:
        valid_records = handle_bad_records(
            decoded,
            corruption_reason(),
            job.table("quarantine").replace,
            on_error,
            records.columns,
        )
        models = valid_records.select(
            "seq", KEY_COL, (col("outcome") == TOMBSTONE).alias("tombstone"), "value.*"
        )
        published = job.publish(nullify_unknown_enum(models), "models")
    entries = sort_array(map_entries("string_integer_map"))
    return published.withColumn("string_integer_map", entries).withColumnRenamed(
        "string_integer_map", "map_entries"
    )


def screen_records(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    on_error: OnError = OnError.SKIP,
) -> DataFrame:
    """Publish decodable records and tombstones; quarantine corrupt records or fail fast, per ``on_error``.

    Returns every record's decode outcome, including the payload for corrupt records.
    """
    job = Job(spark, source, config)
    quarantine = job.table("quarantine")
    with cached(decode(job.read(LOG), SCHEMA).drop("value")) as decoded:
        valid_records = job.publish(
            handle_bad_records(
                decoded, corruption_reason(), quarantine.replace, on_error
            ),
            "passed",
        )
    corrupt_records = quarantine.read().withColumnRenamed("payload", "bad_payload")
    return merge(valid_records, corrupt_records, fill=True).select(
        "seq", KEY_COL, "outcome", "bad_payload"
    )


def double_int_field() -> Column:
    """Double ``int_field`` using 32-bit arithmetic, reporting ``null_operand`` or ``overflow`` on failure."""
    doubled = try_multiply("int_field", lit(2))
    return try_evaluate(
        doubled,
        {"null_operand": col("int_field").isNull(), "overflow": doubled.isNull()},
    )


def transform_records(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    transform: Column | None = None,
    result: str = "doubled",
    on_error: OnError = OnError.SKIP,
) -> DataFrame:
    """Apply a transform to each record, skipping failed records or failing fast, per ``on_error``.

    Build ``transform`` with ``try_evaluate`` or ``try_udf``. Its output is written to ``results``, and failed
    records are written intact to ``failures``. Returns both, each row with either its ``result`` or its ``error``.
    """
    job = Job(spark, source, config)
    failures_table = job.table("failures")
    record_columns = [*ENVELOPE_COLUMNS, KEY_COL, "payload"]
    transform_expr = (double_int_field() if transform is None else transform).alias(
        "tried"
    )
    with cached(
        decode_models(job.read(LOG)).select(*record_columns, transform_expr)
    ) as transformed:
        succeeded = handle_bad_records(
            transformed,
            col("tried.error"),
            failures_table.replace,
            on_error,
            record_columns,
        )
        results = job.publish(
            succeeded.select(
                *ENVELOPE_COLUMNS, KEY_COL, col("tried.result").alias(result)
            ),
            "results",
        )
    failed = failures_table.read().withColumnRenamed("reason", "error")
    return merge(results, failed, fill=True).select("seq", KEY_COL, result, "error")
