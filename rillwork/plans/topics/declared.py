"""Maintain latest-value tables for user-declared topics."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, struct

from rillwork.operators.errors import OnError, handle_bad_records
from rillwork.operators.records import KEY_COL, merge, filter_not_null
from rillwork.operators.tables import TOMBSTONE_COL
from rillwork.operators.totals import continue_totals, count_rows, max_of, total_by
from rillwork.sources.declared import PRIMITIVE_VALUE_TYPES, Topic
from rillwork.sources.keyed_json import to_payload
from rillwork.streaming.job import Job, JobConfig, MicroBatch

TABLES_DIR = "tables"


def maintain_tables(job: Job, topics: Sequence[Topic]) -> dict[str, DataFrame]:
    """Upsert each topic into ``tables/<name>`` as ``record_key``, ``last_offset``, ``value`` and ``update_count``.

    The current record for a key is the one with the highest offset across all batches. Ties go to a tombstone, then to
    the greater value. A tombstone deletes the key, but its update count resumes if the key reappears. Records with a
    null key are skipped. Records that cannot be decoded go to ``quarantine/<name>`` or fail the job.
    """
    names = [topic.name for topic in topics]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"declare one topic or more, each under its own name, not {names}"
        )

    def process_batch(batch: MicroBatch) -> None:
        for index, name in enumerate(names):
            records = batch.inputs[name].select(f"record_{index}.*")
            quarantine = batch.table(f"quarantine/{name}").append
            valid_records = handle_bad_records(
                records, col("reason"), quarantine, job.on_error, ["seq", "raw.*"]
            )
            _upsert_records(batch, name, filter_not_null(valid_records, KEY_COL))

    # Wrap each topic's columns in a separate struct, since column types differ between topics.
    streams = [topic.stream(job.spark, job.config.files_per_batch) for topic in topics]
    wrapped_streams = [
        stream.select(struct("*").alias(f"record_{index}"))
        for index, stream in enumerate(streams)
    ]
    job.each_batch(dict(zip(names, wrapped_streams)), TABLES_DIR, process_batch)
    return {
        name: job.keyed_table(f"{TABLES_DIR}/{name}", [KEY_COL]).read()
        for name in names
    }


def maintain_declared_tables(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    topics: Mapping[str, Mapping[str, str]] = MappingProxyType({}),
    on_error: OnError = OnError.SKIP,
) -> DataFrame:
    """Maintain the latest value per key in ``tables/<name>`` for each user-declared topic.

    ``topics`` maps each topic name to its declaration: ``key_type``, ``value_schema``, the source column names ``key``,
    ``value`` and ``order``, and an optional ``location`` (default ``<source>/<name>.parquet``). Returns the union of
    all tables, with keys and values formatted as strings.
    """
    declared = [
        Topic(name, **{"location": f"{source}/{name}.parquet", **fields})
        for name, fields in topics.items()
    ]
    tables = maintain_tables(Job(spark, source, config, on_error), declared)
    return merge(*[_format_as_text(topic, tables[topic.name]) for topic in declared])


def keep_shop_tables(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Maintain a shop's latest property per event type and latest order status per customer.

    Neither ``events`` nor ``orders`` is a built-in log, so this also serves as a template for declaring topics.
    """
    topics = {
        "events": {
            "key": "event_type",
            "order": "event_id",
            "value": "props",
            "value_schema": "k bigint",
        },
        "orders": {
            "key": "o_custkey",
            "key_type": "bigint",
            "order": "o_orderkey",
            "value": "o_orderstatus",
        },
    }
    return maintain_declared_tables(spark, source, config, topics=topics)


def _upsert_records(batch: MicroBatch, name: str, records: DataFrame) -> None:
    value_type = records.schema["value"].dataType
    sort_value = col("value")
    last_value = col("last.value")
    if "map<" in value_type.simpleString():
        # Map types are not orderable, so values that contain them are compared as JSON.
        sort_value = to_payload(sort_value)
        last_value = from_json(last_value, value_type)
    aggs = {
        "last": max_of(struct("seq", TOMBSTONE_COL, sort_value.alias("value"))),
        "update_count": count_rows(),
    }
    store = batch.store(f"keys/{name}", [KEY_COL])
    updates = batch.keep(
        continue_totals(
            store.lookup(records), total_by(records, [KEY_COL], aggs), [KEY_COL], aggs
        )
    )
    store.upsert(updates)
    cols = [
        col("last.seq").alias("last_offset"),
        last_value.alias("value"),
        "update_count",
        f"last.{TOMBSTONE_COL}",
    ]
    batch.keyed_table(f"{TABLES_DIR}/{name}", [KEY_COL]).upsert(
        updates.select(KEY_COL, *cols), deleted=TOMBSTONE_COL
    )


def _format_as_text(topic: Topic, table: DataFrame) -> DataFrame:
    """Format keys and values as strings: binary keys as hex, single-field structs unwrapped, other structs as JSON."""
    value = col("value")
    if topic.value_schema not in PRIMITIVE_VALUE_TYPES:
        fields = table.schema["value"].dataType.names
        value = value[fields[0]] if len(fields) == 1 else to_payload(value)
    return table.select(
        lit(topic.name).alias("topic"),
        (
            F.hex(KEY_COL)
            if topic.key_type == "binary"
            else col(KEY_COL).cast("string")
        ).alias(KEY_COL),
        "last_offset",
        value.cast("string").alias("current_value"),
        "update_count",
    )
