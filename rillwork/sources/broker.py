"""Read and write logs as Kafka topics. Requires Spark's ``spark-sql-kafka-0-10`` package.

A broker URI has the form ``kafka://host:port[,host:port][?option=value&...]``. Options are passed to Spark's
connector, for example ``maxOffsetsPerTrigger=1000000`` or ``kafka.security.protocol=SSL``.

``dump:<folder>`` refers to raw records exported from a broker or staged for import into one, stored as Parquet
files with the connector's schema. They are decoded and encoded in the same way, and need no extra package.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    assert_true,
    col,
    concat,
    conv,
    format_string,
    length,
    lit,
    make_valid_utf8,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rillwork.functions.text import hashed_name, matches
from rillwork.operators.errors import OnError
from rillwork.operators.records import KEY_COL, first_match, merge
from rillwork.sources.files import Folder
from rillwork.sources.keyed_json import CORRUPT, decode
from rillwork.sources.schemas import SCHEMAS

RAW_SCHEMA = "topic string, key binary, value binary, partition int, offset bigint, timestamp timestamp"
DUMP = "dump:"

# Offsets are only unique per partition. Reserving low bits for the partition makes ``seq`` unique and preserves order.
_MAX_PARTITIONS = 2**16


@dataclass(frozen=True)
class WireFormat:
    """The mapping between a log's columns and Kafka records.

    ``key`` is the column stored in the record key. The other columns are the fields of a JSON value, with
    ``renamed`` mapping column names to wire names. The exceptions are ``payload`` and ``line``, which hold the
    value as a string, and ``counter``, which holds it as a big-endian long.
    """

    topics: tuple[str, ...]
    key: str | None = None
    renamed: dict[str, str] = field(default_factory=dict)


WIRE_FORMATS = {
    "pulse_events": WireFormat(
        ("pulse-events",), "patient_id", {"event_time": "timestamp"}
    ),
    "body_temp_events": WireFormat(
        ("body-temp-events",), "patient_id", {"event_time": "timestamp"}
    ),
    "score_events": WireFormat(("score-events",)),
    "players": WireFormat(("players",), "player_id"),
    "products": WireFormat(("products",), "product_id"),
    "player_counters": WireFormat(("player-counters",), "player_id"),
    "game_scores": WireFormat(("game-scores",), "game_key"),
    "order_events": WireFormat(("orders-topic",), "order_id"),
    "payment_events": WireFormat(("payments-topic",), "payment_id"),
    "tweets": WireFormat(("tweets",), KEY_COL),
    "model_records": WireFormat(("input-topic-1", "input-topic-2"), KEY_COL),
    "topic_lines": WireFormat(("users",)),
}


def is_broker(source: str) -> bool:
    """Return whether the source is a Kafka broker or dump rather than a directory of logs."""
    return source.startswith(("kafka://", DUMP))


def is_rate_limited(source: str) -> bool:
    """Return whether a Kafka source sets ``maxOffsetsPerTrigger``, so a micro-batch may leave records unread."""
    return source.startswith("kafka://") and "maxoffsetspertrigger" in map(
        str.lower, _kafka_options(source)
    )


def subscribe(
    reader: DataFrameReader | DataStreamReader, broker: str, topics: Sequence[str]
) -> DataFrame:
    """Read raw records from the given topics, starting at the earliest offset by default."""
    if broker.startswith(DUMP):
        return _read_dump(reader, broker).filter(col("topic").isin(*topics))
    options = {
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        **_kafka_options(broker),
    }
    return reader.format("kafka").load(**options)


def consume(
    reader: DataFrameReader | DataStreamReader, broker: str, logs: Sequence[str]
) -> DataFrame:
    """Read raw records from all topics of the given logs."""
    return subscribe(
        reader, broker, [topic for log in logs for topic in WIRE_FORMATS[log].topics]
    )


def produce(df: DataFrame, broker: str) -> None:
    """Write a batch's ``topic``, ``key`` and ``value``. Delivery is at-least-once: a retried batch is sent again."""
    writer = df.select("topic", "key", "value").write.mode("append")
    if broker.startswith(DUMP):
        # Spark doesn't support concurrent writers in one directory, and a dump may have several producers.
        writer.parquet(f"{broker.removeprefix(DUMP)}/{uuid.uuid4().hex}")
    else:
        writer.format("kafka").save(**_kafka_options(broker))


def read_dump_as_text(spark: SparkSession, broker: str) -> DataFrame:
    """Read a dump's ``topic``, ``key`` and ``value`` as strings. The result is empty if nothing was produced yet."""
    exists = Folder(spark, broker.removeprefix(DUMP)).exists()
    raw_df = (
        _read_dump(spark.read, broker)
        if exists
        else spark.createDataFrame([], RAW_SCHEMA)
    )
    return raw_df.select(
        "topic",
        *[
            make_valid_utf8(raw_df[name].cast("string")).alias(name)
            for name in ("key", "value")
        ],
    )


def decode_log(
    raw_df: DataFrame, log: str, on_error: OnError = OnError.FAIL
) -> DataFrame:
    """Decode a log's raw records into its schema. Fail on or skip :func:`undecodable` records, per ``on_error``."""
    records_df, columns = _decode(raw_df, log)
    is_valid = col("reason").isNull()
    if OnError(on_error) is OnError.FAIL:
        error_message = format_string(
            "%s record in %s, partition %d, offset %d",
            "reason",
            "topic",
            "partition",
            "offset",
        )
        is_valid = assert_true(is_valid, error_message).isNull()
    return records_df.filter(is_valid).select(*columns)


def undecodable(raw_df: DataFrame, logs: Sequence[str]) -> DataFrame:
    """Return the logs' raw records that fail to decode, with a ``reason`` of ``bad_key`` or ``corrupt``."""
    output_cols = [
        "topic",
        "key",
        col("bytes").alias("value"),
        "partition",
        "offset",
        "timestamp",
        "reason",
    ]
    return merge(
        *[
            _decode(raw_df, log)[0]
            .filter(col("reason").isNotNull())
            .select(*output_cols)
            for log in logs
        ]
    )


def decode_long(column: str) -> Column:
    """Decode eight big-endian bytes as a signed long. Any other length yields null."""
    return when(length(column) == 8, conv(F.hex(column), 16, -10).cast("bigint"))


def _decode(raw_df: DataFrame, log: str) -> tuple[DataFrame, list[Column]]:
    """Return a log's raw records with a rejection ``reason`` (null if valid), and the log's column expressions."""
    wire_format = WIRE_FORMATS[log]
    schema = StructType.fromDDL(SCHEMAS[log])
    topic_index = array_position(lit(list(wire_format.topics)), col("topic")) - 1
    value_text = col("bytes").cast("string")
    has_value = col("bytes").isNotNull()
    columns = {
        "seq": (col("offset") * _MAX_PARTITIONS + col("partition"))
        * len(wire_format.topics)
        + topic_index,
        "log_partition": col("partition"),
        "record_ts": col("timestamp"),
        "topic": col("topic"),
        "tombstone": ~has_value,
        "payload": value_text,
        "line": value_text,
        "counter": decode_long("bytes"),
        "sentiment_label": lit(None),
    }
    error_conditions = {}
    if wire_format.key:
        columns[wire_format.key] = (
            col("key").cast("string").try_cast(schema[wire_format.key].dataType)
        )
        error_conditions["bad_key"] = (
            col("key").isNotNull() & columns[wire_format.key].isNull()
        )
    if "counter" in schema.names:
        error_conditions[CORRUPT] = has_value & columns["counter"].isNull()
    records_df = raw_df.filter(
        col("topic").isin(*wire_format.topics)
    ).withColumnRenamed("value", "bytes")

    json_fields = {
        column.name: column.dataType.simpleString()
        for column in schema
        if column.name not in columns
    }
    if json_fields:
        value_schema = ", ".join(
            f"{wire_format.renamed.get(name, name)} {dtype}"
            for name, dtype in json_fields.items()
        )
        records_df = decode(records_df.withColumn("payload", value_text), value_schema)
        error_conditions[CORRUPT] = col("outcome") == CORRUPT
        columns |= {
            name: col("value")[wire_format.renamed.get(name, name)]
            for name in json_fields
        }
    if not {"tombstone", "payload", "counter"} & set(schema.names):
        records_df = records_df.filter(has_value)
    typed_cols = [
        columns[column.name].cast(column.dataType).alias(column.name)
        for column in schema
    ]
    return records_df.withColumn("reason", first_match(error_conditions)), typed_cols


def to_producer_records(df: DataFrame, topic: Column, value: Column) -> DataFrame:
    """Convert keyed records to the format that :func:`produce` expects."""
    key = col(KEY_COL).cast("binary")
    return df.select(
        topic.alias("topic"), key.alias("key"), value.cast("binary").alias("value")
    )


def topic_name(destination_col: str, reserved: Sequence[str] = ()) -> Column:
    """Derive a topic name from a destination column.

    A name that is invalid in Kafka, already used by a log, or ``reserved`` is replaced by a hashed name.
    """
    is_reserved = col(destination_col).isin(
        [
            *reserved,
            *(
                topic
                for wire_format in WIRE_FORMATS.values()
                for topic in wire_format.topics
            ),
        ]
    )
    is_valid = (
        matches(destination_col, "[A-Za-z0-9][A-Za-z0-9._-]{0,248}") & ~is_reserved
    )
    return when(is_valid, col(destination_col)).otherwise(hashed_name(destination_col))


def with_schema_id(avro_bytes: Column, schema_id: int) -> Column:
    """Prefix Avro bytes with the schema registry header: a zero magic byte and the schema ID."""
    return concat(lit(b"\0" + schema_id.to_bytes(4, "big")), avro_bytes)


def _read_dump(reader: DataFrameReader | DataStreamReader, broker: str) -> DataFrame:
    return reader.schema(RAW_SCHEMA).parquet(
        broker.removeprefix(DUMP), recursiveFileLookup=True
    )


def _kafka_options(broker: str) -> dict[str, str]:
    uri = urlsplit(broker)
    return {"kafka.bootstrap.servers": uri.netloc, **dict(parse_qsl(uri.query))}
