"""User-defined topics with a configurable location, key type, value schema and ordering column."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, try_validate_utf8, when
from pyspark.sql.types import BinaryType

from rillwork.operators import validate_choice
from rillwork.operators.records import KEY_COL, first_match
from rillwork.operators.tables import TOMBSTONE_COL
from rillwork.sources import broker
from rillwork.sources.keyed_json import decode
from rillwork.sources.logs import stream_files

PRIMITIVE_VALUE_TYPES = ("string", "bigint")


@dataclass(frozen=True)
class Topic:
    """A log of keyed records.

    Attributes:
        location: a Parquet file, a directory receiving Parquet files, or a broker with a topic of this ``name``.
        key_type: ``string``, ``int``, ``bigint`` or ``binary``. Numbers stored as text or bytes are parsed as base 10.
        value_schema: ``string``, ``bigint``, or the DDL schema of a JSON object, e.g. ``k bigint, tags array<string>``.
            A ``bigint`` stored as binary must be eight big-endian bytes.
        key, value, order: the source columns for the key, value and offset. ``key`` is None for an unkeyed topic.
        columns: the schema of the source files. Required only for a directory that has no files yet.
    """

    name: str
    location: str
    key_type: str = "string"
    value_schema: str = "string"
    key: str | None = "key"
    value: str = "value"
    order: str = "offset"
    columns: str | None = None

    def __post_init__(self):
        validate_choice(
            "a key type", self.key_type, ("string", "int", "bigint", "binary")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a batch of ``seq``, ``record_key``, ``value`` and ``tombstone``, which marks a null value.

        If decoding fails, ``reason`` is ``bad_key`` or ``bad_value``, and ``raw`` holds the original key and value.
        """
        if broker.is_broker(self.location):
            return self._decode(
                broker.subscribe(spark.read, self.location, [self.name])
            )
        return self._decode(self._stored(spark))

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the topic as a stream, with the same columns as :meth:`read`."""
        if broker.is_broker(self.location):
            return self._decode(
                broker.subscribe(spark.readStream, self.location, [self.name])
            )
        return self._decode(
            stream_files(
                spark, self.location, self._stored(spark).schema, files_per_batch
            )
        )

    def _stored(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(self.columns) if self.columns else spark.read
        return reader.parquet(self.location).select(
            *dict.fromkeys(filter(None, [self.order, self.key, self.value]))
        )

    def _decode(self, raw_df: DataFrame) -> DataFrame:
        key = col(self.key) if self.key else lit(None).cast("string")
        records_df = raw_df.select(
            col(self.order).cast("bigint"), key, self.value
        ).toDF("seq", "key", "stored")
        if self.value_schema not in PRIMITIVE_VALUE_TYPES:
            records_df = decode(
                records_df.withColumn("payload", _decode_utf8("stored")),
                self.value_schema,
            )
        elif (
            self.value_schema == "bigint"
            and records_df.schema["stored"].dataType == BinaryType()
        ):
            records_df = records_df.withColumn("value", broker.decode_long("stored"))
        else:
            records_df = records_df.withColumn(
                "value", _decode_utf8("stored").try_cast(self.value_schema)
            )

        key_text = (
            col("key").cast("string")
            if self.key_type == "binary"
            else _decode_utf8("key")
        )
        typed_key = key_text.try_cast(self.key_type)
        has_value = col("stored").isNotNull()
        is_bad_key = col("key").isNotNull() & typed_key.isNull()
        is_bad_value = has_value & col("value").isNull()
        reason = first_match({"bad_key": is_bad_key, "bad_value": is_bad_value})
        raw_record = when(
            reason.isNotNull(), struct("key", col("stored").alias("value"))
        )
        decoded_df = records_df.select(
            "seq", typed_key, "value", ~has_value, reason, raw_record
        )
        return decoded_df.toDF("seq", KEY_COL, "value", TOMBSTONE_COL, "reason", "raw")


def _decode_utf8(column: str) -> Column:
    return try_validate_utf8(col(column).cast("string"))
