"""Publish DataFrames to output topics as keyed JSON records, and read them back as a consumer would."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from rillwork.functions import ColumnOrName
from rillwork.functions.text import safe_folder_name
from rillwork.operators.records import KEY_COL
from rillwork.sources.broker import to_producer_records, produce
from rillwork.sources.keyed_json import encode, decode_trusted_records, schema_of
from rillwork.streaming.job import Job, MicroBatch


@dataclass(frozen=True)
class Sink:
    """Destination of a job's main topic: its output directory, or a ``broker``, where ``topic`` can override the name.

    Spark's broker writes aren't transactional, so a batch that fails midway is resent (at-least-once delivery).
    """

    broker: str = ""
    topic: str = ""

    def append(self, batch: MicroBatch, name: str, df: DataFrame) -> None:
        """Publish a batch's ``record_key`` and ``payload``. With a broker, the output ``name`` stays empty."""
        if self.broker:
            produce(
                to_producer_records(df, lit(self.topic or name), col("payload")),
                self.broker,
            )
        batch.table(name).append(df.limit(0) if self.broker else df)


def publish_json(
    job: Job,
    df: DataFrame,
    topic: str,
    fields: Sequence[str],
    key: ColumnOrName = KEY_COL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Publish ``fields`` as JSON keyed by ``key``, and return the topic's records with those fields decoded."""
    published_df = job.publish(encode(df, struct(*fields), key, keep), topic)
    return decode_trusted_records(published_df, schema_of(df, fields))


def publish_routed(job: Job, df: DataFrame, name: str) -> DataFrame:
    """Publish records partitioned by ``destination``, in one pass and without a shuffle.

    Partition directories are created on first use. Their names are sanitized to prevent path injection;
    the original destination is preserved in the record.
    """
    return job.publish(
        df.withColumn("to", safe_folder_name("destination")), name, ["to"]
    ).drop("to")
