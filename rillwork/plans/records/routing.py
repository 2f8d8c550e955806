"""Streaming jobs that split one topic into several, or merge several into one."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rillwork.functions.text import matches
from rillwork.operators.records import (
    ENVELOPE_COLUMNS,
    KEY_COL,
    label_branches,
    merge,
    route,
)
from rillwork.plans.records.model import LOG, decode_models, read_published
from rillwork.streaming.job import Job, JobConfig
from rillwork.streaming.topics import publish_routed

# Fallback destination for records without a country.
UNKNOWN_COUNTRY = "unknown-country"


def branch_by_name(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Send each record to ``output-topic-<branch>`` for the first condition it meets, else to ``default``.

    By default the branches take one-line names that begin with an upper-case or a lower-case ASCII letter.
    """
    if conditions is None:
        conditions = {
            "uppercase": matches("name", "[A-Z].*"),
            "lowercase": matches("name", "[a-z].*"),
        }
    job = Job(spark, source, config)
    routed = label_branches(
        decode_models(job.stream(LOG)), conditions, "default", prefix="output-topic-"
    )
    return _publish_and_read_back(job, routed, "branches")


def route_by_country(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    fallback: str = UNKNOWN_COUNTRY,
) -> DataFrame:
    """Route each record to the destination named by its key, or to ``fallback`` if the key is blank.

    Each destination is a directory under ``countries`` created on first write, so new countries require no job
    changes and each consumer reads only its own country.
    """
    job = Job(spark, source, config)
    return _publish_and_read_back(
        job, route(decode_models(job.stream(LOG)), KEY_COL, fallback), "countries"
    )


def merge_topics(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    topics: Sequence[str] = ("input-topic-1", "input-topic-2"),
) -> DataFrame:
    """Read topics that share a schema as separate streams and publish their union to a single topic.

    Consumers then only need to read ``output-topic``. Records are not joined or deduplicated, and each is tagged
    with its ``source_topic``.
    """
    job = Job(spark, source, config)
    streams = [job.stream(LOG).filter(col("topic") == topic) for topic in topics]
    merged = decode_models(merge(*streams)).withColumnRenamed("topic", "source_topic")
    published = job.publish(
        merged.select(*ENVELOPE_COLUMNS, "source_topic", KEY_COL, "payload"),
        "output-topic",
    )
    output_fields = ["name", "int_field", "double_field"]
    return read_published(published, *output_fields).select(
        "seq", "source_topic", KEY_COL, *output_fields
    )


def _publish_and_read_back(job: Job, routed: DataFrame, table_name: str) -> DataFrame:
    published = publish_routed(
        job,
        routed.select(*ENVELOPE_COLUMNS, "destination", KEY_COL, "payload"),
        table_name,
    )
    return read_published(published, "name").select(
        "seq", "destination", KEY_COL, "name"
    )
