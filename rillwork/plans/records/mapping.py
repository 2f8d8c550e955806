"""Stateless filter and map jobs. Each runs in batch mode, or as a streaming query if ``streaming`` is set."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lower, upper

from rillwork.functions.text import words
from rillwork.operators.records import (
    ENVELOPE_COLUMNS,
    KEY_COL,
    flat_map,
    map_records,
    select_key,
)
from rillwork.plans.records.model import LOG, UNKNOWN, decode_models, read_published
from rillwork.streaming.job import Job, JobConfig
from rillwork.streaming.topics import publish_json

OUTPUT_TOPIC = "output-topic"


def filter_records(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    condition: Column | str = "int_field > 10",
    streaming: bool = False,
) -> DataFrame:
    """Publish the records that satisfy ``condition``, unchanged.

    Consumers of ``output-topic`` read only the records they need, with the original keys and payloads.
    ``condition`` is a Column or a SQL expression. Records for which it evaluates to null are dropped.
    """
    job = Job(spark, source, config)
    filtered = decode_models(job.read(LOG, streaming)).filter(condition)
    published = job.publish(
        filtered.select(*ENVELOPE_COLUMNS, KEY_COL, "payload"), OUTPUT_TOPIC
    )
    output_fields = ["name", "int_field", "double_field"]
    return read_published(published, *output_fields).select(
        "seq", KEY_COL, *output_fields
    )


def enrich_records(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    key: Column | None = None,
    value: Mapping[str, Column] | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Map each record to a new key and a value with a different schema.

    By default the key gets the suffix ``_enriched``, and the value holds the sum of the two numeric fields.
    """
    if key is None:
        key = concat(KEY_COL, lit("_enriched"))
    if value is None:
        value = {
            "name": lit("enriched-data"),
            "some_enriched_data": col("int_field") + col("double_field"),
        }
    job = Job(spark, source, config)
    mapped = map_records(decode_models(job.read(LOG, streaming)), value, key)
    return publish_json(job, mapped, OUTPUT_TOPIC, list(value)).select(
        "seq", KEY_COL, *value
    )


def rewrite_values(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    streaming: bool = False,
) -> DataFrame:
    """Uppercase each record's ``name`` and double its ``int_field`` after widening it to ``bigint``.

    This is the pattern for normalizing values while preserving keys. The new value has only these two fields.
    """
    job = Job(spark, source, config)
    value = {"name": upper("name"), "int_field": col("int_field").cast("bigint") * 2}
    mapped = map_records(decode_models(job.read(LOG, streaming)), value)
    return publish_json(job, mapped, OUTPUT_TOPIC, list(value)).select(
        "seq", KEY_COL, *value
    )


def key_by_name(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    streaming: bool = False,
) -> DataFrame:
    """Re-key records by ``name``, falling back to ``UNKNOWN`` if it is null or empty. Values are unchanged.

    This prepares a topic for counting or joining by name. The previous key is kept as ``old_key``.
    """
    job = Job(spark, source, config)
    models = decode_models(job.read(LOG, streaming)).withColumnRenamed(
        KEY_COL, "old_key"
    )
    rekeyed = select_key(models, "name", fallback=UNKNOWN)
    published = job.publish(
        rekeyed.select(*ENVELOPE_COLUMNS, KEY_COL, "old_key", "payload"), OUTPUT_TOPIC
    )
    return read_published(published, "name").select("seq", KEY_COL, "old_key", "name")


def explode_name_words(records: DataFrame) -> DataFrame:
    """Explode ``name`` into one record per word, preserving the key."""
    return flat_map(decode_models(records), words("name"), "name", "word_index")


def split_names(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    streaming: bool = False,
) -> DataFrame:
    """Publish one record per word in ``name``, preserving the original key.

    Names are split on whitespace, and ``word_index`` holds each word's position. Blank names produce no records.
    """
    job = Job(spark, source, config)
    published = publish_json(
        job,
        explode_name_words(job.read(LOG, streaming)),
        OUTPUT_TOPIC,
        ["name"],
        keep=["word_index"],
    )
    return published.select("seq", "word_index", KEY_COL, "name")


def key_by_word(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    streaming: bool = False,
) -> DataFrame:
    """Publish one record per word in ``name``, keyed by the lowercased word.

    The value preserves the original case. Counting ``output-topic`` by key then gives a word count.
    """
    job = Job(spark, source, config)
    records = explode_name_words(job.read(LOG, streaming))
    published = publish_json(
        job, records, OUTPUT_TOPIC, ["name"], key=lower("name"), keep=["word_index"]
    )
    return published.select("seq", "word_index", KEY_COL, "name")
