"""Decode the ``tweets`` log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rillwork.operators.errors import OnError, handle_bad_records
from rillwork.session import cached
from rillwork.sources.keyed_json import OK, corruption_reason, decode
from rillwork.streaming.job import Job, JobConfig

LOG = "tweets"

WIRE_SCHEMA = "CreatedAt bigint, Id bigint, Lang string, Retweet boolean, Text string"

# Maps JSON field names to output column names.
COLUMNS = {
    "CreatedAt": "created_at",
    "Id": "id",
    "Lang": "lang",
    "Retweet": "retweet",
    "Text": "text",
}


def with_tweet_fields(
    records: DataFrame, columns: Mapping[str, str] = COLUMNS
) -> DataFrame:
    """Add the decoding ``outcome`` and the tweet fields, which are null unless decoding succeeded."""
    fields = {column: col("value")[wire_name] for wire_name, column in columns.items()}
    return decode(records, WIRE_SCHEMA).withColumns(fields).drop("value")


def decode_tweets(records: DataFrame) -> DataFrame:
    """Return the successfully decoded records, with the payload replaced by the tweet fields."""
    return (
        with_tweet_fields(records)
        .filter(col("outcome") == OK)
        .drop("outcome", "payload")
    )


def ingest_tweets(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    columns: Mapping[str, str] = COLUMNS,
    on_error: OnError = OnError.SKIP,
) -> DataFrame:
    """Write the fields in ``columns`` to the typed ``tweets`` table and quarantine corrupt payloads.

    Downstream queries can then read columns without parsing JSON. ``columns`` maps case-sensitive JSON field names to
    column names. Missing fields are null, and unmapped fields are dropped.
    """
    job = Job(spark, source, config)
    decoded = with_tweet_fields(job.read(LOG), columns)
    bad_payload = when(corruption_reason().isNotNull(), col("payload"))
    with cached(
        decoded.select(
            "seq", "outcome", bad_payload.alias("payload"), *columns.values()
        )
    ) as tweets:
        valid = handle_bad_records(
            tweets,
            corruption_reason(),
            job.table("quarantine").replace,
            on_error,
            ["seq", "payload"],
        )
        return job.publish(
            valid.filter(col("outcome") == OK).select("seq", *columns.values()),
            "tweets",
        )
