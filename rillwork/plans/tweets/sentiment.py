"""Entity-level sentiment analysis of tweets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rillwork.operators.errors import OnError, missing_value_reason, handle_bad_records
from rillwork.operators.language import (
    SCORE_COLUMNS,
    Extractor,
    Translator,
    placeholder_extractor,
    placeholder_translator,
    translate,
)
from rillwork.operators.records import filter_not, filter_not_null
from rillwork.plans.tweets.ingest import COLUMNS, LOG, decode_tweets, with_tweet_fields
from rillwork.sources.avro import AvroRecord
from rillwork.sources.keyed_json import OK
from rillwork.sources.logs import read_log
from rillwork.streaming.job import Job, JobConfig, MicroBatch

# Currencies tracked by default.
CURRENCIES = ("bitcoin", "ethereum")

SENTIMENT_TOPIC = "crypto-sentiment"

# Avro schema expected by consumers of the sentiment topic.
ENTITY_SENTIMENT = AvroRecord(
    "EntitySentiment",
    {
        "created_at": "long",
        "id": "long",
        "entity": "string",
        "text": "string",
        "sentiment_score": "double",
        "sentiment_magnitude": "double",
        "salience": "double",
    },
)


def score_entities(
    spark: SparkSession, source: str, *, extractor: Extractor = placeholder_extractor
) -> DataFrame:
    """Return one scored row per entity in each tweet with a non-null creation time, ID and text.

    The default ``extractor`` is a placeholder that treats every token as an entity and assigns dummy scores. Pass
    ``model_extractor`` or a custom function for real scores.
    """
    tweets = filter_not_null(
        decode_tweets(read_log(spark, source, LOG)), "created_at", "id", "text"
    )
    entities = extractor(tweets.select("seq", "created_at", "id", "text"))
    return entities.select(
        "seq", "token_index", "created_at", "id", "entity", *SCORE_COLUMNS
    )


def currency_mentions(
    tweets: DataFrame,
    translator: Translator = placeholder_translator,
    extractor: Extractor = placeholder_extractor,
    currencies: Sequence[str] = CURRENCIES,
) -> DataFrame:
    """Translate original tweets into English and return one scored row per currency mention."""
    entities = extractor(translate(filter_not(tweets, "retweet"), translator))
    return entities.filter(col("entity").isin(*currencies))


def publish_crypto_sentiment(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    translator: Translator = placeholder_translator,
    extractor: Extractor = placeholder_extractor,
    currencies: Sequence[str] = CURRENCIES,
    on_error: OnError = OnError.SKIP,
) -> DataFrame:
    """Publish one Avro sentiment record per currency mention in the tweet stream.

    Records are written to ``crypto-sentiment``. Returns the ``mentions`` table, which holds the same records with their
    source ``seq`` and ``token_index``. Payloads that do not decode to complete tweets go to ``quarantine``.
    """

    def process_batch(batch: MicroBatch) -> None:
        quarantine = batch.table("quarantine").append
        tweets = handle_bad_records(
            batch.keep(batch.rows),
            _rejection_reason(),
            quarantine,
            on_error,
            ["seq", "payload"],
        )
        scored_mentions = currency_mentions(tweets, translator, extractor, currencies)
        mentions = batch.keep(
            scored_mentions.select("seq", "token_index", *ENTITY_SENTIMENT.fields)
        )
        batch.table(SENTIMENT_TOPIC, ENTITY_SENTIMENT.layout).append(
            ENTITY_SENTIMENT.project(mentions)
        )
        batch.table("mentions").append(mentions)

    job = Job(spark, source, config)
    decoded = with_tweet_fields(job.stream(LOG).select("seq", "payload"))
    rejected_payload = when(_rejection_reason().isNotNull(), col("payload"))
    job.each_batch(
        decoded.withColumn("payload", rejected_payload), "mentions", process_batch
    )
    return job.table("mentions").read()


def _rejection_reason() -> Column:
    return when(col("outcome") != OK, col("outcome")).otherwise(
        missing_value_reason(*COLUMNS.values())
    )
