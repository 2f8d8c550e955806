"""Jobs that live between broker topics, for consumers that read their results from the broker."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.avro.functions import to_avro

from rillwork.operators.records import KEY_COL, merge, filter_not_null, route
from rillwork.plans.records import model
from rillwork.plans.records.routing import UNKNOWN_COUNTRY
from rillwork.plans.topics.greeting import greet_users
from rillwork.plans.tweets import ingest
from rillwork.plans.tweets.sentiment import (
    ENTITY_SENTIMENT,
    SENTIMENT_TOPIC,
    currency_mentions,
)
from rillwork.plans.vitals.alerts import monitor_patients
from rillwork.sources import broker
from rillwork.sources.keyed_json import to_payload
from rillwork.streaming.job import Job, JobConfig
from rillwork.streaming.topics import Sink

# The topics to which jobs produce by default. No record may choose one of them by its key.
OUTPUT_TOPICS = (
    SENTIMENT_TOPIC,
    "greetings",
    "alerts",
    "order-payment-results",
    "customer-summaries-topic",
)


def build_output_records(incoming: DataFrame, schema_id: int = 0) -> DataFrame:
    """What to produce for raw tweets and model records: currency sentiment, and each model under its country.

    Sentiment keeps its tweet's key. It is JSON, or Avro if ``schema_id`` is the id that a schema registry gave
    to ``ENTITY_SENTIMENT``; that needs Spark's ``spark-avro`` package.
    """
    tweets = filter_not_null(
        ingest.decode_tweets(broker.decode_log(incoming, ingest.LOG)),
        *ingest.COLUMNS.values(),
    )
    record = struct(*ENTITY_SENTIMENT.fields)
    if schema_id:
        value = broker.with_schema_id(
            to_avro(record, ENTITY_SENTIMENT.schema_json), schema_id
        )
    else:
        value = to_payload(record)
    sentiment = broker.to_producer_records(
        currency_mentions(tweets), lit(SENTIMENT_TOPIC), value
    )

    routed = route(
        model.decode_models(broker.decode_log(incoming, model.LOG)),
        KEY_COL,
        UNKNOWN_COUNTRY,
    )
    return merge(
        sentiment,
        broker.to_producer_records(
            routed, broker.topic_name("destination", OUTPUT_TOPICS), col("payload")
        ),
    )


def relay_topics(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    target: str = "",
    schema_id: int = 0,
) -> DataFrame | None:
    """Consume tweets and model records from the broker ``source``, and produce the results to ``target``.

    Sentiment goes to ``crypto-sentiment``, and each model record to the topic of its country. A broker takes no
    transactions from Spark, so a batch that fails midway is sent again. The target is by default the same live broker,
    or else the dump ``produced`` in the output folder. A dump's records are returned as text.
    """
    job = Job(spark, source, config)
    target = target or _default_target(job)
    outgoing = build_output_records(
        broker.consume(spark.readStream, source, [ingest.LOG, model.LOG]), schema_id
    )
    job.deliver(
        outgoing.writeStream.foreachBatch(
            lambda records, _: broker.produce(records, target)
        ),
        "relay",
    )
    return (
        broker.read_dump_as_text(spark, target)
        if target.startswith(broker.DUMP)
        else None
    )


def produce_greetings_and_alerts(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    target: str = "",
) -> DataFrame | None:
    """Run the greeter and the patient monitor side by side, producing to ``greetings`` and ``alerts`` of ``target``.

    Greetings are plain text without a key, and alerts are JSON keyed by patient. The target and the result are those
    of :func:`relay_topics`. If one job fails, the other is stopped.
    """
    job = Job(spark, source, config)
    sink = Sink(target or _default_target(job))

    def run(part: Callable[..., DataFrame]) -> None:
        folders = {
            name: f"{getattr(job.config, name)}/{part.__name__}"
            for name in ("output", "state")
        }
        try:
            part(spark, source, replace(job.config, **folders), sink=sink)
        except Exception:
            job.config.stop.set()
            raise

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                inheritable_thread_target(spark)(run), [greet_users, monitor_patients]
            )
        )
    return (
        broker.read_dump_as_text(spark, sink.broker)
        if sink.broker.startswith(broker.DUMP)
        else None
    )


def _default_target(job: Job) -> str:
    is_live = broker.is_broker(job.source) and not job.source.startswith(broker.DUMP)
    return job.source if is_live else f"{broker.DUMP}{job.config.output}/produced"
