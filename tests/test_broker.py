"""Tests for records in Spark's Kafka connector schema. No broker is started, and all records are synthetic."""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rillwork.operators.errors import OnError
from rillwork.plans.games.leaderboards import keep_leaderboards
from rillwork.plans.orders.customers import publish_customer_summaries
from rillwork.plans.topics.relay import (
    build_output_records,
    produce_greetings_and_alerts,
    relay_topics,
)
from rillwork.sources import broker
from rillwork.sources.schemas import SCHEMAS
from rillwork.streaming.topics import Sink
from tests.support import (
    START,
    create_df,
    iso_timestamp,
    read_job_output,
    collect_sorted_rows,
)


@pytest.fixture
def raw(spark):
    def create_raw_df(*records):
        rows = [
            (*record, index % 2, index // 2, START)
            for index, record in enumerate(records)
        ]
        return create_df(spark, broker.RAW_SCHEMA, rows)

    return create_raw_df


@pytest.fixture
def dump(raw, tmp_path):
    """Provide a function that appends records to a Parquet dump and returns its address."""

    def append_records(*records):
        raw(*records).write.mode("append").parquet(f"{tmp_path}/dump")
        return f"{broker.DUMP}{tmp_path}/dump"

    return append_records


def test_consumes_topics_from_earliest_offset_with_given_options():
    reader = Mock()
    broker.consume(
        reader,
        "kafka://a:9092,b:9092?maxOffsetsPerTrigger=5",
        ["tweets", "model_records"],
    )
    reader.format.assert_called_once_with("kafka")
    assert reader.format().load.call_args.kwargs == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "tweets,input-topic-1,input-topic-2",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }


@pytest.mark.parametrize("log", SCHEMAS)
def test_decoded_log_matches_declared_schema(raw, log):
    assert (
        broker.decode_log(raw(), log).schema.simpleString()
        == StructType.fromDDL(SCHEMAS[log]).simpleString()
    )


def test_keys_values_and_tombstones_are_decoded(raw):
    records = raw(
        ("players", b"1", b'{"id": 1, "name": "Ida"}'),
        ("players", b"1", None),
        ("player-counters", b"1", (-5).to_bytes(8, "big", signed=True)),
        ("player-counters", None, None),
        ("pulse-events", b"a", b'{"timestamp": "now"}'),
        ("pulse-events", b"a", None),
        ("tweets", b"\xff", b"not json"),
    )
    assert collect_sorted_rows(broker.decode_log(records, "players")) == [
        (0, 0, START, 1, "Ida", False),
        (1, 1, START, 1, None, True),
    ]
    assert collect_sorted_rows(
        broker.decode_log(records, "player_counters"), "player_id", "counter"
    ) == [(None, None), (1, -5)]
    assert collect_sorted_rows(
        broker.decode_log(records, "pulse_events"), "patient_id", "event_time"
    ) == [("a", "now")]
    assert collect_sorted_rows(
        broker.decode_log(records, "tweets"), "record_key", "payload"
    ) == [(b"\xff", "not json")]


def test_corrupt_typed_record_raises_with_topic_partition_and_offset(raw):
    with pytest.raises(
        Exception, match="corrupt record in players, partition 0, offset 0"
    ):
        broker.decode_log(raw(("players", b"1", b"{")), "players").count()


def test_relay_produces_sentiment_and_routes_records_to_valid_topics(raw):
    tweet = {
        "CreatedAt": 5,
        "Id": 7,
        "Lang": "en",
        "Retweet": False,
        "Text": "#Bitcoin",
    }
    keys = [b"Avia", None, b"a/b", b"tweets", b"crypto-sentiment"]
    input_df = raw(
        ("tweets", b"author", json.dumps(tweet).encode()),
        *[("input-topic-2", key, b"{}") for key in keys],
    )
    output_by_key = {
        key: (topic, value)
        for topic, key, value in collect_sorted_rows(build_output_records(input_df))
    }

    assert output_by_key[b"author"][0] == "crypto-sentiment"
    assert (
        json.loads(output_by_key[b"author"][1]).items()
        >= {"id": 7, "entity": "bitcoin", "text": "#Bitcoin"}.items()
    )
    assert (output_by_key[b"Avia"], output_by_key[None]) == (
        ("Avia", b"{}"),
        ("unknown-country", b"{}"),
    )
    assert output_by_key[b"a/b"][0].startswith("a_b_") and output_by_key[b"tweets"][
        0
    ].startswith("tweets_")
    assert output_by_key[b"crypto-sentiment"][0].startswith("crypto-sentiment_")


def test_relay_resumes_without_producing_duplicates(spark, dump, config):
    for key in (b"Avia", b"Borea"):
        output_df = relay_topics(spark, dump(("input-topic-1", key, b"{}")), config)
    assert collect_sorted_rows(output_df) == [
        ("Avia", "Avia", "{}"),
        ("Borea", "Borea", "{}"),
    ]


def test_invalid_key_or_payload_fails_job_or_is_quarantined(spark, dump, config):
    address = dump(
        ("players", b"1", b'{"id": 1, "name": "Ida"}'),
        ("products", b"7", b'{"id": 7, "name": "Darts"}'),
        ("score-events", None, b'{"player_id": 1, "product_id": 7, "score": 50}'),
        ("players", b"one", b'{"name": "Joe"}'),
        ("products", b"7", b"{"),
    )
    with pytest.raises(Exception, match="(bad_key|corrupt) record in"):
        keep_leaderboards(spark, address, config, on_error=OnError.FAIL)
    assert collect_sorted_rows(keep_leaderboards(spark, address, config)) == [
        (7, 1, 50.0, 1, "Ida", "Darts")
    ]
    assert collect_sorted_rows(
        read_job_output(spark, config, "undecodable"), "key", "value", "reason"
    ) == [
        (b"7", b"{", "corrupt"),
        (b"one", b'{"name": "Joe"}', "bad_key"),
    ]


def test_greetings_and_alerts_are_produced_once_in_their_own_formats(
    spark, source, config
):
    source.append("topic_lines", [{"topic": "users", "line": "Ida"}])
    source.append(
        "pulse_events",
        [
            {"patient_id": "a", "event_time": iso_timestamp(n / 2)}
            for n in [*range(100), 150]
        ],
    )
    source.append(
        "body_temp_events",
        [{"patient_id": "a", "event_time": iso_timestamp(30), "temperature": 102}],
    )
    for _ in range(2):
        (topic, key, alert), greeting = collect_sorted_rows(
            produce_greetings_and_alerts(spark, source.path, config)
        )
        assert (topic, key, json.loads(alert)["heart_rate"]) == ("alerts", "a", 100)
        assert greeting == ("greetings", None, "Hello Ida!")


def test_sink_writes_to_configured_topic_instead_of_output_directory(
    spark, source, tmp_path
):
    source.append("order_events", [{"customer_id": "c"}])
    sink = Sink(f"{broker.DUMP}{tmp_path}/produced", "spending")
    assert publish_customer_summaries(spark, source.path, sink=sink).count() == 0
    assert collect_sorted_rows(
        broker.read_dump_as_text(spark, sink.broker), "topic", "key"
    ) == [("spending", "c")]


def test_avro_values_are_framed_with_their_schema_id(spark):
    framed_df = spark.range(1).select(broker.with_schema_id(lit(b"\x02"), 258))
    assert collect_sorted_rows(framed_df) == [(b"\x00\x00\x00\x01\x02\x02",)]
