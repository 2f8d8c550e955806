"""All tweets in this file are synthetic test data."""

import json

import pytest
from pyspark.sql.functions import lit, posexplode, regexp_extract_all

from rillwork.operators.language import SCORE_COLUMNS, batch_translator
from rillwork.plans.tweets import ingest, languages, models, sentiment
from rillwork.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    run_reference_sql,
    read_job_output,
    collect_sorted_rows,
)


def tweet(text, label=None, **fields):
    payload = {
        "CreatedAt": 1000,
        "Id": 7,
        "Lang": "en",
        "Retweet": False,
        "Text": text,
        **fields,
    }
    return {"payload": json.dumps(payload), "sentiment_label": label}


def test_publishes_mentions_as_avro_and_quarantines_invalid_tweets(
    spark, source, config
):
    tweets = [
        tweet("Bitcoin up, not sure about #ethereum"),
        tweet("bitcoin", Retweet=True),
        tweet("bitcoin, again"),
        tweet("mehr Bitcoin", Lang="de"),
        tweet("bitcoin", Lang=None),
        {"payload": "not json"},
    ]
    source.append("tweets", tweets)
    mentions = sentiment.publish_crypto_sentiment(spark, source.path, config)

    mention_rows = collect_sorted_rows(mentions, "seq", "token_index", "entity")
    assert mention_rows == [(1, 0, "bitcoin"), (1, 5, "ethereum"), (4, 2, "bitcoin")]
    assert collect_sorted_rows(mentions.filter("seq = 4"), "text") == [
        ("Translated: mehr Bitcoin",)
    ]
    avro_df = Table(
        spark, f"{config.output}/crypto-sentiment", sentiment.ENTITY_SENTIMENT.layout
    ).read()
    assert collect_sorted_rows(avro_df) == collect_sorted_rows(
        mentions.drop("seq", "token_index")
    )
    assert collect_sorted_rows(read_job_output(spark, config, "quarantine")) == [
        (5, tweets[4]["payload"], "missing_lang"),
        (6, "not json", "corrupt"),
    ]


def test_placeholder_scores_are_in_range_and_deterministic(spark, odd_logs):
    first_run, second_run = (
        collect_sorted_rows(sentiment.score_entities(spark, odd_logs), *SCORE_COLUMNS)
        for _ in range(2)
    )
    assert first_run == second_run
    assert all(0 <= score < 1 for scores in first_run for score in scores)
    assert len(set(first_run)) > len(first_run) / 2


def test_custom_extractor_can_return_zero_or_more_rows_per_tweet(spark, source):
    def extract_numbers(df):
        matches = posexplode(regexp_extract_all("text", lit(r"\d+"), 0)).alias(
            "token_index", "entity"
        )
        return df.select("*", matches).withColumns(
            {name: lit(0.25) for name in SCORE_COLUMNS}
        )

    source.append("tweets", [tweet("none"), tweet("12 or 345")])
    entities = sentiment.score_entities(spark, source.path, extractor=extract_numbers)
    assert collect_sorted_rows(entities, "seq", "entity", "salience") == [
        (2, "12", 0.25),
        (2, "345", 0.25),
    ]


def test_translation_client_receives_deduplicated_foreign_texts(spark, source):
    def create_client():
        return lambda texts, language, target: [
            f"{text} {language}>{target} of {len(texts)}" for text in texts
        ]

    texts = [
        ("hola", "es"),
        ("hallo", "de"),
        ("hola", "es"),
        ("", "es"),
        ("hello", "en"),
    ]
    source.append("tweets", [tweet(text, Lang=language) for text, language in texts])
    result = languages.translate_tweets(
        spark, source.path, translator=batch_translator(create_client), target="de"
    )
    assert collect_sorted_rows(result, "seq", "translated", "text") == [
        (1, True, "hola es>de of 2"),
        (2, False, "hallo"),
        (3, True, "hola es>de of 2"),
        (4, True, " es>de of 2"),
        (5, True, "hello en>de of 1"),
    ]


def test_ingest_maps_payload_fields_to_column_names(spark, source, config):
    source.append(
        "tweets", [tweet("hi", Id=2**63 - 1, User={"Id": 1}), tweet("hi", Id="unknown")]
    )
    result = ingest.ingest_tweets(
        spark, source.path, config, columns={"Text": "body", "Id": "tweet_id"}
    )
    assert (result.columns, collect_sorted_rows(result)) == (
        ["seq", "body", "tweet_id"],
        [(1, "hi", 2**63 - 1)],
    )
    assert collect_sorted_rows(
        read_job_output(spark, config, "quarantine"), "seq", "reason"
    ) == [(2, "corrupt")]


def test_streaming_language_split_matches_reference_sql(spark, odd_logs):
    assert_matches_sql(
        languages.split_by_language(spark, odd_logs, streaming=True),
        odd_logs,
        "split_by_language",
    )


def test_printing_does_not_affect_records_or_counts(spark, source, config):
    source.append(
        "tweets", [tweet("hola", Lang="es"), tweet("hi"), tweet("hi", Retweet=True), {}]
    )
    counts = languages.trace_non_english(
        spark, source.path, config, printed=["read", "non-english"]
    )
    assert dict(collect_sorted_rows(counts)) == {
        "read": 4,
        "decoded": 3,
        "original": 2,
        "non-english": 1,
    }
    assert collect_sorted_rows(
        read_job_output(spark, config, "non-english"), "seq", "text"
    ) == [(1, "hola")]


def test_saved_sentiment_model_is_accurate_and_scores_entities(
    spark, sample_logs, source, config
):
    scored_df = models.score_sentiment(spark, sample_logs, config)
    labels = spark.read.parquet(f"{sample_logs}/tweets.parquet").select(
        "seq", "sentiment_label"
    )
    held_out_rows = collect_sorted_rows(
        scored_df.filter("held_out").join(labels.dropna(), "seq"),
        "predicted_label",
        "sentiment_label",
    )
    ((model_path, held_out_count, accuracy),) = collect_sorted_rows(
        read_job_output(spark, config, "model")
    )

    assert (
        scored_df.count()
        == run_reference_sql(sample_logs, "ingest_tweets")
        .select(["id", "text"])
        .drop_null()
        .num_rows
    )
    assert (held_out_count, accuracy) == (
        len(held_out_rows),
        pytest.approx(sum(a == b for a, b in held_out_rows) / len(held_out_rows)),
    )
    assert accuracy >= 0.8

    text = "great happy superb bitcoin " + "so " * 20 + "hate gloomy weak #Gas bitcoin"
    source.append("tweets", [tweet(text), tweet("nothing named")])
    entities = models.enrich_with_model(spark, source.path, model_path=model_path)
    (_, _, positive_score, salience), (_, hashtag, negative_score, _), _ = (
        collect_sorted_rows(entities, "token_index", "entity", *SCORE_COLUMNS[::2])
    )
    assert positive_score > 0.5 and negative_score < -0.5
    assert (hashtag, salience) == ("gas", pytest.approx(2 / 3))

    def create_client():
        return lambda texts, *_: [
            text.replace("zorp", "great happy superb") for text in texts
        ]

    source.append("tweets", [tweet("zorp bitcoin", Lang="xx")])
    entities = models.enrich_with_model(
        spark,
        source.path,
        model_path=model_path,
        translator=batch_translator(create_client),
    )
    ((lang, entity, positive_score),) = collect_sorted_rows(
        entities.filter("translated"), "lang", "entity", SCORE_COLUMNS[0]
    )
    assert (lang, entity) == ("xx", "bitcoin") and positive_score > 0.5


def test_language_detection_is_accurate_and_covers_untagged_tweets(
    spark, sample_logs, config
):
    predictions = collect_sorted_rows(
        models.detect_languages(spark, sample_logs, config),
        "lang",
        "held_out",
        "predicted_lang",
    )
    training_langs = {
        lang
        for lang, held_out, _ in predictions
        if lang and len(lang) == 2 and lang.islower() and not held_out
    }
    is_correct = [
        lang == predicted
        for lang, held_out, predicted in predictions
        if held_out and lang in training_langs
    ]

    assert {predicted for _, _, predicted in predictions} == training_langs
    assert sum(is_correct) / len(is_correct) >= 0.97
    assert collect_sorted_rows(read_job_output(spark, config, "model"), "accuracy") == [
        (pytest.approx(sum(is_correct) / len(is_correct)),)
    ]


def test_held_out_tweets_are_excluded_from_training(spark, source):
    source.append("tweets", [tweet("fine", label=1, Id=10)])
    assert collect_sorted_rows(models.score_sentiment(spark, source.path)) == [
        (1, 10, True, 0.5, 1)
    ]
    assert collect_sorted_rows(models.detect_languages(spark, source.path)) == [
        (1, "en", True, None)
    ]


def test_sentiment_model_trains_on_single_blank_example(spark, source):
    source.append("tweets", [tweet("", label=0), tweet("fine", label=1, Id=10)])
    assert (
        collect_sorted_rows(
            models.score_sentiment(spark, source.path),
            "sentiment_score",
            "predicted_label",
        )
        == [(0.0, 0)] * 2
    )
