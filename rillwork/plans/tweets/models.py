"""Train models on tweets to replace the placeholders. Tweets with IDs divisible by 5 form the held-out test set."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from rillwork.functions.text import matches
from rillwork.operators.classifier import (
    WORD_PIECE_PATTERN,
    WORD_PATTERN,
    TextClassifier,
)
from rillwork.operators.language import (
    SCORE_COLUMNS,
    Translator,
    model_extractor,
    translate,
)
from rillwork.operators.records import filter_not_null
from rillwork.plans.tweets.ingest import LOG, decode_tweets
from rillwork.plans.tweets.sentiment import CURRENCIES
from rillwork.session import cached
from rillwork.streaming.job import Job, JobConfig

POSITIVE = "1"


def score_sentiment(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Train a sentiment classifier on hand-labelled tweets and predict each tweet's probability of being positive.

    The ``model`` table records the saved model's path and its accuracy on the held-out tweets.
    """
    classifier, predictions = _train_and_predict(
        Job(spark, source, config), _sentiment_label(), WORD_PATTERN
    )
    score = classifier.chance_of(POSITIVE)
    return predictions.select(
        "seq",
        "id",
        "held_out",
        score.alias("sentiment_score"),
        (score >= 0.5).cast("int").alias("predicted_label"),
    )


def detect_languages(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Train a classifier on tweets tagged with a two-letter language code and predict each tweet's language.

    The ``model`` table records the saved model's path and its accuracy on the held-out tweets.
    """
    label = when(matches("lang", "[a-z]{2}"), col("lang"))
    _, predictions = _train_and_predict(
        Job(spark, source, config), label, WORD_PIECE_PATTERN
    )
    return predictions.select(
        "seq", "lang", "held_out", col("predicted").alias("predicted_lang")
    )


def enrich_with_model(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    model_path: str = "",
    translator: Translator | None = None,
    names: Sequence[str] = CURRENCIES,
) -> DataFrame:
    """Score each hashtag and each mention of ``names`` by applying a sentiment model to the surrounding words.

    Loads the model that :func:`score_sentiment` saved at ``model_path``. If no path is given, trains one on the
    labelled tweets of all languages. If a ``translator`` is given, tweets are first translated into English, as
    indicated by the ``translated`` column.
    """
    job = Job(spark, source, config)
    tweets = _read_labelled_tweets(job, _sentiment_label())
    tweets = (
        translate(tweets, translator)
        if translator
        else tweets.withColumn("translated", lit(False))
    )
    with cached(tweets):
        classifier = (
            TextClassifier.load(model_path)
            if model_path
            else TextClassifier.train(_filter_training_examples(tweets))
        )
        entities = model_extractor(classifier, POSITIVE, names)(tweets)
        entity_scores = entities.select(
            "seq", "token_index", "id", "lang", "translated", "entity", *SCORE_COLUMNS
        )
        return job.publish(entity_scores, "entities")


def _sentiment_label() -> Column:
    return when(
        col("sentiment_label").isin(0, 1), col("sentiment_label").cast("string")
    )


def _read_labelled_tweets(job: Job, label: Column) -> DataFrame:
    tweets = filter_not_null(decode_tweets(job.read(LOG)), "id", "text")
    return tweets.select(
        "seq",
        "id",
        "lang",
        "text",
        label.alias("label"),
        (col("id") % 5 == 0).alias("held_out"),
    )


def _filter_training_examples(tweets: DataFrame) -> DataFrame:
    return filter_not_null(tweets, "label").filter(~col("held_out"))


def _train_and_predict(
    job: Job, label: Column, token_pattern: str
) -> tuple[TextClassifier, DataFrame]:
    """Train and save a model, store the saved model's predictions for all tweets, and report its accuracy."""
    model_path = None
    with cached(_read_labelled_tweets(job, label)) as tweets:
        classifier = TextClassifier.train(
            _filter_training_examples(tweets), token_pattern
        )
        if classifier.model is not None:
            model_path = f"{job.config.output}/saved-models/{uuid.uuid4().hex}"
            classifier.model.save(model_path)
            classifier = TextClassifier.load(model_path)
        predictions = job.publish(
            classifier.predict(tweets).drop("text"), "predictions"
        )
    test_predictions = filter_not_null(predictions, "label").filter("held_out")
    report = test_predictions.agg(
        lit(model_path).cast("string").alias("model_path"),
        count("*").alias("held_out_count"),
        avg((col("predicted") == col("label")).cast("double")).alias("accuracy"),
    )
    job.publish(report, "model")
    return classifier, predictions
