"""Split tweets by language and translate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillwork.operators.language import Translator, placeholder_translator, translate
from rillwork.operators.probes import Probes
from rillwork.operators.records import filter_not, label_branches, filter_not_null
from rillwork.plans.tweets.ingest import LOG, decode_tweets
from rillwork.sources.logs import read_log
from rillwork.streaming.job import Job, JobConfig
from rillwork.streaming.topics import publish_routed

ENGLISH = "en"


def split_by_language(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    streaming: bool = False
) -> DataFrame:
    """Publish original tweets to an English and a non-English branch, dropping those without a language.

    Retweets are also dropped because they duplicate existing content. Each branch is a directory under ``branches``,
    so only the non-English one needs translation.
    """
    job = Job(spark, source, config)
    originals = filter_not(decode_tweets(job.read(LOG, streaming)), "retweet")
    conditions = {
        "english": col("lang") == ENGLISH,
        "non-english": col("lang") != ENGLISH,
    }
    published = publish_routed(
        job, label_branches(originals, conditions, prefix="language-split-"), "branches"
    )
    return published.select(
        "seq", col("destination").alias("branch"), "id", "lang", "text"
    )


def translate_tweets(
    spark: SparkSession,
    source: str,
    *,
    translator: Translator = placeholder_translator,
    target: str = ENGLISH
) -> DataFrame:
    """Translate tweets with a non-null language and text into ``target``. ``lang`` keeps the source language.

    Tweets already in the target language skip the ``translator``. The default translator is a placeholder that only
    marks the text; use ``batch_translator`` to plug in a model or a service.
    """
    tweets = filter_not_null(
        decode_tweets(read_log(spark, source, LOG)), "lang", "text"
    )
    return translate(tweets, translator, target).select(
        "seq", "id", "lang", "translated", "text"
    )


def trace_non_english(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    printed: Sequence[str] = ()
) -> DataFrame:
    """Publish the non-English original tweets and return the record count after each pipeline step.

    The steps are ``read``, ``decoded``, ``original`` and ``non-english``; those in ``printed`` print their records.
    """
    job = Job(spark, source, config)
    probes = Probes(printed)
    records = probes.peek(job.read(LOG), "read")
    tweets = probes.peek(decode_tweets(records), "decoded")
    originals = probes.peek(filter_not(tweets, "retweet"), "original")
    job.publish(
        probes.peek(originals.filter(col("lang") != ENGLISH), "non-english"),
        "non-english",
    )
    return probes.report(spark)
