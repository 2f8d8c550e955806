"""Windowed counts of currency mentions and hashtags in tweets."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    timestamp_millis,
)

from rillwork.functions.text import hashtags, tokens
from rillwork.functions.times import HOUR, to_interval_string, window_start
from rillwork.operators.ranking import top_k
from rillwork.operators.records import filter_not, filter_not_null
from rillwork.plans.tweets.ingest import COLUMNS, LOG, decode_tweets
from rillwork.plans.tweets.languages import ENGLISH
from rillwork.plans.tweets.sentiment import CURRENCIES
from rillwork.sources.logs import read_log
from rillwork.streaming.job import Job, JobConfig

_LAST_MILLISECOND_OF_9999 = 253_402_300_799_999


def count_mentions_hourly(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    currencies: Sequence[str] = CURRENCIES,
) -> DataFrame:
    """Maintain counts of currency mentions in original tweets, grouped by currency and UTC creation hour.

    ``hourly-mentions`` tracks mention volume without translation or scoring. It counts mentions, tweets with a
    mention, and non-English tweets with a mention. Late tweets are always counted.
    """
    job = Job(spark, source, config)
    tweets = filter_not(
        filter_not_null(decode_tweets(job.stream(LOG)), *COLUMNS.values()), "retweet"
    )
    tokenized = tweets.filter(
        col("created_at").between(0, _LAST_MILLISECOND_OF_9999)
    ).select(
        window_start(timestamp_millis("created_at"), HOUR).alias("hour_start"),
        "lang",
        tokens("text").alias("tokens"),
    )
    mentions = tokenized.withColumn(
        "entity", explode(array_intersect("tokens", lit(list(currencies))))
    )
    counts = mentions.groupBy("entity", "hour_start").agg(
        F.sum(F.size("tokens") - F.size(array_remove("tokens", col("entity")))).alias(
            "mention_count"
        ),
        count("*").alias("tweet_count"),
        count_if(col("lang") != ENGLISH).alias("non_english_count"),
    )
    return job.upsert(counts, "hourly-mentions", ["entity", "hour_start"])


def trending_hashtags(
    spark: SparkSession,
    source: str,
    *,
    size: timedelta = 6 * HOUR,
    advance: timedelta = HOUR,
    places: int = 3,
) -> DataFrame:
    """Return the top hashtags per sliding window by original tweet count, breaking ties alphabetically.

    Tweets are pre-aggregated into panes of length ``advance``, so only the pane counts are replicated across windows.
    """
    if size % advance:
        raise ValueError("the window size must be a multiple of the advance")
    originals = filter_not(decode_tweets(read_log(spark, source, LOG)), "retweet")
    tweet_hashtags = originals.select(
        window_start("record_ts", advance).alias("pane"),
        explode(hashtags("text")).alias("hashtag"),
    )
    window = F.window("pane", to_interval_string(size), to_interval_string(advance))
    counts = (
        tweet_hashtags.groupBy("pane", "hashtag")
        .count()
        .groupBy(window.start.alias("window_start"), "hashtag")
        .agg(F.sum("count").alias("tweet_count"))
    )
    ranked = top_k(
        counts, ["window_start"], [desc("tweet_count"), asc("hashtag")], places
    )
    return ranked.select("window_start", "place", "hashtag", "tweet_count")
