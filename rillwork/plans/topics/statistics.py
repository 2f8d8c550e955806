"""Topic size, key skew and partitioning statistics for sizing and troubleshooting jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, unix_micros

from rillwork.operators.clock import PARTITION_COL
from rillwork.operators.records import merge
from rillwork.operators.sketches import approx_distinct, hot_keys
from rillwork.session import materialize
from rillwork.sources.logs import read_log

# Key column of each log that feeds a state store.
STORE_KEYS = {
    "players": "player_id",
    "order_events": "order_id",
    "payment_events": "payment_id",
    "game_scores": "game_key",
    "pulse_events": "patient_id",
}


def estimate_store_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Return each log's keyed record count and the approximate number of distinct keys ever written.

    The distinct count estimates the number of entries in a state store built on the log. Each key column is scanned
    once, and no keys are shuffled.
    """
    sizes = [
        read_log(spark, source, log).agg(
            lit(log).alias("source_table"),
            count(key_col).alias("record_count"),
            approx_distinct(key_col).alias("approx_keys"),
        )
        for log, key_col in STORE_KEYS.items()
    ]
    return merge(*sizes)


def find_hot_keys(
    spark: SparkSession, source: str, *, log: str = "pulse_events", share: float = 0.01
) -> DataFrame:
    """Return the keys that account for at least ``share`` of a log's keyed records, such as a placeholder ID.

    A hot key overloads one broker partition and often indicates a misconfigured producer.
    """
    hot_key_counts = hot_keys(read_log(spark, source, log), STORE_KEYS[log], share)
    return hot_key_counts.withColumnRenamed("record_count", "approx_count")


def check_partitions(
    spark: SparkSession, source: str, *, log: str = "game_scores"
) -> DataFrame:
    """Report split keys and stream-time lag per log partition, to diagnose unexpected windowed results.

    ``split_key_count`` is the number of keys that also occur in another partition; such keys get one result per
    partition for the same window. ``lag_seconds`` is how far the partition's stream time is behind the latest across
    all partitions. The last windows of an idle partition never close.
    """
    key_col = STORE_KEYS[log]
    aggs = [count("*").alias("record_count"), F.max("record_ts").alias("stream_time")]
    key_stats = read_log(spark, source, log).groupBy(key_col, PARTITION_COL).agg(*aggs)
    is_split = count(key_col).over(Window.partitionBy(key_col)) > 1
    partition_stats = materialize(
        key_stats.withColumn("is_split", is_split)
        .groupBy(PARTITION_COL)
        .agg(
            F.sum("record_count").alias("record_count"),
            count(key_col).alias("key_count"),
            count_if("is_split").alias("split_key_count"),
            F.max("stream_time").alias("stream_time"),
        )
    )
    max_stream_time_micros = partition_stats.agg(
        F.max(unix_micros("stream_time"))
    ).scalar()
    return partition_stats.withColumn(
        "lag_seconds", (max_stream_time_micros - unix_micros("stream_time")) / 1e6
    )
