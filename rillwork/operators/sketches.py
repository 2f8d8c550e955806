"""Approximate aggregates with bounded state size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    struct,
    when,
    xxhash64,
)

from rillwork.functions import ColumnOrName, as_column
from rillwork.operators.records import filter_not_null


def approx_distinct(value: ColumnOrName, precision: int = 14) -> Column:
    """Estimate the distinct count using a HyperLogLog sketch of at most ``2 ** precision`` bytes.

    At the default precision, the standard error is under 1% and small counts are nearly exact. Values are
    hashed first because the sketch would otherwise skip empty strings.
    """
    hashed = when(as_column(value).isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, precision))


def hot_keys(records: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find keys with at least ``min_share`` of the keyed records, adding ``record_count`` and ``total_count``.

    The first pass uses ``2 / min_share`` counters per task to find a superset of the hot keys.
    The second pass counts only those candidates. Neither pass shuffles one row per distinct key.
    """
    keys_df = filter_not_null(records, key).select(key)
    candidates = keys_df.freqItems([key], min_share / 2).first()[0]
    counts = keys_df.groupBy(
        when(col(key).isin(candidates), col(key)).alias(key)
    ).count()
    collected_counts = collect_list(struct(key, col("count").alias("record_count")))
    summary = counts.agg(
        collected_counts.alias("found"), F.sum("count").alias("total_count")
    )
    candidate_counts = filter_not_null(
        summary.select(inline("found"), "total_count"), key
    )
    return candidate_counts.filter(
        col("record_count") / col("total_count") >= min_share
    )
