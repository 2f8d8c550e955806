"""Compute global running totals without moving the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from rillwork.llm.texts import nested_literal

_SAMPLES_PER_RANGE = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_offsets(df: DataFrame, order_by: Sequence[str], weight_col: str) -> DataFrame:
    """Add ``offset``, the sum of ``weight_col`` over all preceding rows when sorted by ``order_by``, nulls first.

    Rows are range-partitioned into roughly equal weights, using boundaries from a weighted sample of the sort keys.
    One aggregation computes each range's exact total. The full rows are then shuffled once, and each range adds its
    running total to the total of the preceding ranges. One row per shuffle partition is collected to the driver.
    ``df`` is scanned more than once, so it should be materialized. Ties are ordered arbitrarily; end ``order_by`` with
    an id so that a skewed key can be split across ranges.
    """
    sort_key = struct(*order_by)
    n_rows, total_weight = df.agg(count("*"), F.sum(weight_col)).first()
    n_ranges = min(
        get_shuffle_partitions(df.sparkSession), n_rows // _SAMPLES_PER_RANGE + 1
    )
    uniform_hash = pmod(xxhash64(sort_key), lit(1 << 52)) / (1 << 52)
    sample_df = df.filter(
        uniform_hash * total_weight
        < col(weight_col) * float(n_ranges * _SAMPLES_PER_RANGE)
    )
    split_keys = F.filter(
        sort_array(collect_list(sort_key)),
        lambda _, i: (i + 1) % _SAMPLES_PER_RANGE == 0,
    )
    splits = (
        [row.asDict() for row in sample_df.agg(split_keys).first()[0]]
        if n_ranges > 1
        else []
    )

    bounds = nested_literal(splits, ArrayType(df.select(*order_by).schema))
    ranged_df = df.withColumn("_range", lit(0))
    for bit in reversed(range(len(splits).bit_length())):
        candidate = col("_range") + (1 << bit)
        meets_lower_bound = sort_key >= get(bounds, candidate - 1)
        ranged_df = ranged_df.withColumn(
            "_range", when(meets_lower_bound, candidate).otherwise(col("_range"))
        )
    totals = (
        dict(ranged_df.groupBy("_range").agg(F.sum(weight_col)).collect())
        if splits
        else {}
    )
    base_offsets = nested_literal(
        [0, *accumulate(totals.get(i, 0) for i in range(len(splits)))], "array<bigint>"
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = (
        get(base_offsets, col("_range"))
        + F.sum(weight_col).over(window)
        - col(weight_col)
    )
    return (
        ranged_df.repartitionById(len(splits) + 1, col("_range"))
        .withColumn("offset", offset)
        .drop("_range")
    )
