"""Skew handling for ordered computations: split large groups into slices that can be processed in parallel."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType, TimestampType

from rillwork.operators.records import with_column_no_pushdown

SLICE_COL = "_slice"
GROUP_START_COL = "_begins"
SLICE_ROWS_SETTING = "spark.rillwork.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 100_000
# Some operators load a few numeric columns of a whole slice into memory, so larger inputs get more slices.
_MAX_SLICE_ROWS = 4_000_000
_MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for skewed groups. ``cuts`` holds ascending ``position`` values (group hash and sort key)."""

    position: Column
    position_type: StructType
    cuts: list[Row]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COL``, an ID that is non-decreasing in a skewed group's sort order and null for other groups."""
        is_skewed = col("_position._group").isin(
            {boundary[0] for boundary in self.cuts}
        )
        rows = rows.withColumn("_position", self.position).withColumn(
            SLICE_COL, when(is_skewed, 0)
        )
        # Binary search with one projection per bit of the slice ID. Unlike a lambda, projections support codegen.
        # Each projection embeds only its own level of the search tree, so every boundary appears once in the plan.
        slice_id = col(SLICE_COL)
        for step in (
            2**power for power in reversed(range(len(self.cuts).bit_length()))
        ):
            reached_boundary = get(
                self._literal(self.cuts[step - 1 :: 2 * step]), slice_id
            ) <= col("_position")
            rows = rows.withColumn(
                SLICE_COL, 2 * slice_id + when(reached_boundary, 1).otherwise(0)
            )
        return with_column_no_pushdown(rows.drop("_position"), SLICE_COL, slice_id)

    def _literal(self, boundaries: list[Row]) -> Column:
        return from_json(
            lit(json.dumps([row.asDict() for row in boundaries])),
            ArrayType(self.position_type),
        )


def slice_long_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> Slicing | None:
    """Compute slice boundaries for groups larger than one task's share of the rows, or None if there are none.

    As in range partitioning, boundaries are sampled, so they follow the actual distribution even if a third of
    the rows share one key and timestamp. Sampling only affects load balancing: results are the same for any
    choice of boundaries. The sample has a few rows per slice, up to about a million in total.

    This scans ``keys`` and ``order`` up to twice, so persist ``rows`` first if it is expensive to compute.
    Passing a known ``row_count`` saves one of those scans.
    """
    spark = rows.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    min_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    if row_count is None:
        row_count = rows.count()
    slice_size = max(
        min_rows,
        min(ceil(row_count / (2 * num_tasks)), _MAX_SLICE_ROWS),
        ceil(row_count / _MAX_SLICES),
    )
    if row_count < 2 * slice_size:
        return None

    position = struct(
        xxhash64(*keys).alias("_group"),
        *[_serializable_sort_key(rows, name).alias(name) for name in order],
    )
    stride = min(_SAMPLES_PER_SLICE, slice_size)
    sampled_rows = rows.select(*keys, *order).sample(stride / slice_size, seed=0)
    sampled_positions = sampled_rows.select(position.alias("position")).select(
        "position.*"
    )
    groups = (
        list(samples)
        for _, samples in groupby(
            sorted(sampled_positions.collect()), key=lambda row: row[0]
        )
    )
    boundaries = [
        boundary
        for samples in groups
        if len(samples) >= 2 * stride
        for boundary in samples[stride::stride]
    ]
    return (
        Slicing(position, sampled_positions.schema, boundaries) if boundaries else None
    )


def has_long_groups(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> bool:
    """Return whether any group exceeds one task's share of the rows, as estimated by :func:`slice_long_groups`."""
    return slice_long_groups(rows, keys, [], row_count) is not None


def sorted_by_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Partition and sort rows for sequential processing, flagging each group's first row in ``GROUP_START_COL``."""
    is_group_start = (
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order)) == 1
    )
    return rows.withColumn(GROUP_START_COL, is_group_start).sortWithinPartitions(
        *group_cols, *order
    )


def _serializable_sort_key(rows: DataFrame, name: str) -> Column:
    """Return a sort column in a form that sorts identically in Python and serializes losslessly to JSON."""
    return (
        unix_micros(name)
        if isinstance(rows.schema[name].dataType, TimestampType)
        else col(name)
    )
