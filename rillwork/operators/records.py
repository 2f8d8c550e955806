"""Stateless operators on keyed records. All support batch and streaming DataFrames and require no shuffle."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode,
    when,
)

from rillwork.functions import ColumnOrName, as_column
from rillwork.functions.text import is_blank

KEY_COL = "record_key"

# Metadata columns that identify a record's position in its log. All mapping operators preserve them.
ENVELOPE_COLUMNS = ("seq", "log_partition", "record_ts")


def get_envelope_columns(records: DataFrame) -> list[str]:
    """Return the envelope columns present in ``records``."""
    existing_cols = set(records.columns)
    return [name for name in ENVELOPE_COLUMNS if name in existing_cols]


def with_column_no_pushdown(records: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown so filters don't recompute an expensive ``value``.

    Spark duplicates expressions when it pushes a filter through a projection, but can't push it through a generator.
    """
    return records.withColumn(name, explode(array(value)))


def filter_not(records: DataFrame, condition: ColumnOrName) -> DataFrame:
    """Keep records where ``condition`` is false, dropping those where it is true or null."""
    return records.filter(~as_column(condition))


def filter_not_null(records: DataFrame, *columns: str) -> DataFrame:
    """Keep records where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return records.filter(
        reduce(lambda a, b: a & b, [col(name).isNotNull() for name in columns])
    )


def select_key(
    records: DataFrame, key: ColumnOrName, fallback: str | None = None
) -> DataFrame:
    """Set the record key to ``key``, cast to string. If given, ``fallback`` replaces null and empty keys."""
    key = as_column(key).cast("string")
    if fallback is not None:
        key = when(key != "", key).otherwise(fallback)
    return records.withColumn(KEY_COL, key)


def map_records(
    records: DataFrame, value_fields: Mapping[str, Column], key: ColumnOrName = KEY_COL
) -> DataFrame:
    """Replace each record's value with ``value_fields`` and, optionally, its key with ``key``."""
    value_cols = [column.alias(name) for name, column in value_fields.items()]
    return records.select(
        *get_envelope_columns(records), as_column(key).alias(KEY_COL), *value_cols
    )


def flat_map(
    records: DataFrame, items: Column, item_col: str, index_col: str
) -> DataFrame:
    """Explode ``items`` into one record per element, keeping the key and adding a 0-based ``index_col``."""
    return records.select(
        *get_envelope_columns(records),
        KEY_COL,
        posexplode(items).alias(index_col, item_col)
    )


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first matching condition, or ``default`` if none match."""
    labels = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*labels, lit(default).cast("string"))


def label_branches(
    records: DataFrame,
    conditions: Mapping[str, Column],
    default: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Add a ``destination`` column with the prefixed name of the first matching branch.

    Without a ``default`` branch, records that match no condition are dropped.
    """
    destination = concat(lit(prefix), first_match(conditions, default))
    return filter_not_null(
        records.withColumn("destination", destination), "destination"
    )


def branch(
    records: DataFrame,
    conditions: Mapping[str, Column],
    default: str | None = None,
    prefix: str = "",
) -> dict[str, DataFrame]:
    """Split records into one DataFrame per branch, keyed by prefixed name. See :func:`label_branches`."""
    label = first_match(conditions, default)
    names = [*conditions] if default is None else [*conditions, default]
    return {prefix + name: records.filter(label == name) for name in names}


def route(records: DataFrame, destination: ColumnOrName, fallback: str) -> DataFrame:
    """Add a ``destination`` column computed per record, using ``fallback`` where it is null or blank."""
    return records.withColumn(
        "destination",
        when(is_blank(destination), fallback).otherwise(as_column(destination)),
    )


def merge(*inputs: DataFrame | None, fill: bool = False) -> DataFrame:
    """Union the inputs by column name, keeping duplicates and skipping inputs that are None.

    The inputs must have the same columns unless ``fill`` is set, which fills missing columns with nulls.
    """
    dfs = [records for records in inputs if records is not None]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=fill), dfs)
