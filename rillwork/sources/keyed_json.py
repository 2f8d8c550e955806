"""Keyed JSON records: a ``record_key`` and a JSON string ``payload``, which is null for a tombstone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, to_json, when

from rillwork.functions import ColumnOrName, as_column
from rillwork.operators.records import (
    KEY_COL,
    with_column_no_pushdown,
    get_envelope_columns,
)

OK = "ok"
TOMBSTONE = "tombstone"
CORRUPT = "corrupt"

_CORRUPT_RECORD_COLUMN = "_unfit_payload"
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def decode(df: DataFrame, schema: str, payload_col: str = "payload") -> DataFrame:
    """Parse the payload with ``schema``, adding the decoded ``value`` and the decoding ``outcome``.

    A null payload is a ``tombstone``. A payload is ``ok`` if it is a JSON object whose declared fields are
    absent, null or of their declared type; other fields are ignored. Anything else is ``corrupt``, even if
    some fields could be parsed. ``value`` is null unless the outcome is ``ok``.
    """
    is_valid = _matches_schema()
    return _parse_payload(df, schema, payload_col).withColumns(
        {
            "value": when(is_valid, col("value").dropFields(_CORRUPT_RECORD_COLUMN)),
            "outcome": when(is_valid, OK)
            .when(col(payload_col).isNull(), TOMBSTONE)
            .otherwise(CORRUPT),
        }
    )


def corruption_reason() -> Column:
    """Return a decoded record's rejection reason: ``corrupt``, or null for valid records and tombstones."""
    return when(col("outcome") == CORRUPT, CORRUPT)


def decode_fields(df: DataFrame, schema: str) -> DataFrame:
    """Keep records whose payload matches ``schema``, and add the payload fields as columns."""
    return (
        _parse_payload(df, schema, "payload")
        .filter(_matches_schema())
        .select(*df.columns, "value.*")
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def decode_trusted_records(df: DataFrame, schema: str) -> DataFrame:
    """Add the payload fields of :func:`encode` output as columns, unvalidated. Sums may have overflowed to infinity."""
    value = from_json("payload", schema, {"timeZone": "UTC"})
    return with_column_no_pushdown(df, "value", value).select(*df.columns, "value.*")


def to_payload(value: Column) -> Column:
    """Serialize a struct to JSON, omitting null fields. A null struct stays null, producing a tombstone."""
    return to_json(value, _WRITE_OPTIONS)


def encode(
    df: DataFrame, value: Column, key: ColumnOrName = KEY_COL, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode rows as keyed JSON records, passing through the envelope columns and the columns in ``keep``."""
    return df.select(
        *get_envelope_columns(df),
        *keep,
        as_column(key).cast("string").alias(KEY_COL),
        to_payload(value).alias("payload"),
    )


def schema_of(df: DataFrame, fields: Sequence[str]) -> str:
    """Return the DDL schema for decoding a payload built from the given columns."""
    schema = df.schema
    return ", ".join(
        f"`{name}` {schema[name].dataType.simpleString()}" for name in fields
    )


def _parse_payload(df: DataFrame, schema: str, payload_col: str) -> DataFrame:
    return with_column_no_pushdown(
        df,
        "value",
        from_json(
            payload_col, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _READ_OPTIONS
        ),
    )


def _matches_schema() -> Column:
    return col("value").isNotNull() & col(f"value.{_CORRUPT_RECORD_COLUMN}").isNull()
