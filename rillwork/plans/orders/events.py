"""Shared constants and helpers for the order and payment jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from rillwork.operators.records import filter_not_null
from rillwork.operators.tables import TOMBSTONE_COL

ORDERS_LOG = "order_events"
PAYMENTS_LOG = "payment_events"

# Status values that the jobs check for, by exact match.
COMPLETED = "COMPLETED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Fallback grouping key for orders with a null customer or status.
UNKNOWN = "UNKNOWN"


def coalesce_unknown(column: str) -> Column:
    """Replace nulls in a grouping column with ``UNKNOWN``. Empty strings remain a separate group."""
    return coalesce(column, lit(UNKNOWN)).alias(column)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Drop tombstones and records with a null ``order_id`` from order or payment events."""
    return filter_not_null(events, "order_id").filter(~col(TOMBSTONE_COL))


def prepare_orders_for_join(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid order events with ``order_id``, ``order_seq``, ``order_ts`` and ``extra_columns``."""
    return _prepare_join_side(events, "order", extra_columns)


def prepare_payments_for_join(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid payment events with ``order_id``, ``payment_seq``, ``payment_ts`` and ``extra_columns``."""
    return _prepare_join_side(events, "payment", extra_columns)


def prefix_shared_columns(events: DataFrame, prefix: str) -> DataFrame:
    """Prefix the value columns common to both logs, giving e.g. ``order_amount`` or ``payment_status``."""
    return events.withColumnsRenamed(
        {"amount": f"{prefix}_amount", "status": f"{prefix}_status"}
    )


def _prepare_join_side(
    events: DataFrame, prefix: str, extra_columns: tuple[str, ...]
) -> DataFrame:
    ordering_columns = [
        col("seq").alias(f"{prefix}_seq"),
        col("record_ts").alias(f"{prefix}_ts"),
    ]
    return prefix_shared_columns(filter_valid_events(events), prefix).select(
        "order_id", *ordering_columns, *extra_columns
    )
