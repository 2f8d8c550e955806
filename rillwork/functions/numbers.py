"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, shiftrightunsigned, xxhash64

from rillwork.functions import ColumnOrName, as_column

_DOUBLE_BITS = 53


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of ``step``."""
    if step <= 0:
        raise ValueError(f"a step must be positive, got {step}")
    return number - pmod(number, lit(step))


def deterministic_uniform(*seeds: ColumnOrName) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``seeds``, so task retries get the same value."""
    return shiftrightunsigned(xxhash64(*seeds), 64 - _DOUBLE_BITS) / float(
        2**_DOUBLE_BITS
    )


def split_for_retraction(amount: ColumnOrName) -> tuple[Column, Column]:
    """Split a double into a decimal and a remainder so it can be retracted from a sum without floating-point drift.

    Adding a large double to a total and then subtracting it loses the total's low-order digits. Decimal
    sums are exact, and the remainder is zero unless the amount exceeds the decimal's range or scale.
    Null is treated as 0.
    """
    amount = coalesce(as_column(amount), lit(0.0))
    decimal_amount = coalesce(amount.try_cast("decimal(28,6)"), lit(0))
    return decimal_amount, amount - decimal_amount.cast("double")
