"""Error handling for records that can't be read or processed: quarantine them or fail the job."""

from collections.abc import Callable, Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, udf, when

from rillwork.operators.records import first_match


class OnError(StrEnum):
    """A job's policy for bad records."""

    SKIP = "skip"
    FAIL = "fail"


class BadRecordError(RuntimeError):
    """Raised for the earliest bad record when the error policy is ``FAIL``."""

    def __init__(self, seq: int, reason: str):
        super().__init__(f"record {seq} was rejected: {reason}")
        self.seq = seq
        self.reason = reason


def missing_value_reason(*columns: str) -> Column:
    """Return a rejection reason for the first null column, such as ``missing_score``, or null if none is null."""
    return first_match({f"missing_{name}": col(name).isNull() for name in columns})


def handle_bad_records(
    records: DataFrame,
    reason: Column,
    quarantine: Callable[[DataFrame], object],
    on_error: OnError = OnError.SKIP,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Apply the error policy to records with a non-null ``reason`` and return the valid records.

    With ``SKIP``, the rejected records' ``columns`` and reason are passed to ``quarantine`` to be written.
    With ``FAIL``, a bad record raises :class:`BadRecordError` before anything is written.
    """
    rejected = records.filter(reason.isNotNull()).select(
        *columns, reason.alias("reason")
    )
    if OnError(on_error) is OnError.FAIL:
        first_rejected = rejected.select("seq", "reason").orderBy("seq").first()
        if first_rejected is not None:
            raise BadRecordError(*first_rejected)
    quarantine(rejected)
    return records.filter(reason.isNull())


def try_evaluate(result: Column, error_conditions: Mapping[str, Column]) -> Column:
    """Return a struct holding either ``error``, the name of the first matching error condition, or ``result``.

    ``result`` isn't evaluated for rows with an error, so it may be an expression that would throw on those rows.
    """
    error = first_match(error_conditions)
    return struct(when(error.isNull(), result).alias("result"), error.alias("error"))


def try_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap a Python function in a UDF that returns the same struct as :func:`try_evaluate` instead of raising."""

    def safe_call(*args):
        try:
            return func(*args), None
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"

    return udf(safe_call, f"struct<result:{result_type},error:string>", useArrow=True)
