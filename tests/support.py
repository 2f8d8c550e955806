"""Test helpers for building small input logs and comparing results."""

import math
import os
import time
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rillwork.operators.slicing import SLICE_ROWS_SETTING
from rillwork.plans.expected import expected_sql
from rillwork.sources.lines import LineFormat
from rillwork.sources.logs import log_path
from rillwork.sources.schemas import SCHEMAS
from rillwork.sources.tables import (
    BUCKET_BYTES_SETTING,
    COMPACT_EVERY_SETTING,
    LARGE_TABLE_SETTING,
    read_output,
)
from rillwork.streaming.job import JobConfig

START = datetime(2025, 3, 4)
NUMBERED_FORMAT = LineFormat(numbered=True)

# Low thresholds so small inputs exercise the large-data code paths: group slicing, table bucketing and compaction.
TINY_LIMITS = {
    SLICE_ROWS_SETTING: "8",
    BUCKET_BYTES_SETTING: "1500",
    COMPACT_EVERY_SETTING: "2",
    LARGE_TABLE_SETTING: "0",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return ``START`` plus ``seconds`` as a naive UTC datetime."""
    return START + timedelta(seconds=seconds)


def iso_timestamp(seconds: float) -> str:
    """Return the result of :func:`at` in the ISO 8601 format that devices emit."""
    return at(seconds).isoformat(timespec="milliseconds") + "Z"


class Source:
    """A directory of input logs. Each :meth:`append` writes one Parquet file, assigning ``seq`` in input order."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._counts = Counter()
        self._modified = time.time() - 3600
        for log in SCHEMAS:
            Path(log_path(self.path, log)).mkdir(parents=True)

    def append(self, log: str, records: list[dict]) -> None:
        defaults = {
            "log_partition": 0,
            "record_ts": START,
            "tombstone": False,
            "topic": "input-topic-1",
        }
        first_seq = self._counts[log] + 1
        rows = [
            {**defaults, "seq": seq, **record}
            for seq, record in enumerate(records, first_seq)
        ]
        self._counts[log] += len(rows)
        self._modified += 1
        staging_path = Path(log_path(self.path, log), "_incomplete")
        # Write rows in reverse, because results must not depend on row order within a file.
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], _arrow_schema(SCHEMAS[log])), staging_path
        )
        os.utime(staging_path, (self._modified, self._modified))
        staging_path.rename(staging_path.with_name(f"{self._modified:.0f}.parquet"))


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from flat rows, in reverse order. Naive timestamps are interpreted as UTC."""
    arrow_schema = _arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows[::-1]], arrow_schema
        )
    )


def wait_until(condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def write_lines(folder: Path, topic: str, lines: list[str]) -> None:
    """Write a text file to a topic's directory, named so that it sorts after the existing files."""
    topic_dir = folder / f"topic={topic}"
    topic_dir.mkdir(parents=True, exist_ok=True)
    (topic_dir / f"{len(list(topic_dir.iterdir())):03d}.txt").write_bytes(
        "".join(f"{line}\n" for line in lines).encode()
    )


def read_job_output(spark: SparkSession, config: JobConfig, name: str) -> DataFrame:
    """Read the named output of a job."""
    return read_output(spark, f"{config.output}/{name}")


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC and structs to tuples."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sorted((_normalize_value(row) for row in result.to_pylist()), key=_sort_key)


def query_logs(source: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB on a source's logs."""
    with duckdb.connect() as connection:
        for log, schema in SCHEMAS.items():
            path = Path(log_path(source, log))
            files = [path] if path.is_file() else sorted(path.glob("*.parquet"))
            if files:
                connection.read_parquet([str(file) for file in files]).create_view(log)
            else:
                connection.execute(f"CREATE TABLE {log} ({schema})")
        return pa.table(connection.sql(statement))


def run_reference_sql(source: str, name: str) -> pa.Table:
    """Run the library's reference SQL query ``name`` on a source's logs."""
    return query_logs(source, expected_sql()[name])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert _is_close(
            got, want
        ), f"{got} != {want}, of {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, source: str, name: str, may_be_empty: bool = False
) -> None:
    """Assert that the result has the same columns, types and rows as the reference SQL query ``name``."""
    actual = result.toArrow()
    expected = run_reference_sql(source, name)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert expected.num_rows or may_be_empty
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _arrow_schema(schema: str) -> pa.Schema:
    return pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(", "))
        ]
    )


def _normalize_type(data_type: pa.DataType) -> object:
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(field) for field in value.values())
    if isinstance(value, list):
        return [_normalize_value(element) for element in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Build a key that sorts nulls first and compares floats last, so rounding errors don't determine row order."""
    ordered_values = sorted(row, key=lambda value: isinstance(value, float))
    return tuple(
        (
            value is not None,
            type(value).__name__,
            repr(value) if isinstance(value, (list, tuple)) else value,
        )
        for value in ordered_values
    )


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, (list, tuple)) and isinstance(want, (list, tuple)):
        return len(got) == len(want) and all(map(_is_close, got, want))
    return got == want
