"""Tests for user-declared topics. The undecodable records here are deliberate test data."""

import duckdb
import pyarrow as pa
import pytest

from rillwork.operators.errors import BadRecordError, OnError
from rillwork.plans.expected import expected_sql
from rillwork.plans.topics.declared import (
    maintain_declared_tables,
    keep_shop_tables,
    maintain_tables,
)
from rillwork.sources.broker import DUMP
from rillwork.sources.declared import Topic
from rillwork.streaming.job import Job
from tests.support import (
    assert_same_rows,
    create_df,
    read_job_output,
    collect_sorted_rows,
)


def append(spark, path, schema, *records) -> str:
    create_df(spark, schema, list(records)).coalesce(1).write.mode("append").parquet(
        str(path)
    )
    return str(path)


def test_shop_tables_match_reference_sql(spark, sample_logs):
    with duckdb.connect() as connection:
        for table in ("events", "orders"):
            connection.read_parquet(f"{sample_logs}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(expected_sql()["keep_shop_tables"]))
    tables_df = keep_shop_tables(spark, sample_logs)
    assert tables_df.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(tables_df), collect_sorted_rows(expected))


def test_reads_string_keyed_counters_as_stream_and_table(spark, tmp_path):
    counters = [
        ("visits", offset, b"ida", count.to_bytes(8))
        for offset, count in enumerate([10, 20, 30])
    ]
    schema = "topic string, offset bigint, key binary, value binary"
    path = append(
        spark,
        tmp_path,
        schema,
        *counters,
        ("other", 3, b"joe", bytes(8)),
        ("visits", 4, b"ida", b"40"),
    )
    topic = Topic("visits", DUMP + path, value_schema="bigint")
    job = Job(spark, path)

    streamed_df = job.publish(topic.stream(spark), "visits")
    assert collect_sorted_rows(streamed_df, "value", "reason") == [
        (None, "bad_value"),
        (10, None),
        (20, None),
        (30, None),
    ]
    assert collect_sorted_rows(topic.read(spark)) == collect_sorted_rows(streamed_df)
    assert collect_sorted_rows(maintain_tables(job, [topic])["visits"]) == [
        ("ida", 2, 30, 3)
    ]


def test_table_resumes_with_ties_tombstones_and_bad_records(spark, tmp_path, config):
    def append_and_run(*records, on_error=OnError.SKIP):
        append(
            spark,
            tmp_path / "stock.parquet",
            "offset bigint, key string, value string",
            *records,
        )
        topics = {"stock": {"key_type": "int", "value_schema": "k bigint"}}
        tables_df = maintain_declared_tables(
            spark, str(tmp_path), config, topics=topics, on_error=on_error
        )
        return collect_sorted_rows(tables_df.drop("topic"))

    first_batch = [
        (1, "1", '{"k": 10}'),
        (1, "2", None),
        (1, "3", "{}"),
        (2, None, "{}"),
    ]
    assert append_and_run(*first_batch) == [("1", 1, "10", 1), ("3", 1, None, 1)]
    second_batch = [
        (1, "1", '{"k": 9}'),
        (3, "2", '{"k": 2}'),
        (1, "3", None),
        (4, "x", "{}"),
        (5, "1", '{"k": "x"}'),
    ]
    with pytest.raises(BadRecordError, match="record 4 was rejected: bad_key"):
        append_and_run(*second_batch, on_error=OnError.FAIL)
    assert append_and_run() == [("1", 1, "10", 2), ("2", 3, "2", 2)]
    dtypes = dict(read_job_output(spark, config, "tables/stock").dtypes)
    assert (dtypes["record_key"], dtypes["value"]) == ("int", "struct<k:bigint>")
    assert collect_sorted_rows(read_job_output(spark, config, "quarantine/stock")) == [
        (*second_batch[3], "bad_key"),
        (*second_batch[4], "bad_value"),
    ]


def test_handles_binary_keys_missing_keys_and_map_values(spark, tmp_path):
    path = append(
        spark,
        tmp_path,
        "at bigint, key binary, value string",
        (1, b"\xff", '{"tags": {"a": 1}}'),
    )
    topics = [
        Topic("tagged", path, "binary", "tags map<string,int>", order="at"),
        Topic("unkeyed", path, key=None, order="at"),
    ]
    tables = maintain_tables(Job(spark, path), topics)
    assert collect_sorted_rows(tables["tagged"]) == [(b"\xff", 1, ([("a", 1)],), 1)]
    assert collect_sorted_rows(tables["unkeyed"]) == []
