from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from rillwork.session import default_settings
from rillwork.sources.files import Folder
from rillwork.sources.tables import (
    BUCKET_BYTES_SETTING,
    COMPACT_EVERY_SETTING,
    BatchScope,
    KeyedTable,
    Layout,
    Table,
)
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def scope():
    """Yield a factory that builds a BatchScope from a micro-batch ID and the directories written by its run."""
    with ThreadPoolExecutor(1) as pool:
        yield lambda batch_id, written_dirs: BatchScope(
            batch_id, pool.submit, lambda df: df, written_dirs
        )


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "key string, value bigint", list(rows))


def test_write_that_fails_before_commit_marker_is_not_visible(
    spark, tmp_path, pairs, monkeypatch
):
    def fail_commit(*_):
        raise OSError("the writer died")

    table = Table(spark, str(tmp_path))
    table.append(pairs(("a", 1), ("a", 2)))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "create_text", fail_commit)
        table.rewrite(lambda df: df.filter("value = 2"))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(table.rewrite(lambda df: df.filter("value = 2"))) == [
        ("a", 2)
    ]


def test_rewrite_preserves_concurrent_appends(spark, tmp_path, pairs):
    def truncate_with_concurrent_append(df):
        table.append(pairs(("new", 2)))
        return df.limit(0)

    table = Table(spark, str(tmp_path))
    table.append(pairs(("old", 1)))
    assert collect_sorted_rows(table.rewrite(truncate_with_concurrent_append)) == [
        ("new", 2)
    ]


def test_partition_overwrite_followed_by_full_rewrite(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), Layout(partition_by=("key",)))
    table.append(pairs(("a", 1), ("b", 1), (None, 1)))
    table.replace_where("key = 'b'", pairs(("b", 2), ("c", 2)))
    assert collect_sorted_rows(table.read()) == [(None, 1), ("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.rewrite(lambda df: df.filter("value = 1"))) == [
        (None, 1),
        ("a", 1),
    ]


def test_batch_retry_reads_same_snapshot_and_is_idempotent(
    spark, tmp_path, pairs, scope
):
    Table(spark, str(tmp_path)).append(pairs(("a", 1)))
    for is_first_attempt in (True, False):
        table = Table(spark, str(tmp_path), scope=scope(2, set()))
        assert collect_sorted_rows(table.read()) == [("a", 1)]
        assert table.append(pairs(("b", 2))) is is_first_attempt
        assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    with pytest.raises(RuntimeError, match="only once"):
        table.append(pairs(("c", 3)))


def test_empty_partitioned_table_preserves_schema(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), Layout(partition_by=("key",)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs())
    assert (table.read().dtypes, table.read().count()) == (pairs().dtypes, 0)
    table.replace(pairs(("007", 1)))
    assert collect_sorted_rows(table.read()) == [("007", 1)]


def test_compaction_preserves_upserts_deletes_and_null_keys(
    spark, tmp_path, pairs, tiny_limits
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for changes in (
        [("a", 1), ("b", 1), (None, 1)],
        [("a", None)],
        [(None, 2)],
        [("b", 3), ("c", 1)],
    ):
        table.upsert(
            pairs(*changes).withColumn("gone", col("value").isNull()), deleted="gone"
        )

    assert collect_sorted_rows(table.read()) == [(None, 2), ("b", 3), ("c", 1)]
    assert collect_sorted_rows(table.lookup(pairs(("a", 0), (None, 0), (None, 0)))) == [
        (None, 2)
    ]
    assert collect_sorted_rows(table.lookup(pairs(("z", 1)), on=["value"])) == [
        ("c", 1)
    ]
    assert len(table.superseded()) == 2


@pytest.mark.parametrize("key", ["id", "timestamp_seconds(60 * id)"])
def test_single_key_batch_reads_and_compacts_only_its_bucket(
    spark, tmp_path, scope, key
):
    def create_range_df(start, end, value):
        return spark.range(start, end).selectExpr(f"{key} AS key", f"{value}L AS value")

    def upsert(batch_id, changes_df):
        table = KeyedTable(
            spark, str(tmp_path), ["key"], scope=scope(batch_id, written_dirs)
        )
        table.upsert(changes_df.withColumn("gone", col("value") < 0), deleted="gone")
        return table, set(table.read().inputFiles())

    def get_buckets(files):
        return {Path(file).parent.name for file in files}

    written_dirs = set()
    with default_settings(
        spark, {BUCKET_BYTES_SETTING: "10000", COMPACT_EVERY_SETTING: "2"}
    ):
        upsert(1, create_range_df(0, 20_000, 0))
        _, before = upsert(2, create_range_df(7, 8, -1))
        spark.conf.set(BUCKET_BYTES_SETTING, "1000000")
        for batch_id in range(3, 9):
            table, after = upsert(batch_id, create_range_df(5, 6, batch_id))

    matched_df = table.lookup(create_range_df(5, 6, 0))
    assert collect_sorted_rows(matched_df, "value") == [(8,)]
    assert len(get_buckets(before)) >= 8
    assert (
        get_buckets(matched_df.inputFiles()) == get_buckets(before ^ after)
        and len(get_buckets(before - after)) == 1
    )
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (0, 19_998),
        (8, 1),
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) <= len(after) + 2


def test_run_deletes_only_its_own_superseded_directories(spark, tmp_path, pairs, scope):
    Table(spark, str(tmp_path)).replace(pairs(("earlier run", 1)))
    written_dirs = set()
    for batch_id in range(2, 6):
        table = Table(spark, str(tmp_path), scope=scope(batch_id, written_dirs))
        table.replace(pairs(("this run", batch_id)))
        assert collect_sorted_rows(table.read()) == [("this run", batch_id)]
    assert sorted(
        int(path.name.split("=")[1].split("-")[0]) for path in Path(tmp_path).iterdir()
    ) == [1, 4, 5]


def test_snapshot_needed_for_batch_retry_is_not_superseded(
    spark, tmp_path, pairs, scope
):
    for batch_id in (1, 2, 3):
        table = Table(spark, str(tmp_path), scope=scope(batch_id, set()))
        table.replace(pairs(("batch", batch_id)))
        assert table.exists()
    first_commit_dir, _, _ = sorted(tmp_path.iterdir())
    assert Table(spark, str(tmp_path)).superseded() == [str(first_commit_dir)]
