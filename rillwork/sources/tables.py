"""File-based output and state tables with atomic, idempotent writes.

Parquet has no transactions, so every write goes to a new subdirectory and becomes visible only once a commit marker
with the table metadata is added to it. Nothing is overwritten, so readers see a consistent snapshot even if the
writer fails mid-write. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import DataType, StructType, TimestampType

from rillwork.functions.times import HOUR, window_start
from rillwork.operators.records import merge
from rillwork.operators.tables import latest_by_key
from rillwork.sources.files import Folder

BUCKET_BYTES_SETTING = "spark.rillwork.bucketBytes"
COMPACT_EVERY_SETTING = "spark.rillwork.compactEvery"
LARGE_TABLE_SETTING = "spark.rillwork.largeTableBytes"

_DEFAULT_BUCKET_BYTES = 64 * 2**20
_DEFAULT_COMPACT_EVERY = 16
_DEFAULT_LARGE_TABLE_BYTES = 16 * 2**20
_MAX_BUCKETS = 4096
_COMMIT_MARKER = "_committed"
_COMMIT = "commit_id"
_BUCKET = "_bucket"
_DELETED = "_deleted"

# Commit kinds: append, partial overwrite of the rows matching a condition, and full overwrite (a base commit).
_ADD, _PART, _BASE = "add", "part", "base"

# Maps each directory in one bucket of a keyed table to its size in bytes.
_Bucket = dict[str, int]


@dataclass(frozen=True)
class Layout:
    """Partition columns, file format and writer options for a table."""

    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class BatchScope:
    """Scopes table reads and writes to one micro-batch.

    A write is committed under the batch's ``number`` and skipped if that commit already exists. Until the write,
    reads return the snapshot from before the batch. A batch retried after a failure therefore sees the same state
    and writes no duplicates.

    Attributes:
        submit: starts an asynchronous write. Reads block until the table's pending write completes.
        materialize: materializes a DataFrame until the batch ends, so that its size is known.
        written: the directories created by this job run, which are the only ones it ever deletes.
    """

    number: int
    submit: Callable[[Callable[[], None]], Future]
    materialize: Callable[[DataFrame], DataFrame]
    written: set[str]


class _Commit(NamedTuple):
    """A committed write. A rewrite reuses the number of the last commit it covers and sorts after it."""

    number: int
    is_base: bool
    kind: str
    folder: str


def _commits_since_last_base(commits: list[_Commit]) -> list[_Commit]:
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.is_base), default=0
        ) :
    ]


class StoredTable:
    """Base class for :class:`Table` and :class:`KeyedTable`, backed by a directory of atomic commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        scope: BatchScope | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout
        self._scope = scope
        self._visible_through = None if scope is None else scope.number - 1
        self._pending: Future | None = None

    def exists(self) -> bool:
        """Whether anything has been written, even if it was no rows."""
        return bool(self._live_commits())

    def read(self) -> DataFrame:
        """Return the table's rows."""
        df = self.read_if_written()
        if df is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return df

    def read_if_written(self) -> DataFrame | None:
        """Return the table's rows, or None before its first commit."""
        commits = self._live_commits()
        return self._rows_of(commits) if commits else None

    def description(self) -> dict:
        """Return the latest commit's metadata, including the schema, layout and any key columns."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self._read_marker(commits[-1])

    def superseded(self) -> list[str]:
        """Return obsolete paths that are safe to delete. The table's owner must clean up those from earlier runs.

        The previous snapshot is retained for in-flight readers and micro-batch retries.
        """
        commits = self._commits()
        stale = (
            set(commits)
            - set(_commits_since_last_base(commits))
            - set(_commits_since_last_base(commits[:-1]))
        )
        return [f"{self.folder.path}/{commit.folder}" for commit in sorted(stale)]

    def _commits(self, commit_number: int | None = None) -> list[_Commit]:
        prefix = "" if commit_number is None else f"{commit_number:012d}"
        commits = []
        for marker_path in self.folder.glob(f"{_COMMIT}={prefix}*/{_COMMIT_MARKER}"):
            folder = marker_path.split("/")[-2]
            number_str, kind, _ = folder.partition("=")[2].split("-")
            commits.append(_Commit(int(number_str), kind == _BASE, kind, folder))
        return sorted(commits)

    def _live_commits(self) -> list[_Commit]:
        if self._pending is not None:
            self._pending.result()
        limit = self._visible_through
        return _commits_since_last_base(
            [
                commit
                for commit in self._commits()
                if limit is None or commit.number <= limit
            ]
        )

    def _next_number(self) -> int:
        if self._scope is not None:
            return self._scope.number
        return max((commit.number for commit in self._commits()), default=0) + 1

    def _read_marker(self, commit: _Commit) -> dict:
        return json.loads(self.folder.read_text(f"{commit.folder}/{_COMMIT_MARKER}"))

    def _rows_of(self, commits: Sequence[_Commit]) -> DataFrame:
        df = self._scan(
            self._read_marker(commits[-1]), [commit.folder for commit in commits]
        )
        for commit in commits:
            if commit.kind == _PART:
                is_replaced = expr(self._read_marker(commit)["replaces"]).eqNullSafe(
                    True
                )
                df = df.filter(
                    (col(_COMMIT) >= commit.folder.partition("=")[2]) | ~is_replaced
                )
        return df.drop(_COMMIT)

    def _scan(self, metadata: dict, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"]).add(_COMMIT, "string")
        reader = (
            self.spark.read.format(self.layout.file_format)
            .schema(schema)
            .option("basePath", self.folder.path)
        )
        return reader.load(
            [f"{self.folder.path}/{folder}" for folder in folders]
        ).select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        commit_number: int,
        kind: str,
        metadata_fn: Callable[[str], dict] = lambda folder: {},
    ) -> bool:
        """Commit ``df``. ``metadata_fn`` runs after the data is written and returns extra commit metadata."""
        if self._scope is None:
            self._commit(df, commit_number, kind, metadata_fn)
            return True
        if self._visible_through == commit_number:
            raise RuntimeError(
                f"{self.folder.path} can be written only once per micro-batch"
            )
        self._visible_through = commit_number
        if self._commits(commit_number):
            return False
        self._pending = self._scope.submit(
            lambda: self._commit(df, commit_number, kind, metadata_fn)
        )
        return True

    def _commit(
        self,
        df: DataFrame,
        commit_number: int,
        kind: str,
        metadata_fn: Callable[[str], dict],
    ) -> None:
        folder = f"{_COMMIT}={commit_number:012d}-{kind}-{len(self._commits(commit_number)):06d}{uuid.uuid4().hex[:12]}"
        writer = df.write.format(self.layout.file_format).options(**self.layout.options)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        partition_by = (
            [_BUCKET] if _BUCKET in df.columns else list(self.layout.partition_by)
        )
        writer.save(f"{self.folder.path}/{folder}", partitionBy=partition_by or None)
        metadata = {
            "schema": df.drop(_BUCKET).schema.jsonValue(),
            "layout": asdict(self.layout),
            **metadata_fn(folder),
        }
        self.folder.create_text(f"{folder}/{_COMMIT_MARKER}", json.dumps(metadata))
        if self._scope is not None:
            self._scope.written.add(folder)
            for expired_path in self._expired(commit_number, kind):
                if expired_path.partition("/")[0] in self._scope.written:
                    self.folder.remove(expired_path)
                    self._scope.written.discard(expired_path)

    def _expired(self, commit_number: int, kind: str) -> list[str]:
        """Return deletable directories older than the previous base, which is retained for in-flight readers."""
        commits = self._commits() if kind == _BASE else []
        base_commits = [commit for commit in commits if commit.is_base]
        return [
            commit.folder
            for commit in commits
            if len(base_commits) > 1 and commit < base_commits[-2]
        ]


class Table(StoredTable):
    """A table that supports appends and partial or full overwrites."""

    def append(self, df: DataFrame) -> bool:
        """Append rows. Returns False if this micro-batch was already committed."""
        return self._write(df, self._next_number(), _ADD)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, self._next_number(), _BASE)

    def replace_where(self, condition: str, df: DataFrame) -> None:
        """Overwrite the rows matching a SQL ``condition`` with the matching rows of ``df``.

        No other rows are read or written. Readers prune the replaced files if the condition is on partition columns.
        The files remain referenced until :meth:`compact` runs.
        """
        self._write(
            df.filter(condition),
            self._next_number(),
            _PART,
            lambda folder: {"replaces": condition},
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the current rows with the result of ``transform``, preserving rows appended in the meantime.

        Nothing is written unless there have been commits since the last full overwrite or rewrite.
        """
        commits = self._live_commits()
        if commits and not commits[-1].is_base:
            self._write(transform(self._rows_of(commits)), commits[-1].number, _BASE)
        return self.read()

    def compact(self) -> None:
        """Compact appended data into fewer, larger files without changing any rows."""
        self.rewrite(lambda df: df.hint("rebalance", *self.layout.partition_by))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A commit stores only the changed keys, and readers take the latest row per key. If ``version`` names a column, it
    determines the latest row instead of commit order, and tombstones are retained so changes can arrive out of order.

    Large tables are hash-bucketed on the first key column, truncated to the hour if it is a timestamp. A lookup reads
    only the buckets for its keys, and each bucket is compacted independently once it reaches the compaction threshold.
    The whole table is rewritten only when it outgrows its buckets, which at least doubles the bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: str | None = None,
        scope: BatchScope | None = None,
    ):
        super().__init__(spark, path, scope=scope)
        self.keys = list(keys)
        self.version = version

    def upsert(self, df: DataFrame, deleted: str | None = None) -> bool:
        """Upsert ``df``, which must have at most one row per key. ``deleted`` names a boolean column marking deletes.

        Returns False if this micro-batch was already committed.
        """
        changes_df = (
            df.withColumnRenamed(deleted, _DELETED)
            if deleted
            else df.withColumn(_DELETED, lit(False))
        )
        metadata = self._live_marker()
        old_buckets = metadata["buckets"] if metadata else [{}]
        num_buckets = self._bucket_count(old_buckets)
        if num_buckets == len(old_buckets):
            new_buckets = [
                bucket if len(bucket) < self._compact_every() else {}
                for bucket in old_buckets
            ]
            folders_to_compact = [
                folder
                for bucket, retained in zip(old_buckets, new_buckets)
                if not retained
                for folder in bucket
            ]
        else:
            new_buckets, folders_to_compact = [
                {} for _ in range(num_buckets)
            ], _folders(old_buckets)

        bucket_id = self._bucket_of(
            changes_df.schema[self.keys[0]].dataType, num_buckets
        )
        if folders_to_compact:
            # Stored commit IDs start with a digit, so "new" sorts after all of them.
            changes_df = self._newest(
                merge(
                    self._scan(metadata, folders_to_compact),
                    changes_df.withColumn(_COMMIT, lit("new")),
                )
            )
            if self.version is None:
                has_older_rows = bucket_id.isin(
                    [index for index, folders in enumerate(new_buckets) if folders]
                )
                changes_df = changes_df.filter(~col(_DELETED) | has_older_rows)
        if num_buckets > 1:
            changes_df = changes_df.withColumn(_BUCKET, bucket_id).hint(
                "rebalance", _BUCKET
            )

        def build_metadata(folder: str) -> dict:
            for index, path in (
                self._bucket_folders(folder) if num_buckets > 1 else {0: folder}
            ).items():
                new_buckets[index][path] = self.folder.size(path)
            return {"keys": self.keys, "version": self.version, "buckets": new_buckets}

        sort_cols = [_BUCKET, *self.keys] if num_buckets > 1 else self.keys
        return self._write(
            changes_df.sortWithinPartitions(*sort_cols),
            self._next_number(),
            _ADD,
            build_metadata,
        )

    def read_if_written(self) -> DataFrame | None:
        metadata = self._live_marker()
        return metadata and self._read_buckets(metadata, metadata["buckets"])

    def lookup(
        self, probe_df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame | None:
        """Return rows matching ``probe_df`` on the ``on`` columns (default: the keys), or None before the first commit.

        All buckets are read unless ``on`` includes the first key column. Rows are filtered before deduplication, so
        only the probed keys are aggregated. For large tables, a micro-batch materializes the lookup keys first, so
        Spark can broadcast them if they are small enough and scan the buckets without a shuffle.
        """
        metadata = self._live_marker()
        if metadata is None:
            return None
        buckets = metadata["buckets"]
        is_large = _total_bytes(buckets) >= int(
            self.spark.conf.get(LARGE_TABLE_SETTING, str(_DEFAULT_LARGE_TABLE_BYTES))
        )
        maybe_materialize = (
            self._scope.materialize if self._scope and is_large else lambda df: df
        )
        lookup_df = maybe_materialize(probe_df.select(*(on or self.keys)).distinct())
        if self.keys[0] in lookup_df.columns:
            buckets = self._reached(metadata, lookup_df)
        stored_df = self._scan(metadata, _folders(buckets))
        if set(lookup_df.columns) <= set(self.keys):
            return maybe_materialize(
                self._current(_null_safe_join(stored_df, lookup_df), buckets)
            )
        # A match on a non-key column may be outdated, so resolve each candidate key's latest row and filter again.
        candidates_df = maybe_materialize(
            _null_safe_join(stored_df, lookup_df).select(*self.keys).distinct()
        )
        return maybe_materialize(
            _null_safe_join(
                self._current(_null_safe_join(stored_df, candidates_df), buckets),
                lookup_df,
            )
        )

    def read_near(self, probe_df: DataFrame) -> DataFrame | None:
        """Return all rows in the buckets that the first key column of ``probe_df`` hashes to.

        For timestamp keys, this covers the probed hours and any other hours in the same buckets.
        """
        metadata = self._live_marker()
        return metadata and self._read_buckets(
            metadata, self._reached(metadata, probe_df)
        )

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        existing_df = self.lookup(df)
        return (
            df
            if existing_df is None
            else _null_safe_join(df, existing_df.select(*self.keys), "left_anti")
        )

    def superseded(self) -> list[str]:
        return [f"{self.folder.path}/{folder}" for folder in self._unneeded(by_last=2)]

    def _expired(self, commit_number: int, kind: str) -> list[str]:
        interval = self._compact_every()
        return (
            self._unneeded(by_last=interval + 1)
            if commit_number % interval == 0
            else []
        )

    def _unneeded(self, by_last: int) -> list[str]:
        """Return the directories not referenced by the latest ``by_last`` snapshots."""
        commits = self._commits()
        if len(commits) <= by_last:
            return []
        referenced = set(_folders(self._read_marker(commits[-by_last])["buckets"]))
        unreferenced = []
        for commit in commits[:-by_last]:
            commit_folders = {*self._bucket_folders(commit.folder).values()} or {
                commit.folder
            }
            unreferenced += (
                sorted(commit_folders - referenced)
                if commit_folders & referenced
                else [commit.folder]
            )
        return unreferenced

    def _next_number(self) -> int:
        """Return the commit number. Writes between micro-batches reuse the last one to leave the next batch's free."""
        return super()._next_number() - (self._scope is None)

    def _live_marker(self) -> dict | None:
        commits = self._live_commits()
        return self._read_marker(commits[-1]) if commits else None

    def _compact_every(self) -> int:
        return int(
            self.spark.conf.get(COMPACT_EVERY_SETTING, str(_DEFAULT_COMPACT_EVERY))
        )

    def _bucket_count(self, buckets: list[_Bucket]) -> int:
        num_full_buckets = _total_bytes(buckets) // int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        return max(
            len(buckets), min(1 << num_full_buckets.bit_length() >> 1, _MAX_BUCKETS)
        )

    def _bucket_of(self, key_type: DataType, num_buckets: int) -> Column:
        key = col(self.keys[0]).try_cast(key_type)
        return pmod(
            xxhash64(window_start(key, HOUR) if key_type == TimestampType() else key),
            lit(num_buckets),
        )

    def _reached(self, metadata: dict, probe_df: DataFrame) -> list[_Bucket]:
        buckets = metadata["buckets"]
        if len(buckets) == 1:
            return buckets
        bucket_id = self._bucket_of(
            StructType.fromJson(metadata["schema"])[self.keys[0]].dataType, len(buckets)
        )
        return [
            buckets[index]
            for (index,) in probe_df.select(bucket_id).distinct().collect()
        ]

    def _read_buckets(self, metadata: dict, buckets: list[_Bucket]) -> DataFrame:
        return self._current(self._scan(metadata, _folders(buckets)), buckets)

    def _bucket_folders(self, folder: str) -> dict[int, str]:
        indexes = [
            int(path.rpartition("=")[2])
            for path in self.folder.glob(f"{folder}/{_BUCKET}=*")
        ]
        return {index: f"{folder}/{_BUCKET}={index}" for index in indexes}

    def _current(self, stored_df: DataFrame, buckets: list[_Bucket]) -> DataFrame:
        latest_df = (
            self._newest(stored_df)
            if any(len(bucket) > 1 for bucket in buckets)
            else stored_df
        )
        return latest_df.filter(~col(_DELETED)).drop(_DELETED, _COMMIT)

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        return latest_by_key(stored_df, self.keys, [self.version or _COMMIT]).select(
            *stored_df.drop(_COMMIT).columns
        )


def open_table(spark: SparkSession, path: str) -> Table | KeyedTable:
    """Open the table at ``path`` using the layout or keys recorded in its metadata."""
    metadata = StoredTable(spark, path).description()
    if "keys" in metadata:
        return KeyedTable(spark, path, metadata["keys"], metadata["version"])
    return Table(spark, path, Layout(**metadata["layout"]))


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any job's output. Safe to call while the job is running."""
    if Folder(spark, path).exists("_spark_metadata"):
        return spark.read.parquet(path)
    return open_table(spark, path).read()


def _folders(buckets: list[_Bucket]) -> list[str]:
    return [folder for bucket in buckets for folder in bucket]


def _total_bytes(buckets: list[_Bucket]) -> int:
    return sum(sum(bucket.values()) for bucket in buckets)


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on all of the latter's columns, using null-safe equality."""
    aliases = {name: f"_wanted_{name}" for name in lookup_df.columns}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how)
