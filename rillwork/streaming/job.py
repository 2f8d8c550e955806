"""A single job run: its source, output and state locations, and the execution of its streaming queries.

A streaming job takes one of three forms, each with exactly-once semantics across restarts and failures:

* :meth:`Job.publish` appends a stream through Spark's file sink.
* :meth:`Job.upsert` upserts a streaming aggregate into a table, using Spark's state store.
* :meth:`Job.each_batch` runs batch operators on each micro-batch, with state stored in tables. Use it for jobs
  that need one output per record in a defined order, which Spark's keyed state could provide only by sending
  each key to a single Python task.
"""

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from rillwork.functions.times import to_interval_string
from rillwork.operators.clock import LogSummary
from rillwork.operators.errors import OnError
from rillwork.operators.records import merge
from rillwork.session import cached, default_settings, materialized, create_workspace
from rillwork.sources import broker
from rillwork.sources.files import Folder
from rillwork.sources.logs import read_log, stream_log
from rillwork.sources.tables import BatchScope, KeyedTable, Layout, Table

_logger = logging.getLogger(__name__)

_SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"
_QUERY_SETTINGS = {
    # Keep state on disk in RocksDB, and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions within each partition first to reduce the shuffle size for hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Coalesce small cached results so that a small batch doesn't write many tiny files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_STATE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_INPUT = "_input"
_POLL_SECONDS = 0.5
_PARALLEL_WRITES = 4
# A query copies the session's settings on startup, so jobs in other threads must not reset them in the meantime.
_STARTING = threading.Lock()


@dataclass(frozen=True)
class JobConfig:
    """Paths and runtime options for a job. Rerunning with the same directories resumes the job.

    Attributes:
        output: the directory for results, with one subdirectory per output.
        state: the directory for checkpoints and intermediate state.
        follow: keep running and poll for new input at this trigger interval. By default a job exits after
            processing the input available at startup.
        files_per_batch: the maximum number of files per log in one micro-batch, or 0 for no limit.
        on_disorder: how to handle out-of-order records in a job that requires its files in arrival order.
        stop: set this event from any thread to stop the job after its current micro-batch.
    """

    output: str
    state: str
    follow: timedelta | None = None
    files_per_batch: int = 1000
    on_disorder: OnError = OnError.FAIL
    stop: threading.Event = field(default_factory=threading.Event)

    @classmethod
    def under(cls, base_dir: str, **options) -> "JobConfig":
        """Create a configuration that stores output and state under ``base_dir``."""
        return cls(f"{base_dir}/output", f"{base_dir}/state", **options)


class Job:
    """Provides access to a job's source, outputs and state. Without a ``config``, all writes are temporary.

    Depending on ``on_error``, broker records that can't be decoded are either written unchanged to the
    ``undecodable`` dead-letter output or fail the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        config: JobConfig | None = None,
        on_error: OnError = OnError.SKIP,
    ):
        self.spark = spark
        self.source = source
        self.config = config or JobConfig.under(create_workspace(spark))
        self.on_error = OnError(on_error)
        self._sets_aside = broker.is_broker(source) and self.on_error is OnError.SKIP
        self._streamed: set[str] = set()

    def read(self, log: str, streaming: bool = False) -> DataFrame:
        """Read a log as a batch DataFrame, or as a stream if ``streaming`` is set."""
        if streaming:
            return self.stream(log)
        if self._sets_aside:
            raw_df = broker.consume(self.spark.read, self.source, [log])
            self.table(f"undecodable-{log}").replace(broker.undecodable(raw_df, [log]))
        return read_log(self.spark, self.source, log, self.on_error)

    def stream(self, log: str, whole: bool = False) -> DataFrame:
        """Read a log as a stream. If ``whole`` is set, micro-batches are not limited by ``files_per_batch``."""
        self._streamed.add(log)
        return stream_log(
            self.spark,
            self.source,
            log,
            0 if whole else self.config.files_per_batch,
            self.on_error,
        )

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the query that writes the output ``name``."""
        return f"{self.config.state}/checkpoints/{name}"

    def table(self, name: str, layout: Layout = Layout()) -> Table:
        """Return an output table."""
        return Table(self.spark, f"{self.config.output}/{name}", layout)

    def keyed_table(
        self, name: str, keys: Sequence[str], version: str | None = None
    ) -> KeyedTable:
        """Return an output table with one row per key."""
        return KeyedTable(self.spark, f"{self.config.output}/{name}", keys, version)

    def publish(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write an output and read it back. A streaming DataFrame appends; a batch DataFrame overwrites."""
        if not df.isStreaming:
            table = self.table(name, Layout(partition_by))
            table.replace(df)
            return table.read()
        path = f"{self.config.output}/{name}"
        writer = df.writeStream.format("parquet").option("path", path)
        self.deliver(
            writer.partitionBy(*partition_by) if partition_by else writer, name
        )
        return self.spark.read.schema(_schema_without_watermark(df)).parquet(path)

    def deliver(self, writer: DataStreamWriter, name: str) -> None:
        """Run a streaming query with a caller-configured sink, such as a broker or the console."""
        writers = {name: writer}
        if self._sets_aside and (logs := sorted(self._streamed)):
            rejected_df = broker.undecodable(
                broker.consume(self.spark.readStream, self.source, logs), logs
            )
            writers["undecodable"] = rejected_df.writeStream.option(
                "path", f"{self.config.output}/undecodable"
            )
        with ExitStack() as stack:
            queries = {}
            for output, output_writer in writers.items():
                queries[output] = self._start(output_writer, output)
                stack.callback(queries[output].stop)
            for output, query in queries.items():
                self._await(query, output)

    def upsert(
        self, aggregate_df: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the updated rows of a streaming aggregate into a table, then read the table back."""
        self.each_update(
            aggregate_df,
            name,
            lambda batch: batch.keyed_table(name, keys).upsert(batch.rows),
        )
        return self.keyed_table(name, keys).read()

    def each_update(
        self,
        aggregate_df: DataFrame,
        name: str,
        write_fn: Callable[["MicroBatch"], bool],
    ) -> None:
        """Pass the updated rows of a streaming aggregate to ``write_fn``, which returns whether it wrote them."""

        def write_batch(batch: MicroBatch) -> None:
            if not write_fn(batch):
                # Spark's state advances only when a batch is evaluated, so evaluate it even if already written.
                _force_evaluation(batch.rows)

        self._run_batches(aggregate_df, name, write_batch, "update")

    def each_batch(
        self,
        inputs: DataFrame | Mapping[str, DataFrame],
        name: str,
        step: Callable[["MicroBatch"], None],
    ) -> None:
        """Run ``step`` on each micro-batch of one stream, or of several named streams together.

        ``name`` identifies the step's main output and its checkpoint. Multiple streams are read once per batch,
        cached together, and exposed by name in ``batch.inputs``.
        """
        if isinstance(inputs, DataFrame):
            self._run_batches(inputs, name, step, "append")
            return

        def split_inputs(batch: MicroBatch) -> None:
            df = batch.keep(batch.rows)
            batch.inputs = {
                tag: df.filter(col(_INPUT) == tag).select(inputs[tag].columns)
                for tag in inputs
            }
            step(batch)

        self._run_batches(_union_streams(inputs), name, split_inputs, "append")

    def _run_batches(
        self,
        stream_df: DataFrame,
        name: str,
        step: Callable[["MicroBatch"], None],
        mode: str,
    ) -> None:
        written: set[str] = set()
        failures: list[Exception] = []

        def process_batch(df: DataFrame, batch_id: int) -> None:
            try:
                MicroBatch(df, self.config, batch_id + 1, written).run(step)
            except Exception as error:
                failures.append(error)
                raise

        try:
            self.deliver(
                stream_df.writeStream.outputMode(mode).foreachBatch(process_batch), name
            )
        except StreamingQueryException as error:
            if failures:
                raise failures[0] from error
            raise
        if not Folder(self.spark, self.config.output).exists(name):
            # No input has arrived yet. Run an empty batch to create the job's tables with their schemas.
            process_batch(
                self.spark.createDataFrame([], _schema_without_watermark(stream_df)), -1
            )

    def _await(self, query: StreamingQuery, name: str) -> None:
        last_logged_ts = None
        while not query.awaitTermination(_POLL_SECONDS):
            last_logged_ts = _log_batches(query, name, after=last_logged_ts)
            if self.config.stop.is_set():
                _await_current_batch(query)
                query.stop()
        _log_batches(query, name, after=last_logged_ts)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        checkpoint = Folder(self.spark, self.checkpoint(name))
        if not checkpoint.exists() and Folder(self.spark, self.config.output).exists(
            name
        ):
            raise ValueError(
                f"{self.config.output}/{name} was written with other state than {self.config.state}"
            )
        if self.config.follow is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=to_interval_string(self.config.follow)
            )
        settings = _QUERY_SETTINGS | (
            _MOUNTED_STATE_SETTINGS if checkpoint.is_local else {}
        )
        with _STARTING, default_settings(self.spark, settings):
            return writer.option("checkpointLocation", checkpoint.path).start()


class MicroBatch:
    """A micro-batch's ``rows``, with access to the job's tables scoped to that batch.

    Writes to different tables run concurrently so that small writes don't leave the cluster idle.
    """

    def __init__(
        self, df: DataFrame, config: JobConfig, number: int, written: set[str]
    ):
        self.rows = df
        self.number = number
        self.inputs: Mapping[str, DataFrame] = {}
        self.summaries: dict[str, LogSummary] = {}
        self._spark = df.sparkSession
        self._config = config
        self._scope = BatchScope(number, self._submit, self.materialize, written)
        self._temporaries = ExitStack()
        self._writers = ThreadPoolExecutor(_PARALLEL_WRITES)
        self._writes: list[Future] = []

    def run(self, step: Callable[["MicroBatch"], None]) -> None:
        """Run ``step`` and block until all of its writes are committed."""
        with self._temporaries, self._writers:
            step(self)
            for future in self._writes:
                future.result()

    def _submit(self, write_fn: Callable[[], None]) -> Future:
        self._writes.append(
            self._writers.submit(inheritable_thread_target(self._spark)(write_fn))
        )
        return self._writes[-1]

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the batch ends.

        Caching is eager so that concurrent writes don't each recompute the DataFrame, and so that
        joins are planned using its actual size.
        """
        self._temporaries.enter_context(cached(df))
        _force_evaluation(df.select())
        return df

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the job's state directory until the batch ends.

        Unlike :meth:`keep`, this truncates the lineage, avoiding the slow planning caused by nested caches.
        """
        return self._temporaries.enter_context(
            materialized(df, f"{self._config.state}/scratch")
        )

    def table(self, name: str, layout: Layout = Layout()) -> Table:
        """Return an output table."""
        return Table(
            self._spark, f"{self._config.output}/{name}", layout, scope=self._scope
        )

    def keyed_table(
        self, name: str, keys: Sequence[str], version: str | None = None
    ) -> KeyedTable:
        """Return an output table with one row per key."""
        return KeyedTable(
            self._spark,
            f"{self._config.output}/{name}",
            keys,
            version,
            scope=self._scope,
        )

    def buffer(self, name: str) -> Table:
        """Return a table for short-lived state, which each batch overwrites with the rows still needed."""
        return Table(self._spark, f"{self._config.state}/{name}", scope=self._scope)

    def store(
        self, name: str, keys: Sequence[str], version: str | None = None
    ) -> KeyedTable:
        """Return a keyed table for long-lived state, in which each batch updates only its own keys."""
        return KeyedTable(
            self._spark,
            f"{self._config.state}/{name}",
            keys,
            version,
            scope=self._scope,
        )


def _union_streams(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named streams, tagging each row with its stream's name."""
    column_types = {column for df in inputs.values() for column in df.dtypes}
    if len(column_types) != len({name for name, _ in column_types}):
        raise ValueError(
            f"columns of one name must have one type in all inputs: {sorted(column_types)}"
        )
    return merge(
        *[df.withColumn(_INPUT, lit(name)) for name, df in inputs.items()], fill=True
    )


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _last_batch_id(query: StreamingQuery) -> int | None:
    return progress.batchId if (progress := query.lastProgress) else None


def _await_current_batch(query: StreamingQuery) -> None:
    completed_batch_id = _last_batch_id(query)
    while (
        query.status["isTriggerActive"] and _last_batch_id(query) == completed_batch_id
    ):
        if query.awaitTermination(_POLL_SECONDS):
            break


def _log_batches(query: StreamingQuery, name: str, after: str | None) -> str | None:
    """Log the non-empty batches that started later than ``after``, and return the latest batch's start time."""
    if (
        not _logger.isEnabledFor(logging.INFO)
        or not query.lastProgress
        or query.lastProgress.timestamp == after
    ):
        return after
    reports = [
        progress
        for progress in query.recentProgress
        if progress.timestamp > (after or "")
    ]
    for progress in reports:
        if progress.numInputRows:
            seconds = progress.batchDuration / 1000
            _logger.info(
                "%s: batch %d read %d rows in %.1f s",
                name,
                progress.batchId,
                progress.numInputRows,
                seconds,
            )
    return max((progress.timestamp for progress in reports), default=after)


def _schema_without_watermark(df: DataFrame) -> StructType:
    """Return a stream's schema without the watermark metadata on its columns."""
    return StructType(
        [StructField(column.name, column.dataType) for column in df.schema]
    )
