"""Batch and streaming readers for the input logs.

A source is a directory with one ``<log>.parquet`` per log, either a single file or an append-only directory of files.
It may also be a broker (:mod:`rillwork.sources.broker`), where ``on_error`` controls how decoding errors are handled.
"""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, unix_micros
from pyspark.sql.types import StructType

from rillwork.functions.times import utc_date
from rillwork.operators.errors import OnError
from rillwork.operators.records import merge
from rillwork.sources import broker
from rillwork.sources.files import Folder
from rillwork.sources.schemas import SCHEMAS


def log_path(source: str, log: str) -> str:
    """Return the path of a log within a source."""
    return f"{source.rstrip('/')}/{log}.parquet"


def read_log(
    spark: SparkSession, source: str, log: str, on_error: OnError = OnError.FAIL
) -> DataFrame:
    """Read all records currently in a log as a batch DataFrame."""
    if broker.is_broker(source):
        return broker.decode_log(
            broker.consume(spark.read, source, [log]), log, on_error
        )
    return spark.read.schema(SCHEMAS[log]).parquet(log_path(source, log))


def stream_log(
    spark: SparkSession,
    source: str,
    log: str,
    files_per_batch: int | None = None,
    on_error: OnError = OnError.FAIL,
) -> DataFrame:
    """Read a log as a stream, starting from its earliest record."""
    if broker.is_broker(source):
        return broker.decode_log(
            broker.consume(spark.readStream, source, [log]), log, on_error
        )
    return stream_files(spark, log_path(source, log), SCHEMAS[log], files_per_batch)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None,
) -> DataFrame:
    """Read a Parquet file or append-only directory as a stream. Files are processed oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file(""):
        # The file stream source accepts a directory or a glob pattern, but not a plain file path.
        parent, separator, file_name = path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{file_name}}}")
    return reader.parquet(path)


def has_unread_files(
    spark: SparkSession,
    source: str,
    log: str,
    files_per_batch: int | None,
    checkpoint: str,
) -> bool:
    """Return whether the ``files_per_batch`` limit has left any log files out of the micro-batches started so far.

    The stream's checkpoint lists every file assigned to a micro-batch, one JSON object per line.
    """
    path = log_path(source, log)
    if (
        broker.is_broker(source)
        or not files_per_batch
        or Folder(spark, path).file_count() <= files_per_batch
    ):
        return False
    relative_path = substring_index("path", f"/{log}.parquet/", -1).alias("file")
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("_metadata.file_path").alias("path"))
    )
    checkpointed_df = spark.read.schema("path string").json(f"{checkpoint}/sources/*")
    return (
        not files_df.select(relative_path)
        .join(checkpointed_df.select(relative_path), "file", "left_anti")
        .isEmpty()
    )


def replay(
    spark: SparkSession,
    source: str,
    target: str,
    logs: Sequence[str],
    parts: int,
    order: str = "seq",
) -> Iterator[int]:
    """Append stored logs to the source at ``target`` in ``parts`` roughly equal chunks, pausing after each.

    Stored files are unordered. Replaying them by ``seq`` or ``record_ts`` lets a streaming job backfill
    incrementally, with a checkpoint per chunk. All logs are split at the same boundaries, so they stay
    aligned. Yields the index of each chunk once it has been written.
    """
    position = unix_micros(order) if order == "record_ts" else col(order)
    log_dfs = {log: read_log(spark, source, log) for log in logs}
    positions_df = merge(
        *[df.select(position.alias("position")) for df in log_dfs.values()]
    )
    quantiles = positions_df.approxQuantile(
        "position", [part / parts for part in range(parts)], 0.1 / parts
    )[1:]
    bounds = [-(2**63), *sorted({int(quantile) for quantile in quantiles}), None]
    for part, (lower, upper) in enumerate(zip(bounds, bounds[1:])):
        in_range = (
            position >= lower
            if upper is None
            else (position >= lower) & (position < upper)
        )
        for log, df in log_dfs.items():
            df.filter(in_range).write.mode("append").parquet(log_path(target, log))
        yield part


def replay_days(
    spark: SparkSession, source: str, target: str, logs: Sequence[str]
) -> Iterator[date]:
    """Like :func:`replay`, with one chunk per UTC date of ``record_ts``. Yields each date once it has been written."""
    log_dfs = {log: read_log(spark, source, log) for log in logs}
    record_date = utc_date("record_ts").alias("day")
    for (day,) in sorted(
        merge(*[df.select(record_date) for df in log_dfs.values()]).distinct().collect()
    ):
        for log, df in log_dfs.items():
            df.filter(record_date == day.isoformat()).write.mode("append").parquet(
                log_path(target, log)
            )
        yield day
