"""Spark session setup, and shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rillwork.sources.files import Folder


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that displays timestamps in UTC. Results don't depend on the session time zone."""
    builder = SparkSession.builder.appName("rillwork")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A micro-batch can exceed Spark's default codegen cache of 100 classes, which would force recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillwork-"))
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, parent: str | None = None) -> str:
    """Create an empty directory under ``parent`` or the shared directory. It is deleted when the application exits."""
    workspace = Folder(
        spark, f"{parent or get_shared_folder(spark) + '/rillwork'}/{uuid.uuid4().hex}"
    )
    workspace.create_temporary()
    return workspace.path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to the shared directory and reading them back.

    Besides truncating the lineage, this gives the planner accurate size statistics, so it broadcasts
    the data only if it is small, and otherwise picks a join whose skewed partitions it can split.
    """
    return _write_and_read(rows, create_workspace(rows.sparkSession), compression)


@contextmanager
def materialized(rows: DataFrame, parent: str | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits."""
    workspace = create_workspace(rows.sparkSession, parent)
    try:
        yield _write_and_read(rows, workspace)
    finally:
        Folder(rows.sparkSession, workspace).remove()


def _write_and_read(
    rows: DataFrame, workspace: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{workspace}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{workspace}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the ``with`` block for reuse across several writes. Lost cache blocks are recomputed."""
    # Column compression takes longer than the few scans that such a short-lived cache serves.
    with default_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the ``with`` block, without overriding any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
