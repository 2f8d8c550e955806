"""Probes that count and print records at points in a job without modifying them."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json


class Probes:
    """Labelled observation points for one job. Counts are collected as the job runs, with no extra pass.

    Probes whose labels are in ``printed`` also print their records. On a stream, each micro-batch's counts
    appear under their labels in the query's ``observedMetrics``.
    """

    def __init__(self, printed: Collection[str] = ()):
        self._printed = printed
        self._observations: dict[str, Observation] = {}

    def peek(self, records: DataFrame, label: str) -> DataFrame:
        """Attach a record count metric under ``label`` and return the records unchanged."""
        if label in self._printed:
            records = print_records(records, label)
        count = F.count(lit(1)).alias("record_count")
        if records.isStreaming:
            return records.observe(label, count)
        self._observations[label] = Observation()
        return records.observe(self._observations[label], count)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the ``record_count`` for each ``label`` in a batch job. Blocks until the job has run."""
        counts = [
            observation.get.get("record_count", 0)
            for observation in self._observations.values()
        ]
        return spark.createDataFrame(
            pa.table({"label": list(self._observations), "record_count": counts})
        )


def print_records(records: DataFrame, label: str) -> DataFrame:
    """Return the records unchanged, printing each to the executor log as ``[label]: {json}`` when it is processed."""

    def print_batches(batches):
        for batch in batches:
            for line in batch.column("_line").to_pylist():
                print(f"[{label}]: {line}", flush=True)
            yield batch.drop_columns("_line")

    return records.withColumn("_line", to_json(struct("*"))).mapInArrow(
        print_batches, records.schema
    )
