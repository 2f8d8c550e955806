"""Load text files into topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rillwork.operators.errors import OnError, handle_bad_records
from rillwork.operators.records import KEY_COL, merge
from rillwork.operators.totals import max_of
from rillwork.sources.lines import LineFormat, split_keys
from rillwork.sources.tables import Layout
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.ordered import add_totals

# Topics whose lines have the format ``key|value``.
KEYED_TOPICS = ("players", "products", "pulse-events", "body-temp-events")


def load_topics(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    files: LineFormat = LineFormat(),
    keyed_topics: Sequence[str] = KEYED_TOPICS,
    separator: str = "|",
    on_error: OnError = OnError.SKIP,
) -> DataFrame:
    """Load the text files under ``<source>/topic=<name>/`` as keyed records, partitioned by topic.

    Loading is incremental: files loaded by earlier runs are skipped. A keyed line without a separator goes unchanged
    to ``quarantine``. Payloads are not validated. Returns every line loaded so far with an ``accepted`` flag.
    """

    def process_batch(batch: MicroBatch) -> None:
        offset_store = batch.store("offsets", ["topic"])
        lines = batch.keep(files.number(batch.rows, offset_store.read_if_written()))
        records = split_keys(lines, col("topic").isin(*keyed_topics), separator)
        reason = when(col("payload").isNull(), "no_separator")
        accepted = handle_bad_records(
            records, reason, batch.table("quarantine").append, on_error, lines.columns
        )
        batch.table("topics", Layout(("topic",))).append(
            accepted.select("seq", "topic", KEY_COL, "payload")
        )
        add_totals(lines, offset_store, {"seq": max_of("seq")})

    job = Job(spark, source, config)
    job.each_batch(files.stream(spark, source), "topics", process_batch)
    loaded = merge(
        job.table("topics").read(), job.table("quarantine").read(), fill=True
    )
    return loaded.select(
        "seq", "topic", col("reason").isNull().alias("accepted"), KEY_COL, "payload"
    )
