"""A minimal streaming job that serves as a template for new ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from rillwork.operators.records import KEY_COL
from rillwork.streaming.job import Job, JobConfig
from rillwork.streaming.topics import Sink


def greet_users(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    sink: Sink = Sink()
) -> DataFrame:
    """Append ``Hello <name>!`` to ``greetings`` for every line of the ``users`` topic.

    The job is stateless, which makes it a quick smoke test that a cluster can read input and write output and
    checkpoints. With a broker sink, each greeting is produced as plain text with a null key.
    """
    job = Job(spark, source, config)
    names = job.stream("topic_lines").filter(col("topic") == "users")
    greeting = concat(lit("Hello "), "line", lit("!"))
    greetings = names.select("seq", greeting.alias("greeting"))
    if not sink.broker:
        return job.publish(greetings, "greetings")
    records = greetings.withColumns(
        {KEY_COL: lit(None).cast("string"), "payload": col("greeting")}
    )
    job.each_batch(
        records, "greetings", lambda batch: sink.append(batch, "greetings", batch.rows)
    )
    return job.table("greetings").read().select(greetings.columns)
