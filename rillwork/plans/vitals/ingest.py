"""Load vital signs into typed tables and recover records with malformed timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    replace,
    timestamp_millis,
    when,
)

from rillwork.functions.text import matches
from rillwork.functions.times import parse_instant
from rillwork.operators.clock import with_payload_time
from rillwork.operators.errors import OnError, handle_bad_records
from rillwork.operators.records import KEY_COL, merge, filter_not_null
from rillwork.plans.vitals import pulses
from rillwork.session import cached
from rillwork.sources.keyed_json import OK
from rillwork.sources.lines import LineFormat, decode_keyed_lines
from rillwork.sources.tables import Table
from rillwork.streaming.job import Job, JobConfig

PULSE_TOPIC = "pulse-events"
TEMPERATURE_TOPIC = "body-temp-events"

_SCHEMAS = {
    PULSE_TOPIC: "timestamp string",
    TEMPERATURE_TOPIC: "timestamp string, temperature double, unit string",
}


def load_vitals(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    files: LineFormat = LineFormat(),
    on_error: OnError = OnError.SKIP,
) -> DataFrame:
    """Load ``patient|JSON`` text files into the ``pulses`` and ``temperatures`` tables.

    Lines with a missing key, an invalid payload or a malformed timestamp are written unchanged to ``quarantine``.
    Lines with no timestamp are still loaded. Returns the outcome of every line, plus the values of the loaded ones.
    """
    job = Job(spark, source, config)
    quarantine = job.table("quarantine")
    decoded_dfs = [
        decode_keyed_lines(files.read(spark, source, topic), schema).select(
            "seq",
            "topic",
            "line",
            "outcome",
            col(KEY_COL).alias("patient_id"),
            "value.*",
        )
        for topic, schema in _SCHEMAS.items()
    ]
    parsed_df = with_payload_time(
        merge(*decoded_dfs, fill=True), "timestamp"
    ).withColumnRenamed("payload_ts", "event_ts")
    reason = when(col("outcome") != OK, col("outcome")).when(
        col("malformed_time").isNotNull(), "bad_time"
    )
    common_cols = ["seq", "topic", "patient_id", "event_ts"]
    measurement_cols = ["temperature", "unit"]
    is_pulse = col("topic") == PULSE_TOPIC
    with cached(parsed_df) as lines_df:
        valid_df = handle_bad_records(
            lines_df, reason, quarantine.replace, on_error, ["seq", "topic", "line"]
        )
        pulses_df = job.publish(
            valid_df.filter(is_pulse).select(*common_cols), "pulses"
        )
        temperatures_df = job.publish(
            valid_df.filter(~is_pulse).select(*common_cols, *measurement_cols),
            "temperatures",
        )
    outcome = coalesce("reason", lit(OK)).alias("outcome")
    all_lines_df = merge(pulses_df, temperatures_df, quarantine.read(), fill=True)
    return all_lines_df.select(
        "seq", "topic", outcome, "patient_id", "event_ts", *measurement_cols
    )


def repair_timestamp(column: str) -> Column:
    """Parse two known malformed timestamp formats sent by devices, returning null for anything else.

    The formats are ``yyyy-MM-dd HH:mm:ss.SSS`` without a time zone (interpreted as UTC) and epoch milliseconds.
    """
    is_naive = matches(column, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}")
    is_epoch = matches(column, r"\d{13}")
    utc_ts = parse_instant(concat(replace(column, lit(" "), lit("T")), lit("Z")))
    return when(is_naive, utc_ts).when(
        is_epoch, timestamp_millis(col(column).try_cast("bigint"))
    )


def replay_dead_letters(clean_table: Table, dead_letter_table: Table) -> None:
    """Move dead-letter records with repairable timestamps into the clean table.

    The replay is idempotent: the clean table is written first and each ``seq`` is appended at most once, so
    rerunning an interrupted or completed replay produces the same state.
    """
    dead_letters_df = dead_letter_table.read().withColumn(
        "event_ts", repair_timestamp("malformed_time")
    )
    repaired_df = filter_not_null(dead_letters_df, "event_ts").withColumn(
        "recovered", lit(True)
    )
    existing_df = clean_table.read()
    clean_table.append(
        repaired_df.join(existing_df.filter("recovered"), "seq", "left_anti").select(
            *existing_df.columns
        )
    )
    dead_letter_table.replace(
        dead_letters_df.filter(col("event_ts").isNull()).drop("event_ts")
    )


def recover_pulses(
    spark: SparkSession, source: str, config: JobConfig | None = None
) -> DataFrame:
    """Split the pulse log into ``clean-pulses`` and ``dead-letters``, then replay the dead letters.

    Returns every record that had a malformed time, and whether it was recovered.
    """
    job = Job(spark, source, config)
    clean_table = job.table("clean-pulses")
    dead_letter_table = job.table("dead-letters")
    with cached(with_payload_time(job.read(pulses.LOG), "event_time")) as parsed_df:
        is_malformed = col("malformed_time").isNotNull()
        valid_df = (
            parsed_df.filter(~is_malformed)
            .drop("malformed_time")
            .withColumnRenamed("payload_ts", "event_ts")
        )
        clean_table.replace(valid_df.withColumn("recovered", lit(False)))
        dead_letter_table.replace(parsed_df.filter(is_malformed).drop("payload_ts"))
    replay_dead_letters(clean_table, dead_letter_table)
    unrecovered_df = dead_letter_table.read().withColumn("recovered", lit(False))
    result_df = merge(clean_table.read().filter("recovered"), unrecovered_df, fill=True)
    return result_df.select("seq", "patient_id", "recovered", "event_ts")
