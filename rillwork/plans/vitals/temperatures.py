"""Body temperature smoothing and anomaly detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from rillwork.functions.times import MINUTE
from rillwork.operators.fold import Fold, fold_by_key
from rillwork.operators.records import filter_not_null
from rillwork.operators.totals import count_rows, sum_of
from rillwork.plans.vitals.pulses import with_device_time
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.ordered import fold_into
from rillwork.streaming.sequencing import each_ordered_batch
from rillwork.streaming.windows import trailing_totals

LOG = "body_temp_events"


def exponential_smoothing(weight: float) -> Fold:
    """Build an exponential moving average fold with smoothing factor ``weight``, seeded with the first temperature."""
    decay = 1 - weight

    def update_state(state: dict | None, reading: dict) -> dict:
        temperature = reading["temperature"]
        seq = reading["seq"]
        if state is None:
            return {
                "first": temperature,
                "smoothed": temperature,
                "reading_count": 1,
                "last_seq": seq,
            }
        smoothed = decay * state["smoothed"] + weight * temperature
        return {
            **state,
            "smoothed": smoothed,
            "reading_count": state["reading_count"] + 1,
            "last_seq": seq,
        }

    def merge_states(earlier: dict, later: dict) -> dict:
        # The later state was seeded with its first reading, not the earlier average. That error decays per reading.
        correction = decay ** later["reading_count"] * (
            earlier["smoothed"] - later["first"]
        )
        return {
            "first": earlier["first"],
            "smoothed": later["smoothed"] + correction,
            "reading_count": earlier["reading_count"] + later["reading_count"],
            "last_seq": later["last_seq"],
        }

    state_type = (
        "struct<first:double,smoothed:double,reading_count:bigint,last_seq:bigint>"
    )
    return Fold(
        start=lambda: None, step=update_state, state_type=state_type, merge=merge_states
    )


def smooth_temperatures(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    weight: float = 0.2,
    fold: Fold | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Maintain each patient's exponentially smoothed temperature, processing readings in arrival order.

    Smoothing dampens isolated outliers. Each step depends on the previous one, so no built-in aggregate can compute
    it. Pass a custom ``fold`` over structs of ``seq`` and ``temperature`` to return that fold's ``state`` for each
    patient instead.
    """
    table_name = "smoothed-temperatures"
    keys = ["patient_id"]
    output_cols = (
        ["state"]
        if fold
        else ["state.smoothed", "state.reading_count", "state.last_seq"]
    )
    reading, fold = struct("seq", "temperature"), fold or exponential_smoothing(weight)

    def process_batch(batch: MicroBatch) -> None:
        fold_into(batch.rows, batch.keyed_table(table_name, keys), reading, fold)

    job = Job(spark, source, config)
    readings_df = filter_not_null(
        job.read(LOG, streaming), *keys, "temperature"
    ).select("seq", *keys, "temperature")
    if streaming:
        each_ordered_batch(job, readings_df, table_name, process_batch)
        states_df = job.keyed_table(table_name, keys).read()
    else:
        states_df = job.publish(
            fold_by_key(readings_df, keys, reading, fold), table_name
        )
    return states_df.select(*keys, *output_cols)


def flag_temperature_jumps(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    span: timedelta = 5 * MINUTE,
    min_readings: int = 3,
    jump: float = 1.5,
    grace: timedelta = MINUTE,
) -> DataFrame:
    """Append Fahrenheit readings that deviate by more than ``jump`` from the patient's mean over the prior ``span``.

    A baseline requires at least ``min_readings`` readings. Deviations are rounded to six decimals so that
    floating-point summation order can't push a reading over the threshold. A reading more than ``grace`` behind the
    latest reading of an earlier batch no longer has a baseline available, and is written to ``late``.
    """
    columns = ["seq", "patient_id", "event_ts", "temperature"]
    aggregates = {"baseline_count": count_rows(), "baseline_sum": sum_of("temperature")}

    def process_batch(batch: MicroBatch) -> None:
        with_baseline_df = trailing_totals(
            batch, ["patient_id"], "event_ts", aggregates, span, grace
        )
        baseline = col("baseline_sum") / col("baseline_count")
        deviation = F.round(F.abs(col("temperature") - baseline), 6)
        anomalies_df = with_baseline_df.filter(
            (col("baseline_count") >= min_readings) & (deviation > jump)
        )
        batch.table("anomalies").append(
            anomalies_df.select(
                *columns, "baseline_count", baseline.alias("baseline_avg")
            )
        )

    job = Job(spark, source, config)
    readings_df = with_device_time(
        filter_not_null(job.stream(LOG), "temperature").filter(col("unit") == "F")
    )
    job.each_batch(readings_df.select(*columns), "anomalies", process_batch)
    return job.table("anomalies").read()
