"""All patients and readings in this file are synthetic test data."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rillwork.functions.times import DAY, HOUR
from rillwork.operators.errors import BadRecordError, OnError
from rillwork.operators.fold import Fold
from rillwork.plans.vitals import alerts, ingest, pulses, temperatures
from rillwork.sources.logs import replay
from rillwork.sources.tables import Table
from tests.support import (
    NUMBERED_FORMAT,
    START,
    assert_matches_sql,
    at,
    run_reference_sql,
    iso_timestamp,
    read_job_output,
    collect_sorted_rows,
    write_lines,
)

LOW_THRESHOLD_RULE = replace(alerts.AlertRule(), high_pulse=2)


def make_pulse_event(seconds, patient_id="a"):
    return {"patient_id": patient_id, "event_time": iso_timestamp(seconds)}


def reading(seconds, temperature, patient_id="a"):
    return {
        **make_pulse_event(seconds, patient_id),
        "temperature": temperature,
        "unit": "F",
    }


def test_alert_requires_fever_and_high_pulse_in_closed_window(spark, source, config):
    source.append(
        "pulse_events",
        [make_pulse_event(n / 2) for n in range(100)]
        + [make_pulse_event(n / 2, "b") for n in range(99)],
    )
    source.append(
        "body_temp_events",
        [reading(66, 100.4), reading(66, 100.5), reading(66, 104, "b")],
    )
    assert (
        collect_sorted_rows(alerts.monitor_patients(spark, source.path, config)) == []
    )

    source.append(
        "pulse_events",
        [make_pulse_event(75, None), {"patient_id": "a", "event_time": "soon"}],
    )
    alerts_df = alerts.monitor_patients(spark, source.path, config)
    assert collect_sorted_rows(alerts_df) == [
        (0, "a", START, 100, 2, at(66), 100.5, "F")
    ]
    ((key, payload),) = collect_sorted_rows(
        read_job_output(spark, config, "alerts"), "record_key", "payload"
    )
    body_temp = {
        "timestamp": "2025-03-04T00:01:06.000000Z",
        "temperature": 100.5,
        "unit": "F",
    }
    assert (key, json.loads(payload)) == (
        "a",
        {"heart_rate": 100, "body_temp": body_temp},
    )
    assert collect_sorted_rows(
        read_job_output(spark, config, "pulse-counts"), "patient_id", "beat_count"
    ) == [("a", 100), ("b", 99)]
    quarantined_df = read_job_output(spark, config, "quarantine/pulse_events")
    assert collect_sorted_rows(quarantined_df, "seq", "reason") == [
        (200, "missing_patient_id"),
        (201, "malformed_time"),
    ]


def test_pulse_count_is_retained_while_temperature_stream_lags_by_days(
    spark, source, config
):
    source.append(
        "pulse_events",
        [
            make_pulse_event(1),
            make_pulse_event(2),
            make_pulse_event(5 * DAY.total_seconds()),
        ],
    )
    source.append("body_temp_events", [reading(-500, 98)])
    alerts.monitor_patients(spark, source.path, config, rule=LOW_THRESHOLD_RULE)
    source.append(
        "body_temp_events", [reading(62, 101), reading(62.001, 101), reading(500, 98)]
    )
    alerts_df = alerts.monitor_patients(
        spark, source.path, config, rule=LOW_THRESHOLD_RULE
    )

    assert collect_sorted_rows(alerts_df, "heart_rate", "temp_ts") == [(2, at(62))]


def test_partition_lagging_by_days_still_triggers_alert(
    spark, source, config, tiny_limits
):
    lag_seconds = 2 * DAY.total_seconds()
    source.append(
        "pulse_events",
        [make_pulse_event(-2), make_pulse_event(-1), make_pulse_event(lag_seconds)],
    )
    source.append("body_temp_events", [reading(3599, 101, "b")])
    batches = [
        [reading(lag_seconds, 98)],
        [reading(lag_seconds + 1, 98)],
        [{**reading(30, 101), "log_partition": 1}],
    ]
    for batch in batches:
        source.append("body_temp_events", batch)
        alerts.monitor_patients(spark, source.path, config, rule=LOW_THRESHOLD_RULE)
    source.append(
        "pulse_events",
        [
            {**make_pulse_event(seconds, "b"), "log_partition": 1}
            for seconds in (3601, 3602, 4000)
        ],
    )
    alerts_df = alerts.monitor_patients(
        spark, source.path, config, rule=LOW_THRESHOLD_RULE
    )
    assert collect_sorted_rows(alerts_df, "patient_id", "temp_ts") == [
        ("a", at(30)),
        ("b", at(3599)),
    ]


def test_monitor_raises_on_missing_timestamp_with_fail_policy(spark, source):
    source.append("pulse_events", [{"patient_id": "a"}, make_pulse_event(1)])
    with pytest.raises(BadRecordError, match="record 1 was rejected: missing_event_ts"):
        alerts.monitor_patients(spark, source.path, on_error=OnError.FAIL)


def test_incomplete_and_duplicate_pulses_are_handled_per_partition_across_restarts(
    spark, source, config
):
    untimed_event = {"patient_id": "a"}
    pre_epoch_event = {"log_partition": 2, "event_time": "1901-01-01T00:00:00+01:00"}
    batches = [
        [
            untimed_event,
            make_pulse_event(1),
            {**make_pulse_event(1), "seq": 2},
            {**make_pulse_event(900), "log_partition": None},
            pre_epoch_event,
        ],
        [],
        [
            untimed_event,
            {**untimed_event, "log_partition": 1},
            {**untimed_event, "log_partition": None},
            make_pulse_event(75, None),
        ],
    ]
    source.append(
        "body_temp_events",
        [reading(2, 101), {**untimed_event, "temperature": 102}, reading(3, None)],
    )
    for batch in batches:
        source.append("pulse_events", batch)
        alerts_df = alerts.monitor_patients(
            spark, source.path, config, rule=LOW_THRESHOLD_RULE
        )

    assert collect_sorted_rows(alerts_df, "heart_rate", "temp_seq", "temp_ts") == [
        (3, 1, at(2)),
        (3, 2, at(2)),
    ]
    assert collect_sorted_rows(
        read_job_output(spark, config, "quarantine/pulse_events"), "seq", "reason"
    ) == [
        (1, "missing_event_ts"),
        (5, "missing_patient_id"),
        (7, "missing_event_ts"),
        (8, "missing_event_ts"),
        (9, "missing_patient_id"),
    ]


def test_skipped_out_of_order_pulse_does_not_advance_stream_time(spark, source, config):
    config = replace(config, on_disorder=OnError.SKIP)
    for seconds_by_seq in ({5: 1}, {4: 900}, {5: 900, 6: 2, 7: 75}):
        source.append(
            "pulse_events",
            [
                {**make_pulse_event(seconds), "seq": seq}
                for seq, seconds in seconds_by_seq.items()
            ],
        )
        alerts.monitor_patients(spark, source.path, config)

    assert collect_sorted_rows(
        read_job_output(spark, config, "pulse-counts"), "window_start", "beat_count"
    ) == [(START, 2)]
    assert collect_sorted_rows(
        read_job_output(spark, config, "out-of-order-pulse_events"), "seq"
    ) == [(4,), (5,)]


def test_backfill_overwrites_only_partitions_in_date_range(spark, source, config):
    day_offsets = (0, DAY.total_seconds())
    source.append(
        "pulse_events",
        [
            make_pulse_event(offset + seconds)
            for offset in day_offsets
            for seconds in (1, 2)
        ],
    )
    source.append("body_temp_events", [reading(offset, 101) for offset in day_offsets])
    for _ in range(2):
        assert (
            alerts.backfill_alerts(
                spark, source.path, config, rule=LOW_THRESHOLD_RULE
            ).count()
            == 2
        )
    stricter_rule = replace(LOW_THRESHOLD_RULE, fever=102)
    alerts_df = alerts.backfill_alerts(
        spark, source.path, config, rule=stricter_rule, first_day=(START + DAY).date()
    )
    assert collect_sorted_rows(alerts_df, "window_start") == [(START,)]
    for _ in range(2):
        alerts_df = alerts.backfill_alerts(
            spark,
            source.path,
            config,
            rule=LOW_THRESHOLD_RULE,
            first_day=(START + DAY).date(),
        )
    assert collect_sorted_rows(alerts_df, "window_start") == [(START,), (START + DAY,)]
    assert len(list(Path(config.output).glob(f"*/*/alert_date={START.date()}"))) == 2


@pytest.mark.parametrize("logs", ["sample_logs", "odd_logs"])
def test_live_counts_include_all_on_time_pulses_without_double_counting(
    spark, request, source, config, logs
):
    logs_path = request.getfixturevalue(logs)
    for _ in replay(spark, logs_path, source.path, ["pulse_events"], parts=3):
        counts = collect_sorted_rows(
            pulses.maintain_live_pulse_counts(spark, source.path, config)
        )
    live_counts = {(patient_id, start): count for patient_id, start, count in counts}
    for patient_id, start, total_count, on_time_count, _ in collect_sorted_rows(
        run_reference_sql(logs_path, "beats_per_minute")
    ):
        assert on_time_count <= live_counts.pop((patient_id, start), 0) <= total_count
    assert not live_counts


def test_live_counts_evict_closed_windows_from_state(spark, source, config):
    for batch in (
        [make_pulse_event(1), make_pulse_event(75)],
        [make_pulse_event(2), make_pulse_event(76)],
    ):
        source.append("pulse_events", batch)
        counts = pulses.maintain_live_pulse_counts(spark, source.path, config)
    assert collect_sorted_rows(counts) == [("a", START, 1), ("a", at(60), 2)]
    state_df = spark.read.format("statestore").load(
        f"{config.state}/checkpoints/pulse-counts"
    )
    assert collect_sorted_rows(state_df.select("value.count")) == [(2,)]


def test_live_counts_include_initial_pulse_before_unix_epoch(spark, source):
    source.append(
        "pulse_events", [{"patient_id": "a", "event_time": "1970-01-01T00:00:05+01:00"}]
    )
    assert collect_sorted_rows(
        pulses.maintain_live_pulse_counts(spark, source.path)
    ) == [("a", datetime(1969, 12, 31, 23), 1)]


def test_processing_time_windows_ignore_event_time(spark, source, config):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    for _ in range(2):
        source.append(
            "pulse_events",
            [make_pulse_event(0), {"patient_id": "a"}, make_pulse_event(0, None)],
        )
        counts = pulses.maintain_processing_time_counts(
            spark, source.path, config, size=HOUR
        )
    assert collect_sorted_rows(
        counts.groupBy("patient_id").agg(F.sum("beat_count"))
    ) == [("a", 4)]
    assert all(
        started_at - HOUR < start < started_at + HOUR
        for (start,) in collect_sorted_rows(counts, "window_start")
    )


def test_time_domain_is_configurable_and_validated(spark, source):
    source.append("pulse_events", [{**make_pulse_event(0), "record_ts": at(61)}])
    assert collect_sorted_rows(
        pulses.compare_time_domains(spark, source.path, domains=["ingestion"])
    ) == [("ingestion", at(60), 1)]
    with pytest.raises(ValueError, match="time domain"):
        pulses.compare_time_domains(spark, source.path, domains=["lunar"])


def test_batch_smoothing_matches_reference_sql(spark, odd_logs):
    smoothed_df = temperatures.smooth_temperatures(spark, odd_logs, streaming=False)
    assert_matches_sql(smoothed_df, odd_logs, "smooth_temperatures")


def test_custom_fold_state_persists_across_restarts(spark, source, config):
    history_fold = Fold(
        start=str,
        step=lambda acc, row: f"{acc}>{row['temperature']:g}",
        state_type="string",
    )
    for batch in ([98, None, 99], [97]):
        source.append(
            "body_temp_events", [reading(0, temperature) for temperature in batch]
        )
        states = temperatures.smooth_temperatures(
            spark, source.path, config, fold=history_fold
        )
    assert collect_sorted_rows(states) == [("a", ">98>99>97")]


def test_baseline_includes_readings_from_previous_runs(spark, source, config):
    batches = [
        [
            reading(-1, 50),
            reading(0, 98),
            reading(100, 98),
            reading(200, 98),
            reading(300, 90, "b"),
        ],
        [reading(300, 104, "b")],
        [reading(300, 98), reading(300, 104), reading(301, 98)],
    ]
    for batch in batches:
        source.append("body_temp_events", batch)
        flagged_df = temperatures.flag_temperature_jumps(spark, source.path, config)
    assert_matches_sql(flagged_df, source.path, "flag_temperature_jumps")
    assert (at(300), 104.0, 3, 98.0) in collect_sorted_rows(
        flagged_df, "event_ts", "temperature", "baseline_count", "baseline_avg"
    )


def test_loading_sample_files_matches_reference_sql(spark, sample_files, sample_logs):
    assert_matches_sql(
        ingest.load_vitals(spark, sample_files, files=NUMBERED_FORMAT),
        sample_logs,
        "load_vitals",
    )


def test_invalid_lines_are_classified_by_error_type(spark, tmp_path, config):
    input_dir = tmp_path / "files"
    write_lines(
        input_dir,
        ingest.PULSE_TOPIC,
        ['a|{"temperature": "x"}', "a", "|{}", "a|", 'a|{"timestamp": ""}'],
    )
    write_lines(
        input_dir,
        ingest.TEMPERATURE_TOPIC,
        ['a|{"temperature": "x"}', f'a|{{"timestamp": "{iso_timestamp(1)}"}}'],
    )
    outcomes = collect_sorted_rows(
        ingest.load_vitals(spark, str(input_dir), config), "topic", "seq", "outcome"
    )

    assert [outcome for *_, outcome in outcomes] == [
        "corrupt",
        "ok",
        "ok",
        "no_key",
        "no_key",
        "empty",
        "bad_time",
    ]
    assert collect_sorted_rows(
        read_job_output(spark, config, "pulses"), "patient_id", "event_ts"
    ) == [("a", None)]
    assert collect_sorted_rows(
        read_job_output(spark, config, "temperatures"), "patient_id", "event_ts"
    ) == [("a", at(1))]


def test_dead_letter_replay_is_idempotent_after_interruption(spark, source, config):
    event_times = [
        iso_timestamp(0),
        None,
        "2025-03-04 00:00:01.500",
        "1741046402000",
        "2025-02-30 00:00:00.000",
    ]
    source.append(
        "pulse_events",
        [{"patient_id": "a", "event_time": event_time} for event_time in event_times],
    )
    dead_letters = ingest.recover_pulses(spark, source.path, config)
    assert collect_sorted_rows(dead_letters, "seq", "event_ts") == [
        (3, at(1.5)),
        (4, at(2)),
        (5, None),
    ]

    clean_table, dead_letter_table = (
        Table(spark, f"{config.output}/{name}")
        for name in ("clean-pulses", "dead-letters")
    )
    pre_replay_path = str(min(Path(dead_letter_table.folder.path).iterdir()))
    dead_letter_table.replace(spark.read.parquet(pre_replay_path))
    for _ in range(2):
        ingest.replay_dead_letters(clean_table, dead_letter_table)
        assert collect_sorted_rows(clean_table.read(), "seq") == [
            (1,),
            (2,),
            (3,),
            (4,),
        ]
        assert collect_sorted_rows(dead_letter_table.read(), "seq") == [(5,)]
