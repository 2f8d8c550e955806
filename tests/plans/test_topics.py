import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rillwork.plans.topics import archive, export, greeting, loading, statistics
from rillwork.session import default_settings
from rillwork.sources.avro import AvroRecord
from tests.support import (
    NUMBERED_FORMAT,
    assert_matches_sql,
    at,
    run_reference_sql,
    read_job_output,
    collect_sorted_rows,
    write_lines,
)


def test_greeting_uses_name_verbatim(spark, source):
    lines = [("users", "Ida"), ("users", ""), ("users", " a|b"), ("players", "1|{}")]
    source.append(
        "topic_lines", [{"topic": topic, "line": line} for topic, line in lines]
    )
    assert collect_sorted_rows(greeting.greet_users(spark, source.path)) == [
        (1, "Hello Ida!"),
        (2, "Hello !"),
        (3, "Hello  a|b!"),
    ]


def test_loading_sample_files_matches_reference_sql(spark, sample_files, sample_logs):
    assert_matches_sql(
        loading.load_topics(spark, sample_files, files=NUMBERED_FORMAT),
        sample_logs,
        "load_topics",
    )


def test_files_are_loaded_once_and_sequence_numbers_continue_across_runs(
    spark, tmp_path, config
):
    input_dir = tmp_path / "files"
    write_lines(input_dir, "players", ["1|a|b", "no key", "|"])
    write_lines(input_dir, "users", ["", "x|y\r"])
    initial_rows = collect_sorted_rows(
        loading.load_topics(spark, str(input_dir), config)
    )
    assert initial_rows == [
        (1, "players", True, "1", "a|b"),
        (1, "users", True, None, ""),
        (2, "players", False, None, None),
        (2, "users", True, None, "x|y\r"),
        (3, "players", True, "", ""),
    ]
    assert collect_sorted_rows(read_job_output(spark, config, "quarantine")) == [
        (2, "players", "no key", "no_separator")
    ]
    assert (
        collect_sorted_rows(loading.load_topics(spark, str(input_dir), config))
        == initial_rows
    )

    write_lines(input_dir, "players", ["2|c"])
    assert collect_sorted_rows(loading.load_topics(spark, str(input_dir), config)) == [
        *initial_rows,
        (4, "players", True, "2", "c"),
    ]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, tiny_limits):
    for start in (1, 201):
        write_lines(
            tmp_path, "users", [str(number) for number in range(start, start + 200)]
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        loaded_rows = collect_sorted_rows(
            loading.load_topics(spark, str(tmp_path)), "seq", "payload"
        )
    assert loaded_rows == [(number, str(number)) for number in range(1, 401)]


def test_archive_writes_each_record_exactly_once(spark, source, config):
    def list_archive_files():
        return set(Path(config.output).glob("archive/record_date=*/*.parquet"))

    source.append(
        "pulse_events",
        [{"record_ts": at(-1)}, {"record_ts": at(0), "event_time": "soon"}],
    )
    archive.archive_topic(spark, source.path, config)
    initial_files = list_archive_files()
    archive.archive_topic(spark, source.path, config)
    assert list_archive_files() == initial_files

    source.append("pulse_events", [{"record_ts": at(5)}])
    report_df = archive.archive_topic(spark, source.path, config)
    assert collect_sorted_rows(report_df) == [
        (at(-1).date(), 0, 1, 1, 1),
        (at(0).date(), 0, 2, 2, 3),
    ]
    assert [
        pq.read_metadata(path).num_rows for path in list_archive_files() - initial_files
    ] == [1]


def test_published_orders_omit_nulls_and_tombstones_have_no_payload(spark, source):
    order = {"order_id": "o", "customer_id": "", "amount": 0.1 + 0.2}
    source.append("order_events", [order, {**order, "tombstone": True}, {}])
    payloads = [
        payload
        for _, payload in collect_sorted_rows(
            export.publish_orders(spark, source.path), "seq", "payload"
        )
    ]
    assert [json.loads(payloads[0]), payloads[1], json.loads(payloads[2])] == [
        order,
        None,
        {},
    ]


def test_avro_files_embed_declared_schema(spark, source, config):
    source.append(
        "score_events",
        [
            {"player_id": 1, "product_id": 2, "score": 0.5},
            {"player_id": 1, "product_id": 2},
        ],
    )
    export.export_scores(spark, source.path, config)

    (file,) = Path(config.output).glob("scores-avro/*/*.avro")
    assert (
        json.dumps(
            json.loads(export.SCORE_RECORD.schema_json), separators=(",", ":")
        ).encode()
        in file.read_bytes()
    )
    assert collect_sorted_rows(
        read_job_output(spark, config, "quarantine"), "seq", "reason"
    ) == [(2, "missing_score")]
    assert collect_sorted_rows(
        read_job_output(spark, config, "scores-avro"), "seq", "score"
    ) == [(1, 0.5)]
    assert collect_sorted_rows(
        AvroRecord("Score", {"score": "double"}).read(spark, str(file))
    ) == [(0.5,)]


def test_rekeyed_topic_keeps_each_key_in_one_partition_and_in_order(
    spark, odd_logs, config
):
    export.key_scores_by_player(spark, odd_logs, config, partitions=3)
    keys_seen = set()
    for partition_dir in Path(config.output).glob("scores-by-player/*/log_partition=*"):
        files = sorted(partition_dir.glob("*.parquet"))
        records = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["seq"] for row in records] == sorted(row["seq"] for row in records)
        keys = {row["record_key"] for row in records}
        assert keys.isdisjoint(keys_seen)
        keys_seen |= keys
    assert len(keys_seen) > 3


@pytest.mark.parametrize("logs", ["sample_logs", "odd_logs", "empty_logs"])
def test_store_size_estimates_are_within_tolerance(spark, request, logs):
    logs_path = request.getfixturevalue(logs)
    exact_sizes = collect_sorted_rows(run_reference_sql(logs_path, "exact_store_sizes"))
    expected_sizes = [
        (log, record_count, pytest.approx(key_count, rel=0.03))
        for log, record_count, key_count in exact_sizes
    ]
    assert (
        collect_sorted_rows(statistics.estimate_store_sizes(spark, logs_path))
        == expected_sizes
    )


def test_hot_keys_are_detected_among_many_rare_keys(spark, source):
    for batch_index in range(3):
        frequent_keys = ["exactly"] * 90 + ["nearly"] * 89 if batch_index == 0 else []
        rare_keys = [
            f"{batch_index}-{number}" for number in range(3000 - len(frequent_keys))
        ]
        source.append(
            "pulse_events",
            [{"patient_id": key} for key in [*rare_keys, *frequent_keys, None]],
        )
    assert collect_sorted_rows(statistics.find_hot_keys(spark, source.path)) == [
        ("exactly", 90, 9000)
    ]


def test_partition_health_reports_split_keys_and_lag(spark, source):
    records = [(0, "a", 10), (0, "b", 70), (0, None, 0), (1, "a", 9.5), (1, "a", 3)]
    source.append(
        "game_scores",
        [
            {"log_partition": p, "game_key": k, "record_ts": at(s)}
            for p, k, s in records
        ],
    )
    health_df = statistics.check_partitions(spark, source.path)
    assert collect_sorted_rows(health_df) == [
        (0, 3, 2, 1, at(70), 0.0),
        (1, 2, 1, 1, at(9.5), 60.5),
    ]
